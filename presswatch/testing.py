"""Comparing a job's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLE_NAMES = ("search_specs", "crawl_pages", "raw_articles", "handcodes", "model_replies", "reviews")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str, tables=TABLE_NAMES):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).fetchall()


def differences(df: DataFrame, folder: str, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """``(spark_rows, sql_rows, only_in_spark, only_in_sql)``."""
    got = normalized(df.collect())
    want = normalized(duckdb_rows(folder, sql))
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return sum(got.values()), sum(want.values()), extra, missing
