"""Order-dependent operators: keep-first deduplication and gap-free numbering.

Row order decides which copy of an article or paragraph survives and which
number it gets, so both are expressed over explicit order columns, never over
the physical row order.

Neither operator moves the whole table to one task:

* keep-first is a grouped ``min`` over a struct that starts with the order
  columns. Spark aggregates partially before the shuffle, so a body or
  paragraph repeated millions of times reaches the reducer as one row per
  map task.
* numbering counts rows per order-preserving bucket, takes a running sum
  over the small bucket table, broadcasts those offsets and adds a
  ``row_number`` inside each bucket. The broadcast holds one row per bucket,
  and the number of buckets is bounded by the order key range divided by the
  bucket width, so its size is known before the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.sqltext import quote_name


def keep_first(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """First row per ``key`` by ``order``; all columns kept, NULL keys form
    one group. Ties on ``order`` are broken by the remaining columns, so the
    result never depends on partitioning."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = ", ".join(quote_name(c) for c in order + rest)
    # The aggregate buffer holds strings, so Spark aggregates by sorting.
    # Leading the grouping key with a 64-bit hash makes those sorts compare
    # one long instead of long, similar texts; the text itself still decides
    # equality.
    key_hash = F.expr(f"xxhash64({', '.join(quote_name(k) for k in keys)})").alias("_key_hash")
    first = {c: f"_first.{quote_name(c)} AS {quote_name(c)}" for c in order + rest}
    return (
        df.groupBy(key_hash, *keys)
        .agg(F.expr(f"min(struct({packed}))").alias("_first"))
        .selectExpr(*[first.get(c, quote_name(c)) for c in columns])
    )


def number_rows(df: DataFrame, order: list[str], bucket: Column, out: str = "row_id",
                start: int = 1) -> DataFrame:
    """Add ``out`` = start, start+1, ... in ``order`` without gaps.

    ``bucket`` must be non-decreasing in ``order`` (for example the leading
    order column divided by a width). Each bucket is numbered in one task, so
    the width bounds the rows a task sorts.
    """
    columns = df.columns
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.expr("count(1) AS _n"))
    offsets = counts.selectExpr(
        "_bucket",
        "coalesce(sum(_n) OVER (ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset",
    )
    order_sql = ", ".join(quote_name(c) for c in order)
    numbered = b.selectExpr("*", f"row_number() OVER (PARTITION BY _bucket ORDER BY {order_sql}) AS _rn")
    return numbered.join(offsets, "_bucket").selectExpr(
        *[quote_name(c) for c in columns], f"CAST(_offset + _rn + {start - 1} AS BIGINT) AS {quote_name(out)}"
    )


# Rows per numbering bucket: large enough that the bucket table stays tiny
# (one row per 131,072 keys), small enough that a task sorts its bucket in
# memory.
BUCKET_WIDTH = 1 << 17


def number_articles(df: DataFrame, order: tuple[str, str] = ("shard", "shard_row"),
                    width: int = BUCKET_WIDTH, tie_break: tuple[str, ...] = ("article",)) -> DataFrame:
    """``article_id`` 1..N in (shard, shard_row) order, and ``id`` as its
    decimal string.

    Should a position repeat (a shard written twice), the ``tie_break``
    columns present in ``df`` order the copies, so numbers never depend on
    partitioning; with unique positions they cost nothing.
    """
    first, second = order
    bucket = F.struct(F.col(first).alias("a"), F.floor(F.col(second) / width).alias("b"))
    ties = [c for c in tie_break if c in df.columns and c not in order]
    numbered = number_rows(df, list(order) + ties, bucket, out="article_id")
    return numbered.withColumn("id", F.col("article_id").cast("string"))


# Articles per paragraph-numbering bucket; articles hold tens of paragraphs,
# so a bucket holds a few hundred thousand rows.
ARTICLE_BUCKET_WIDTH = 1 << 13


def number_paragraphs(df: DataFrame, order: tuple[str, str] = ("article_id", "pos"),
                      width: int = ARTICLE_BUCKET_WIDTH) -> DataFrame:
    """``id_paragraph`` 1..M in (article_id, pos) order."""
    bucket = F.floor(F.col(order[0]) / width)
    return number_rows(df, list(order), bucket, out="id_paragraph")
