"""Reproducible samples and ordered slices.

A sample of exactly n rows is a top-n by a seeded hash of the key: Spark
plans it as ``TakeOrderedAndProject``, where every task keeps only its own
top n and one merge picks the global top n. Memory stays at n rows per task
whatever the table size, and the same seed and rows give the same sample on
any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.text import contains_any


def sample_key(seed: int | str, key: list[str]) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))


def sample_n(df: DataFrame, n: int, key: list[str] | str = "id_paragraph", seed: int | str = K.SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(sample_key(seed, keys), *keys).limit(n)


def exclude_sampled(df: DataFrame, sample: DataFrame, key: str = "id_paragraph") -> DataFrame:
    """Rows whose key is not in ``sample``; a NULL key in the sample excludes
    nothing (an anti join, not NOT IN)."""
    return df.join(sample.select(key), key, "left_anti")


def draw_cue(df: DataFrame, text_col: str = "article", cues: tuple[str, ...] = K.CUE_STEMS,
             n: int = K.N_CUE, seed: int = K.SAMPLE_SEED, key: str = "id_paragraph") -> DataFrame:
    """The first draw of the enriched sample: ``n`` rows holding a cue."""
    return sample_n(df.where(contains_any(text_col, cues)), n, key, f"{seed}:cue")


def enriched_sample(df: DataFrame, text_col: str = "article", cues: tuple[str, ...] = K.CUE_STEMS,
                    n_cue: int = K.N_CUE, n_rest: int = K.N_REST, seed: int = K.SAMPLE_SEED,
                    key: str = "id_paragraph") -> DataFrame:
    """``n_cue`` rows with an attack cue, then ``n_rest`` from all rows not yet
    drawn (undrawn cue rows included); ``stratum`` is 'cue' or 'rest'.

    The two draws hash with different salts, so the second draw is not biased
    against cue rows the first one skipped.
    """
    cue_draw = draw_cue(df, text_col, cues, n_cue, seed, key).withColumn("stratum", F.lit("cue"))
    remaining = exclude_sampled(df, cue_draw, key)
    rest_draw = sample_n(remaining, n_rest, key, f"{seed}:rest").withColumn("stratum", F.lit("rest"))
    return cue_draw.unionByName(rest_draw)


def slice_rows(df: DataFrame, order_col: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows with ``start <= order_col < stop`` over a 0-based ordinal column.

    A negative ``stop`` counts from the end; the row count it needs is one
    global aggregate, evaluated once as a scalar subquery.
    """
    cond = F.col(order_col) >= start
    if stop is None:
        return df.where(cond)
    if stop >= 0:
        return df.where(cond & (F.col(order_col) < stop))
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.where(cond & (F.col(order_col) < total + F.lit(stop)))


def head_rows(df: DataFrame, order: list[str] | str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, not a full sort)."""
    cols = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*cols).limit(n)
