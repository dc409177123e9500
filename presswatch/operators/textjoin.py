"""Equi-joins on long text keys.

Paragraph and article texts are joined exactly. Adding a 64-bit hash of the
text as a leading join key lets the sort-merge join partition and sort on a
long and compare whole texts only for equal hashes; exactness is unchanged
because the texts are still compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.sqltext import quote_name


def with_text_hash(df: DataFrame, text_col: str, out: str) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({quote_name(text_col)}) AS {quote_name(out)}")


def text_join(left: DataFrame, left_text: str, right: DataFrame, right_text: str, how: str = "left",
              null_equal: bool = False, right_hash: str | None = None) -> DataFrame:
    """``left`` joined to ``right`` where the texts are equal (NULL equal to
    NULL when ``null_equal``); the helper hash columns are dropped. The two
    text columns must have different names.

    ``right_hash`` names a column of ``right`` that already holds
    ``xxhash64(right_text)`` (for example the key of the aggregate that made
    ``right``); joining on it lets Spark keep that side's partitioning
    instead of shuffling it again.
    """
    lh = "_lt_hash"
    rh = right_hash or "_rt_hash"
    right_h = right if right_hash else with_text_hash(right, right_text, rh)
    eq = "<=>" if null_equal else "="
    cond = F.expr(f"{lh} = {quote_name(rh)} AND {quote_name(left_text)} {eq} {quote_name(right_text)}")
    joined = with_text_hash(left, left_text, lh).join(right_h, cond, how)
    return joined.drop(lh, rh)
