"""Model verdicts to article flags, the review queue and human corrections.

Joins follow the analysis: every left side is kept whole, repeated keys
repeat rows (nothing is deduplicated silently), and text keys compare
exactly. Join strategy is left to adaptive execution, which broadcasts a
side only after measuring it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import apply_corrections, binarize_review, extract_response_text, in_window
from presswatch.operators.textjoin import text_join


def latest_reply_per_text(replies: DataFrame, text_col: str = "paragraph") -> DataFrame:
    """One stored reply per request text: the latest ``requested_at``, ties
    by larger ``reply_id``. Retried requests therefore count once. The text
    hash the aggregate groups on is kept as ``_text_hash`` for the join."""
    best = F.max(F.struct("requested_at", "reply_id", "response")).alias("best")
    hashed = replies.withColumn("_text_hash", F.xxhash64(text_col))
    return hashed.groupBy("_text_hash", text_col).agg(best).select(
        "_text_hash", F.col(text_col).alias("_reply_text"), "best.reply_id", "best.response"
    )


def attach_model_replies(topic: DataFrame, replies: DataFrame, text_col: str = "article") -> DataFrame:
    """Each topic paragraph with ``reply_id`` and ``response_gpt``, the answer
    text of its stored reply (NULL when the paragraph has none)."""
    chosen = latest_reply_per_text(replies)
    return (
        text_join(topic, text_col, chosen, "_reply_text", "left", right_hash="_text_hash")
        .drop("_reply_text")
        .withColumn("response_gpt", extract_response_text("response"))
        .drop("response")
    )


def rollup_article_flag(df: DataFrame, key: str = "id", col: str = "conflict",
                        nulls: str = "propagate") -> DataFrame:
    """Article flag from paragraph verdicts.

    ``propagate``: NULL if any verdict is NULL, else 1 if any is 1, else 0.
    ``ignore``: 1 if any verdict is 1, else 0 if any is 0, else NULL.
    """
    c = F.col(col)
    if nulls == "propagate":
        flag = F.when(F.count(c) == F.count(F.lit(1)), F.max(c))
    elif nulls == "ignore":
        flag = F.max(c)
    else:
        raise ValueError(f"unknown nulls mode {nulls!r}")
    return df.groupBy(key).agg(flag.cast("int").alias(col))


def join_flags_to_articles(articles: DataFrame, flags: DataFrame, key: str = "id") -> DataFrame:
    """Every article with its flag; no topic paragraph gives NULL, not 0."""
    return articles.join(flags, key, "left")


def review_queue(df: DataFrame, start: str = K.REVIEW_START, end: str = K.REVIEW_END) -> DataFrame:
    """Positive articles dated strictly inside the review window."""
    return df.where(in_window("date", start, end) & (F.col("conflict") == 1))


def join_review_by_text(reviews: DataFrame, queue: DataFrame) -> DataFrame:
    """Every review with the queued article whose cleaned text equals it
    (NULL equals NULL); ``conflict_improved`` is the binarized answer."""
    q = queue.select(F.col("article").alias("_q_article"), "id", "article_id")
    return (
        text_join(reviews, "texts", q, "_q_article", "left", null_equal=True)
        .select("review_id", "id", "article_id", binarize_review("conflict").alias("conflict_improved"))
    )


def join_review_by_id(articles: DataFrame, reviewed: DataFrame, key: str = "id") -> DataFrame:
    """Every article with the human verdict of its matched reviews (several
    reviews repeat the article; none gives NULL)."""
    r = reviewed.where(F.col(key).isNotNull()).select(key, "conflict_improved")
    return articles.join(r, key, "left")


def correct(df: DataFrame, mode: str = "literal", start: str = K.REVIEW_START, end: str = K.REVIEW_END) -> DataFrame:
    """Replace ``conflict`` by the corrected verdict (see
    :func:`presswatch.functions.labels.apply_corrections`)."""
    return df.withColumn(
        "conflict", apply_corrections("conflict", "conflict_improved", "date", start, end, mode)
    )
