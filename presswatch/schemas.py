"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEARCH_SPECS = StructType([
    StructField("spec_id", LongType()),
    StructField("query", StringType()),
    StructField("section", StringType()),
    StructField("from_date", DateType()),
    StructField("to_date", DateType()),
    StructField("n_pages", IntegerType()),
])

CRAWL_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("html", StringType()),
])

RAW_ARTICLES = StructType([
    StructField("shard", IntegerType()),
    StructField("shard_row", LongType()),
    StructField("article", StringType()),
    StructField("title", StringType()),
    StructField("commentno", StringType()),
    StructField("time", StringType()),
    StructField("links", StringType()),
])

HANDCODES = StructType([
    StructField("task_id", LongType()),
    StructField("texts", StringType()),
    StructField("conflict_handcode", StringType()),
    StructField("coder", StringType()),
    StructField("coded_at", TimestampNTZType()),
])

MODEL_REPLIES = StructType([
    StructField("reply_id", LongType()),
    StructField("paragraph", StringType()),
    StructField("model", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("response", StringType()),
])

#: Fresh answers to the paragraphs of ``model_replies``.
RERUN_REPLIES = StructType([
    StructField("rerun_id", LongType()),
    StructField("paragraph", StringType()),
    StructField("model", StringType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("response", StringType()),
])

REVIEWS = StructType([
    StructField("review_id", LongType()),
    StructField("texts", StringType()),
    StructField("conflict", StringType()),
    StructField("reviewer", StringType()),
    StructField("reviewed_at", TimestampNTZType()),
])

ARTICLES = StructType([
    StructField("id", StringType()),
    StructField("article", StringType()),
    StructField("title", StringType()),
    StructField("links", StringType()),
    StructField("date", TimestampNTZType()),
    StructField("article_id", LongType()),
    StructField("comments", IntegerType()),
])

ARTICLE_FIELDS = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("commentno", StringType()),
    StructField("time", StringType()),
    StructField("article", StringType()),
    StructField("title", StringType()),
])

TASK_CLASSES = ArrayType(StringType())

TABLES = {
    "search_specs": SEARCH_SPECS,
    "crawl_pages": CRAWL_PAGES,
    "raw_articles": RAW_ARTICLES,
    "handcodes": HANDCODES,
    "model_replies": MODEL_REPLIES,
    "reviews": REVIEWS,
    "rerun_replies": RERUN_REPLIES,
}
