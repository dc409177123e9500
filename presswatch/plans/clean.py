"""Cleaning job: raw shard rows to one deduplicated, numbered, typed article
table with photo captions removed.

Plan: bodies are deduplicated and numbered by digest and place, without any
text; the numbers then join the raw rows, whose texts are shuffled once, by
place. No task sorts more texts than its share of the places, however many
rows a shard has. Date and count parsing and caption removal are codegen
expressions in the same stage. Captions are stripped *after* dedup, so two
cleaned bodies may be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions.text import (
    parse_comment_count,
    parse_timestamp,
    strip_image_placeholder,
    strip_photo_credits,
)
from presswatch.operators.ordering import keep_first, number_articles
from presswatch.plans.stages import StageStore, save

ORDER = ["shard", "shard_row"]


def dedup_articles(raw: DataFrame) -> DataFrame:
    """First raw row per exact body by (shard, shard_row), columns unchanged."""
    return keep_first(raw, "article", ORDER)


def body_digest(article: str = "article") -> Column:
    """Digest of a raw article text; empty for NULL, so that bodies compare with
    plain equality."""
    return F.coalesce(F.sha2(article, 256), F.lit(""))


def numbered_articles(raw: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_articles` with ``article_id`` 1..N in (shard,
    shard_row) order and ``id``, its decimal string. Different bodies at one
    place are numbered in the order of their texts."""
    place = F.struct(*ORDER)
    firsts = raw.groupBy(F.unhex(body_digest()).alias("_body")).agg(F.min(place).alias("_place")).select("_place.*", "_body")
    places = number_articles(firsts, tie_break=("_body",)).groupBy(place.alias("_place")).agg(
        F.min("article_id").alias("_lowest"), F.collect_list("_body").alias("_bodies"))
    # Dealt by place, rows stay where they are for the join, the copies at one place and their numbers.
    found = raw.withColumn("_place", place).repartition("_place").join(places, "_place")
    rest = [c for c in raw.columns if c not in (*ORDER, "article")]
    unique = found.where(F.array_contains("_bodies", F.unhex(body_digest()))).groupBy("_place", "article").agg(
        F.min("_lowest").alias("_lowest"), F.min(F.struct(*rest)).alias("_rest"))
    at_place = F.row_number().over(Window.partitionBy("_place").orderBy("article"))
    numbered = unique.withColumn("article_id", F.col("_lowest") + at_place - 1)
    own = {"article": "article"} | {c: f"_place.{c}" for c in ORDER}
    return numbered.select(*(F.col(own.get(c, f"_rest.{c}")) for c in raw.columns), "article_id", F.col("article_id").cast("string").alias("id"))


def clean_articles(raw: DataFrame, store: StageStore | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, article, title, links, date, article_id, comments``, and the raw
    columns named by ``keep``."""
    articles = numbered_articles(raw).select(
        "id",
        strip_photo_credits(strip_image_placeholder("article")).alias("article"),
        "title",
        "links",
        parse_timestamp("time").alias("date"),
        "article_id",
        parse_comment_count("commentno").alias("comments"),
        *keep,
    )
    return save(store, "articles", articles)


def with_body_key(raw: DataFrame) -> DataFrame:
    """``raw`` with ``body``, the :func:`body_digest` of its article."""
    return raw.withColumn("body", body_digest())


def project_articles(articles: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                     rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns between stages (values unchanged)."""
    df = articles.select(*keep) if keep else articles
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def article_texts(articles: DataFrame) -> DataFrame:
    """The default projection handed to reviewers: ``id`` and ``texts``."""
    return project_articles(articles, keep=["id", "article"], rename={"article": "texts"}).select(
        F.col("id"), F.col("texts")
    )


def _month_case(expr: str) -> str:
    from presswatch.constants import MONTHS

    whens = " ".join(f"WHEN '{name}' THEN {num}" for name, num in MONTHS.items())
    return f"(CASE lower({expr}) {whens} ELSE try_cast({expr} AS INTEGER) END)"


_TS = r"'^[\s.,]*(\d{1,2})[\s.,]+(\pL+|\d{1,2})[\s.,]+(\d{4})[\s.,]+(\d{1,2}):(\d{1,2})[\s.,]*$'"


def parsed_fields_cte(source: str, name: str) -> str:
    """DuckDB CTE ``name`` over ``source`` adding ``time_norm``, ``date``,
    ``comments`` and the cleaned body ``clean_article``."""
    return rf"""
{name}_typed AS (
  SELECT *, regexp_replace(time, 'Jänner', 'Januar') AS time_norm,
    regexp_extract(commentno, '-?\d[\d,]*(?:\.\d+)?', 0) AS num_text
  FROM {source}),
{name}_parts AS (
  SELECT *, regexp_matches(time_norm, {_TS}) AS ts_ok,
    regexp_extract(time_norm, {_TS}, ['d', 'm', 'y', 'h', 'mi']) AS tp,
    CASE WHEN num_text = '' THEN NULL ELSE try_cast(replace(num_text, ',', '') AS DOUBLE) END AS num
  FROM {name}_typed),
{name} AS (
  SELECT * EXCLUDE (ts_ok, tp, num, num_text),
    regexp_replace(article, 'BILD NICHT MEHR VERFÜGBAR[^\n]', '', 'g') AS no_placeholder,
    regexp_replace(regexp_replace(article, 'BILD NICHT MEHR VERFÜGBAR[^\n]', '', 'g'),
                   '(?:w*-)?(?:Foto|FOTO): [^\n]*\n', '', 'g') AS clean_article,
    CASE WHEN ts_ok THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
      try_cast(tp.y AS INTEGER), {_month_case('tp.m')}, try_cast(tp.d AS INTEGER),
      try_cast(tp.h AS INTEGER), try_cast(tp.mi AS INTEGER)), '%Y-%m-%d %H:%M') END AS date,
    CASE WHEN num > -2147483649 AND num < 2147483648 THEN CAST(trunc(num) AS INTEGER) END AS comments
  FROM {name}_parts)"""


# DuckDB SQL of the cleaning job, as common table expressions over
# raw_articles; it ends in `dedup`, `numbered` and `articles`.
CLEAN_ARTICLES_CTE = rf"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article ORDER BY shard, shard_row, title, commentno, time, links) AS rn
    FROM raw_articles) WHERE rn = 1),
numbered AS (SELECT *, row_number() OVER (ORDER BY shard, shard_row) AS article_id FROM dedup),
{parsed_fields_cte('numbered', 'numbered_parsed')},
articles AS (
  SELECT CAST(article_id AS VARCHAR) AS id, clean_article AS article, title, links, date, article_id, comments
  FROM numbered_parsed)
"""

# Reference result of the cleaning job.
CLEAN_ARTICLES_SQL = f"WITH {CLEAN_ARTICLES_CTE} SELECT id, article, title, links, date, article_id, comments FROM articles"
