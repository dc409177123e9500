"""Labelling job: model verdicts per topic paragraph, rolled up to articles,
queued for human review and corrected; the final article table.

Plan: stored replies are reduced to one per request text by an aggregate
and joined to topic paragraphs by exact text; verdicts are a regex; the
article flag is a grouped aggregate on ``id``; the final table is the clean
articles left-joined to the flags and to the matched reviews. Adaptive
execution picks broadcast or sort-merge for each join from measured sizes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import extract_response_text, parse_verdict
from presswatch.functions.text import lowercase_text
from presswatch.operators.inference import chat_request
from presswatch.operators.labelling import (
    attach_model_replies,
    correct,
    join_flags_to_articles,
    join_review_by_id,
    join_review_by_text,
    review_queue,
    rollup_article_flag,
)
from presswatch.operators.textjoin import text_join
from presswatch.plans.stages import StageStore, save

FINAL_COLUMNS = ["id", "article_id", "article", "title", "links", "date", "comments", "conflict", "conflict_improved"]


def paragraph_verdicts(topic: DataFrame, replies: DataFrame, strict: bool = False) -> DataFrame:
    """Topic paragraphs with ``reply_id``, ``response_gpt`` and ``conflict``."""
    # The lower-case copy is made again after the join, which would shuffle each text twice.
    verdicts = attach_model_replies(topic.drop("article_small"), replies).withColumn("conflict", parse_verdict("response_gpt", strict))
    if "article_small" in topic.columns:
        verdicts = verdicts.withColumn("article_small", lowercase_text("article"))
    return verdicts.select(*topic.columns, "reply_id", "response_gpt", "conflict")


def flag_articles(articles: DataFrame, verdicts: DataFrame, nulls: str = "propagate") -> DataFrame:
    """Every clean article with its flag (NULL without topic paragraphs)."""
    flags = rollup_article_flag(verdicts.select("id", "conflict"), nulls=nulls)
    return join_flags_to_articles(articles, flags)


def label_articles(articles: DataFrame, topic: DataFrame, replies: DataFrame, reviews: DataFrame,
                   mode: str = "literal", nulls: str = "propagate", strict: bool = False,
                   start: str = K.REVIEW_START, end: str = K.REVIEW_END,
                   store: StageStore | None = None) -> DataFrame:
    """The final article table; with a store the classified paragraphs, the
    review queue and the final articles are saved."""
    verdicts = save(store, "classified_paragraphs", paragraph_verdicts(topic, replies, strict))
    flagged = flag_articles(articles, verdicts, nulls)
    queue = save(store, "review_queue", review_queue(flagged, start, end))
    reviewed = join_review_by_text(reviews, queue)
    final = correct(join_review_by_id(flagged, reviewed), mode, start, end).select(*FINAL_COLUMNS)
    return save(store, "final_articles", final)


def attacks_by_institution(verdicts: DataFrame, final: DataFrame) -> DataFrame:
    """Per year and institution: topic paragraphs that mention it (with a
    verdict), those reporting an attack, their articles, and the attacked share.

    A paragraph counts for every institution it mentions. Attacks in articles
    that a reviewer cleared don't count.
    """
    text = F.lower("article")
    named = [F.when(reduce(or_, (text.contains(part) for part in parts)), name) for name, parts in K.INSTITUTIONS.items()]
    cleared = final.where("conflict_improved = 0").select("article_id", F.lit(True).alias("cleared")).distinct()
    mentions = verdicts.where("conflict is not null").select(
        "article_id", F.year("date").alias("year"), "conflict", F.explode(F.array_compact(F.array(*named))).alias("institution"))
    attack = (F.col("conflict") == 1) & F.col("cleared").isNull()
    return mentions.join(cleared, "article_id", "left").groupBy("year", "institution").agg(
        F.count("*").alias("mentions"), F.count_if(attack).alias("attacks"), F.count_distinct(F.when(attack, F.col("article_id"))).alias("articles"),
    ).withColumn("share", F.col("attacks") / F.col("mentions"))


def pending_requests(topic: DataFrame, replies: DataFrame, store: StageStore | None = None) -> DataFrame:
    """The requests still to send: each topic paragraph without an answer, with
    the number of its stored replies and the error of the latest one."""
    latest = F.max(F.struct("requested_at", "reply_id", "response")).alias("latest")
    tried = replies.groupBy(F.xxhash64("paragraph").alias("_hash"), F.col("paragraph").alias("_paragraph")).agg(F.count("*").alias("attempts"), latest)
    joined = text_join(topic.select("id_paragraph", "article_id", "article"), "article", tried, "_paragraph", "left", right_hash="_hash")
    pending = joined.where(extract_response_text("latest.response").isNull()).select(
        "id_paragraph", "article_id", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        extract_response_text("latest.response", "$.error.message").alias("last_error"), chat_request("article").alias("request"))
    return save(store, "pending_requests", pending)


# DuckDB SQL of the labelling job over `articles` and `topic`; it ends in
# `classified` (verdicts), `flags`, `flagged`, `queue`, `reviewed`, `joined`
# and `final`.
LABEL_ARTICLES_CTE = r"""
replies AS (
  SELECT paragraph, reply_id, response FROM (
    SELECT *, row_number() OVER (PARTITION BY paragraph ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM model_replies) WHERE rn = 1),
attached AS (
  SELECT t.*, r.reply_id,
    CASE WHEN json_valid(r.response) THEN
      CASE WHEN json_type(r.response, '$.choices[0].message.content') = 'VARCHAR'
           THEN json_extract_string(r.response, '$.choices[0].message.content') END END AS response_gpt
  FROM topic t LEFT JOIN replies r ON t.article = r.paragraph),
classified AS (SELECT *, CAST(regexp_matches(response_gpt, '[23]\)\s?[yY]es|[jJ]a') AS INTEGER) AS conflict FROM attached),
flags AS (
  SELECT id, CASE WHEN count(conflict) = count(*) THEN max(conflict) END AS conflict FROM classified GROUP BY id),
flagged AS (SELECT a.*, f.conflict FROM articles a LEFT JOIN flags f ON a.id = f.id),
queue AS (
  SELECT * FROM flagged
  WHERE date > TIMESTAMP '2015-01-01 00:00:00' AND date < TIMESTAMP '2022-01-01 00:00:00' AND conflict = 1),
reviewed AS (
  SELECT r.review_id, q.id, q.article_id, CAST(r.conflict = 'yes' AS INTEGER) AS conflict_improved
  FROM reviews r LEFT JOIN queue q ON r.texts IS NOT DISTINCT FROM q.article),
joined AS (
  SELECT f.*, r.conflict_improved FROM flagged f
  LEFT JOIN (SELECT id, conflict_improved FROM reviewed WHERE id IS NOT NULL) r ON f.id = r.id),
final AS (
  SELECT id, article_id, article, title, links, date, comments,
    CASE WHEN (conflict <> conflict_improved AND date > TIMESTAMP '2015-01-01 00:00:00'
               AND date < TIMESTAMP '2022-01-01 00:00:00') THEN conflict_improved
         WHEN NOT (conflict <> conflict_improved AND date > TIMESTAMP '2015-01-01 00:00:00'
               AND date < TIMESTAMP '2022-01-01 00:00:00') THEN conflict END AS conflict,
    conflict_improved
  FROM joined)
"""
