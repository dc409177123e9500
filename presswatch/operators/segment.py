"""From article bodies to paragraphs: splitting, noise filters, length,
squishing, corpus-wide dedup and the topic and cue filters.

Every filter is a built-in expression (``contains``, ``rlike``, ``length``)
so the whole chain from the exploded lines to the dedup shuffle is one
whole-stage-codegen pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.sqltext import any_contains_sql, quote_name
from presswatch.functions.text import contains_any, lowercase_text, paragraph_length, squish_whitespace
from presswatch.operators.ordering import keep_first, number_paragraphs


def split_paragraphs(df: DataFrame, col: str = "article", sep: str = "\n", out: str = "line") -> DataFrame:
    """One row per ``sep``-separated line, with 0-based ``pos``; empty pieces
    are rows, and a NULL body gives one NULL line at pos 0. Other columns are
    repeated."""
    others = [c for c in df.columns if c != col]
    pieces = F.split(F.col(col), F.lit(sep), -1)
    return df.select(*others, F.posexplode_outer(pieces).alias("pos", out)).withColumn(
        "pos", F.coalesce(F.col("pos"), F.lit(0))
    )


def drop_noise_lines(df: DataFrame, col: str = "line",
                     substrings: tuple[str, ...] = K.NOISE_SUBSTRINGS) -> DataFrame:
    """Drop empty lines and lines holding a noise substring (case-sensitive).
    NULL lines are dropped; lines of only spaces stay."""
    return df.where(F.expr(f"{quote_name(col)} <> '' AND NOT {any_contains_sql(col, substrings)}"))


def drop_headlines(df: DataFrame, col: str = "line", marks: tuple[str, ...] = K.SENTENCE_MARKS) -> DataFrame:
    """Keep lines holding a sentence mark ('.', ':' or '!'); '?' does not count."""
    return df.where(contains_any(col, marks))


def min_length_filter(df: DataFrame, col: str = "line", longer_than: int = K.MIN_PARAGRAPH_LENGTH) -> DataFrame:
    """Add ``length_par`` (characters of the raw line) and keep longer lines."""
    return df.withColumn("length_par", paragraph_length(col)).where(F.col("length_par") > longer_than)


def squish(df: DataFrame, col: str = "line", out: str = "text") -> DataFrame:
    """Add the squished text of ``col``."""
    return df.withColumn(out, squish_whitespace(col))


def dedup_paragraphs(df: DataFrame, col: str = "text", order: tuple[str, ...] = ("article_id", "pos")) -> DataFrame:
    """First occurrence of each paragraph text across the whole corpus."""
    return keep_first(df, col, list(order))


def keyword_filter(df: DataFrame, col: str = "text", stems: tuple[str, ...] = K.TOPIC_STEMS,
                   out: str = "article_small", mark: str | None = None) -> DataFrame:
    """Keep rows whose lower-cased text contains a stem; the lower-case copy
    is kept as ``out``. Rows without their texts have the answer in ``mark``."""
    if mark:
        return df.where(F.col(mark))
    return df.withColumn(out, lowercase_text(col)).where(contains_any(out, stems))


def cue_filter(df: DataFrame, col: str = "article", cues: tuple[str, ...] = K.CUE_STEMS, mark: str | None = None) -> DataFrame:
    """Keep rows whose original-case text contains a cue. Rows without their
    texts have the answer in ``mark``."""
    return df.where(F.col(mark) if mark else contains_any(col, cues))


def filtered_lines(articles: DataFrame) -> DataFrame:
    """Split, noise and headline filters, length filter and squish."""
    lines = split_paragraphs(articles)
    return squish(min_length_filter(drop_headlines(drop_noise_lines(lines))))


def text_digest(col: str) -> Column:
    """SHA-256 of a text, NULL for NULL: equal for equal texts, so it stands for
    a text that is only compared."""
    return F.unhex(F.sha2(col, 256))


def first_places(articles: DataFrame, keep: tuple[str, ...] = (), marks: dict[str, Column] | None = None) -> DataFrame:
    """``article_id, pos, digest`` of the first occurrence of each paragraph text,
    with the article columns named by ``keep`` and the ``marks``, which are worked
    out from ``text`` and its lower-case copy ``text_small``. Texts are compared by
    their SHA-256, so no text is shuffled."""
    lines = filtered_lines(articles.select("article_id", "article", *keep)).withColumn("text_small", lowercase_text("text"))
    first = ["article_id", "pos", *keep, *(marks or {})]
    places = lines.select(text_digest("text").alias("digest"), "article_id", "pos", *keep, *(mark.alias(name) for name, mark in (marks or {}).items()))
    return places.groupBy("digest").agg(F.min(F.struct(*first)).alias("first")).select(*(f"first.{c}" for c in first), "digest")


def paragraphs_at(articles: DataFrame, numbered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The paragraphs at ``numbered`` places (``id_paragraph, article_id, pos``, with
    any other columns) with their articles' columns, and those named by ``keep``. Each
    article is read once, and an article's places are no more than its lines."""
    extra = [c for c in numbered.columns if c not in ("id_paragraph", "article_id", "pos")]
    places = numbered.groupBy("article_id").agg(F.collect_list(F.struct("id_paragraph", "pos", *extra)).alias("places"))
    found = articles.withColumn("lines", F.split("article", F.lit("\n"), -1)).join(places, "article_id").withColumn("place", F.explode("places"))
    line = F.get("lines", F.col("place.pos"))
    return found.select(
        "place.id_paragraph", "id", "article_id", "place.pos", squish_whitespace(line).alias("article"),
        "title", "links", "date", "comments", paragraph_length(line).alias("length_par"), *(f"place.{c}" for c in extra), *keep,
    )


def segment(articles: DataFrame, stems: tuple[str, ...] = K.TOPIC_STEMS) -> tuple[DataFrame, DataFrame]:
    """Numbered paragraphs and topic paragraphs of clean articles.

    Returns ``(paragraphs, topic)``. ``article`` holds the squished paragraph
    and ``article_small`` its lower-case copy; the other article columns are
    repeated. Numbers are assigned after dedup and before the topic filter.
    """
    # Places are deduplicated and numbered without their texts, which join them once.
    paragraphs = paragraphs_at(articles, number_paragraphs(first_places(articles).drop("digest")))
    return paragraphs, keyword_filter(paragraphs, col="article", stems=stems)
