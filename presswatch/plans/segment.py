"""Segmentation job: clean articles to numbered, deduplicated topic
paragraphs.

Plan: the body is exploded into lines and filtered in one codegen stage,
paragraphs are deduplicated across the whole corpus with one aggregate
shuffle of their places by a digest of the squished text, numbered with a
bucketed window (one shuffle on the article bucket), and joined to their articles,
which carry the texts. The topic filter comes last, because numbers are assigned
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswatch import constants as K
from presswatch.functions.text import contains_any
from presswatch.operators.ordering import number_paragraphs
from presswatch.operators.segment import first_places, keyword_filter, segment
from presswatch.plans.stages import StageStore, save


def segment_paragraphs(articles: DataFrame, stems: tuple[str, ...] = K.TOPIC_STEMS,
                       store: StageStore | None = None, texts: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(paragraphs, topic)``; with a store both are saved. Without ``texts``
    both are rows of :func:`paragraph_places`, which are saved once."""
    if not texts:
        places = paragraph_places(articles, stems, store=store)
        return places, keyword_filter(places, mark="is_topic")
    paragraphs, topic = segment(articles, stems)
    if store is None:
        return paragraphs, topic
    paragraphs = save(store, "paragraphs", paragraphs)
    topic = save(store, "topic_paragraphs", keyword_filter(paragraphs, col="article", stems=stems))
    return paragraphs, topic


def paragraph_places(articles: DataFrame, stems: tuple[str, ...] = K.TOPIC_STEMS, cues: tuple[str, ...] = K.CUE_STEMS,
                     store: StageStore | None = None) -> DataFrame:
    """The rows of ``paragraphs`` without their texts: number, place, ``id`` and
    ``date`` of the article, ``digest`` of the text, and whether the topic filter
    (``is_topic``) and the cue filter (``has_cue``) keep it.

    The filters look at each line where its article is read, so no text is shuffled."""
    marks = {"is_topic": contains_any("text_small", stems), "has_cue": contains_any("text", cues)}
    return save(store, "paragraph_places", number_paragraphs(first_places(articles, keep=("id", "date"), marks=marks)))


def _any_contains(expr: str, stems: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{s}')" for s in stems) + ")"


# DuckDB SQL of the segmentation job over the table `articles`; it ends in
# `lines`, `kept` (after noise, headline and length filters, squished),
# `paragraphs` (deduplicated and numbered) and `topic`.
SEGMENT_PARAGRAPHS_CTE = rf"""
split AS (SELECT *, coalesce(string_split(article, chr(10)), [NULL]) AS parts FROM articles),
lines AS (SELECT * EXCLUDE (parts), unnest(range(len(parts))) AS pos, unnest(parts) AS line FROM split),
kept AS (
  SELECT *, trim(regexp_replace(line, '[\s\p{{Z}}\x{{0B}}\x{{85}}]+', ' ', 'g')) AS text
  FROM (SELECT *, length(line) AS length_par FROM lines
        WHERE line <> '' AND NOT contains(line, 'Galerie') AND NOT contains(line, '****')
          AND (contains(line, '.') OR contains(line, ':') OR contains(line, '!')))
  WHERE length_par > 50),
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY article_id, pos) AS rn FROM kept) WHERE rn = 1),
paragraphs AS (
  SELECT row_number() OVER (ORDER BY article_id, pos) AS id_paragraph, id, article_id, pos, text AS article,
         title, links, date, comments, length_par
  FROM uniq),
topic AS (
  SELECT *, lower(article) AS article_small FROM paragraphs
  WHERE {_any_contains('lower(article)', K.TOPIC_STEMS)})
"""
