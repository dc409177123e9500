"""Gold-set job: draw the enriched sample for hand coding, then attach the
returned hand codes to every topic paragraph.

Hand codes come back keyed by the paragraph text the coder saw. They are
matched to topic paragraphs by exact text (unmatched codes drop out, a text
coded twice gives two rows), binarized, and joined to all topic paragraphs
by id, so uncoded paragraphs keep a NULL label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import binarize_handcode
from presswatch.operators.annotation import task_table
from presswatch.operators.sampling import enriched_sample
from presswatch.operators.textjoin import text_join
from presswatch.plans.stages import StageStore, save


def coding_tasks(topic: DataFrame, n_cue: int = K.N_CUE, n_rest: int = K.N_REST,
                 seed: int = K.SAMPLE_SEED) -> DataFrame:
    """The task table for the enriched sample."""
    return task_table(enriched_sample(topic, n_cue=n_cue, n_rest=n_rest, seed=seed))


def gold_table(topic: DataFrame, handcodes: DataFrame) -> DataFrame:
    """Matched hand codes: ``id_paragraph, texts, conflict_handcode, conflict``."""
    t = topic.select("id_paragraph", F.col("article").alias("_t_text"))
    return (
        text_join(handcodes, "texts", t, "_t_text", "inner")
        .select("id_paragraph", "task_id", "texts", "conflict_handcode",
                binarize_handcode("conflict_handcode").alias("conflict"))
    )


def attach_gold(topic: DataFrame, gold: DataFrame) -> DataFrame:
    """Every topic paragraph once per matching hand code, with
    ``conflict_handcode`` and ``conflict_correct`` (NULL if uncoded)."""
    g = gold.select("id_paragraph", "conflict_handcode", F.col("conflict").alias("conflict_correct"))
    return topic.join(g, "id_paragraph", "left")


def build_gold_set(topic: DataFrame, handcodes: DataFrame, store: StageStore | None = None) -> DataFrame:
    """``id_paragraph, article, conflict_handcode, conflict_correct``; with a
    store the task table and the gold table are saved."""
    save(store, "coding_tasks", coding_tasks(topic))
    gold = save(store, "gold", gold_table(topic, handcodes))
    return attach_gold(topic, gold).select("id_paragraph", "article", "conflict_handcode", "conflict_correct")


# DuckDB SQL of the gold job over `topic` and handcodes; it ends in `gold`
# (matched hand codes) and `gold_set` (topic paragraphs with labels).
GOLD_SET_CTE = r"""
gold AS (
  SELECT t.id_paragraph, h.task_id, h.texts, h.conflict_handcode,
    CASE WHEN h.conflict_handcode IS NULL THEN NULL WHEN h.conflict_handcode IN ('', 'Keine') THEN 0 ELSE 1 END
      AS conflict
  FROM handcodes h JOIN topic t ON h.texts = t.article),
gold_set AS (
  SELECT t.*, g.conflict_handcode, g.conflict AS conflict_correct
  FROM topic t LEFT JOIN gold g ON t.id_paragraph = g.id_paragraph)
"""
