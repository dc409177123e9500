"""Human coding as a table exchange: task tables out, validated answers in,
and gold labels joined back to paragraphs.

Coders see paragraph text, so answers come back keyed by text. Text joins
compare exactly; a text that matches several paragraphs (or a task coded
twice) repeats rows rather than picking one silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import binarize_handcode
from presswatch.operators.textjoin import text_join


def task_table(sample: DataFrame, key: str = "id_paragraph", text_col: str = "article",
               classes: tuple[str, ...] = K.HANDCODE_CLASSES) -> DataFrame:
    """Coding tasks: key, the text shown to the coder and the allowed classes."""
    return sample.select(
        key,
        F.col(text_col).alias("texts"),
        F.array(*[F.lit(c) for c in classes]).alias("classes"),
    )


def answer_status(answer: str, allowed: tuple[str, ...]):
    """'coded' for an allowed answer, 'blank' for '' or NULL, else 'invalid'."""
    a = F.col(answer)
    return (
        F.when(a.isNull() | (a == ""), F.lit("blank"))
        .when(a.isin(*allowed), F.lit("coded"))
        .otherwise(F.lit("invalid"))
    )


def annotation_exchange(answers: DataFrame, classes: tuple[str, ...] = K.HANDCODE_CLASSES,
                        answer_col: str = "conflict_handcode") -> tuple[DataFrame, DataFrame]:
    """Mark each returned hand code coded, blank or invalid.

    Returns ``(checked, quarantine)``; the quarantine holds the invalid rows.
    """
    checked = answers.withColumn("status", answer_status(answer_col, classes))
    return checked, checked.where(F.col("status") == "invalid")


def coding_status(tasks: DataFrame, answers: DataFrame, classes: tuple[str, ...] = K.HANDCODE_CLASSES) -> tuple[DataFrame, DataFrame]:
    """The state of each coding task (``id_paragraph``, ``article``), and the answers
    that match no task.

    ``answers`` counts a task's answers, ``classes`` are the allowed classes among them.
    ``status`` is ``open``, ``coded`` (one class), ``contradictory`` (several), or without
    a class ``invalid`` or ``blank``. A task's only class is its ``conflict_handcode``.
    """
    checked = answers.withColumn("_status", answer_status("conflict_handcode", classes))
    given = checked.groupBy(F.xxhash64("texts").alias("_hash"), "texts").agg(
        F.count("*").alias("answers"), F.collect_set(F.when(F.col("_status") == "coded", F.col("conflict_handcode"))).alias("_given"),
        F.max(F.col("_status") == "invalid").alias("_invalid"))
    joined = text_join(tasks.select("id_paragraph", "article"), "article", given, "texts", "left", right_hash="_hash")
    found = F.filter(F.array(*map(F.lit, classes)), lambda c: F.coalesce(F.array_contains("_given", c), F.lit(False)))
    several = F.size("classes")
    status = (F.when(F.col("answers") == 0, "open").when(several == 1, "coded").when(several > 1, "contradictory")
              .when(F.col("_invalid"), "invalid").otherwise("blank"))
    ledger = joined.select("id_paragraph", F.coalesce("answers", F.lit(0).cast("long")).alias("answers"), found.alias("classes"), "_invalid")
    ledger = ledger.select("id_paragraph", "answers", "classes", status.alias("status"), F.when(several == 1, F.get("classes", 0)).alias("conflict_handcode"))
    known = tasks.select(F.col("article").alias("_task"))
    return ledger, text_join(answers, "texts", known, "_task", "left_anti")


def review_answer_check(reviews: DataFrame, positive: str = K.REVIEW_POSITIVE) -> tuple[DataFrame, DataFrame]:
    """Mark each returned article review coded ('yes'), blank or invalid."""
    checked = reviews.withColumn("status", answer_status("conflict", (positive,)))
    return checked, checked.where(F.col("status") == "invalid")


def join_annotations_by_text(handcodes: DataFrame, paragraphs: DataFrame,
                             text_col: str = "article") -> DataFrame:
    """Every hand code with the ids of the paragraphs whose text equals it;
    no match keeps NULL ids, several matches repeat the hand code."""
    p = paragraphs.select(F.col(text_col).alias("_p_text"), "id_paragraph", "article_id")
    return text_join(handcodes, "texts", p, "_p_text", "left").drop("_p_text")


def join_gold_by_text(paragraphs: DataFrame, handcodes: DataFrame, text_col: str = "text") -> DataFrame:
    """Paragraphs without ids get ``conflict_correct`` by exact text match."""
    h = handcodes.select(
        F.col("texts").alias("_h_text"), binarize_handcode("conflict_handcode").alias("conflict_correct")
    )
    return text_join(paragraphs, text_col, h, "_h_text", "left").drop("_h_text")
