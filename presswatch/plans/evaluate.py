"""Evaluation jobs: score paragraph verdicts against gold labels, and
re-score the corrected article verdicts on re-split paragraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import answer_to_question, binarize_review, extract_response_text, parse_verdict
from presswatch.functions.stats import confusion_counts, metric_columns, significance_columns
from presswatch.functions.text import contains_any
from presswatch.operators.annotation import join_annotations_by_text, join_gold_by_text
from presswatch.operators.evaluation import classification_metrics, detection_by, full_report, label_counts, metrics_by
from presswatch.operators.labelling import attach_model_replies, latest_reply_per_text
from presswatch.operators.segment import dedup_paragraphs, filtered_lines
from presswatch.operators.textjoin import text_join
from presswatch.plans.gold import attach_gold, gold_table
from presswatch.plans.label import label_articles, paragraph_verdicts
from presswatch.plans.stages import StageStore, save


def scored_pairs(topic: DataFrame, replies: DataFrame, handcodes: DataFrame) -> DataFrame:
    """``id_paragraph, conflict, conflict_correct`` for every topic paragraph
    (once per matching hand code)."""
    verdicts = paragraph_verdicts(topic, replies).select("id_paragraph", "article", "conflict")
    gold = gold_table(topic, handcodes)
    return attach_gold(verdicts, gold).select("id_paragraph", "conflict", "conflict_correct")


def evaluate_classifier(topic: DataFrame, replies: DataFrame, handcodes: DataFrame,
                        store: StageStore | None = None) -> DataFrame:
    """One row: confusion cells, metrics and significance; saved as the
    evaluation report when a store is given."""
    return save(store, "evaluation_report", full_report(scored_pairs(topic, replies, handcodes)))


def question_pairs(topic: DataFrame, replies: DataFrame, handcodes: DataFrame) -> DataFrame:
    """``id_paragraph, question, pred, conflict_correct``: every topic
    paragraph's answer to each prompt question beside its gold label (once
    per matching hand code). The answers are parsed side by side and
    unpivoted after the gold join, so the join runs once, not per question."""
    answers = [answer_to_question("response_gpt", q).alias(name) for q, name in K.QUESTIONS]
    answered = attach_model_replies(topic, replies).select("id_paragraph", *answers)
    pairs = attach_gold(answered, gold_table(topic, handcodes))
    return pairs.unpivot(["id_paragraph", "conflict_correct"], [name for _, name in K.QUESTIONS], "question", "pred")


def question_metrics(topic: DataFrame, replies: DataFrame, handcodes: DataFrame) -> DataFrame:
    """One metrics row per prompt question, each answer scored on its own
    against the gold labels."""
    return metrics_by(question_pairs(topic, replies, handcodes), "question", pred="pred")


def detection_by_target(topic: DataFrame, replies: DataFrame, handcodes: DataFrame) -> DataFrame:
    """Per hand-coded target (``Gericht``, ``VfGH``, ..., ``Keine``): how
    many codes there are (also of texts that match no paragraph), how many of their paragraphs have a model verdict,
    and how many the model flags. One count per hand code, so a paragraph
    coded twice counts twice; for ``Keine`` the share is the false alarm rate.
    """
    verdicts = paragraph_verdicts(topic, replies).select("id_paragraph", "conflict")
    coded = join_annotations_by_text(handcodes, topic).select("id_paragraph", F.col("conflict_handcode").alias("target"))
    return detection_by(coded.join(verdicts, "id_paragraph", "left"), "target")


def resplit_paragraphs(final: DataFrame, pred: str = "conflict_improved") -> DataFrame:
    """Final articles split again (no ids, no topic filter), deduplicated on
    text keeping the smallest (article_id, pos), with ``pred`` on every
    paragraph."""
    lines = filtered_lines(final.select("article_id", "article", F.col(pred)))
    return dedup_paragraphs(lines.select("article_id", "pos", "text", pred))


def reevaluate_articles(final: DataFrame, handcodes: DataFrame, pred: str = "conflict_improved") -> DataFrame:
    """Metrics of ``pred`` against gold labels joined by paragraph text."""
    pairs = join_gold_by_text(resplit_paragraphs(final, pred), handcodes)
    return classification_metrics(pairs, pred=pred, truth="conflict_correct")


def paragraph_label_counts(articles: DataFrame, topic: DataFrame, replies: DataFrame, reviews: DataFrame, handcodes: DataFrame,
                           store: StageStore | None = None) -> DataFrame:
    """Rows per final article label over the re-split paragraphs joined to the
    hand codes. An article reviewed several times takes its first review."""
    answer = F.coalesce(binarize_review("conflict"), F.lit(2))
    first = reviews.groupBy("texts").agg(F.min(F.struct("review_id", "reviewed_at", answer.alias("answer"), "conflict")).alias("r"))
    final = label_articles(articles, topic, replies, first.select("texts", "r.review_id", "r.conflict"), store=store)
    return label_counts(join_gold_by_text(resplit_paragraphs(final, "conflict"), handcodes))


def corpus_accuracy(topic: DataFrame, replies: DataFrame, handcodes: DataFrame) -> DataFrame:
    """One row: confusion cells and metrics estimated for all answered topic
    paragraphs.

    The gold set holds more paragraphs with an attack cue than the corpus. Each
    coded pair therefore weighs as many paragraphs as it stands for among those
    with, or without, a cue. If one of the two has no pair, nothing can be said.
    """
    verdicts = paragraph_verdicts(topic, replies).where("conflict is not null").select(
        "id_paragraph", "conflict", F.coalesce(contains_any("article", K.CUE_STEMS), F.lit(False)).alias("cue"))
    sizes = verdicts.groupBy("cue").agg(F.count("*").alias("n"))
    pairs = attach_gold(verdicts, gold_table(topic, handcodes)).where("conflict_correct is not null")
    cells = pairs.groupBy("cue").agg(F.count("*").alias("k"), *confusion_counts("conflict", "conflict_correct"))
    known = F.count_if(F.col("k").isNull()) == 0
    weighted = [F.when(known, F.coalesce(F.sum(F.col(c) * F.col("n") / F.col("k")), F.lit(0.0))).alias(c) for c in ("tp", "fp", "fn", "tn")]
    total = sizes.join(cells, "cue", "left").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in (("n", "paragraphs"), ("k", "pairs"))), *weighted)
    return total.select("paragraphs", "pairs", *metric_columns()).select(
        "paragraphs", "pairs", "tp", "fp", "fn", "tn", "accuracy", "sensitivity", "specificity", "precision", "f1", "prevalence")


def replay_accuracy(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row: how far fresh answers agree with the stored ones to the same
    paragraphs (both like ``model_replies``), to detect a model that drifts."""
    old = latest_reply_per_text(stored).select("_reply_text", extract_response_text("response").alias("old"))
    new = latest_reply_per_text(fresh).select("_text_hash", F.col("_reply_text").alias("_fresh_text"), extract_response_text("response").alias("new"))
    both = text_join(old, "_reply_text", new, "_fresh_text", "left", right_hash="_text_hash")
    both = both.select("old", "new", F.col("_fresh_text").isNotNull().alias("again"), parse_verdict("old").alias("was"), parse_verdict("new").alias("now"))
    compared = F.col("was").isNotNull() & F.col("now").isNotNull()
    counts = both.agg(
        F.count("*").alias("paragraphs"), F.count_if("again").alias("asked_again"), F.count_if(compared).alias("compared"),
        F.count_if(F.col("was") == F.col("now")).alias("agree"), *confusion_counts("now", "was"), F.count_if(compared & (F.col("old") == F.col("new"))).alias("same_text"))
    mcnemar = significance_columns()[-1]
    return counts.select("paragraphs", "asked_again", "compared", "agree", F.col("fp").alias("to_positive"), F.col("fn").alias("to_negative"),
                         "same_text", F.try_divide("agree", "compared").alias("accuracy"), mcnemar)


# DuckDB SQL of the confusion cells over a table `pairs(pred, truth)`.
CELLS_CTE = r"""
cells AS (
  SELECT count(*) FILTER (WHERE pred = 1 AND truth = 1) AS tp,
         count(*) FILTER (WHERE pred = 1 AND truth <> 1) AS fp,
         count(*) FILTER (WHERE pred <> 1 AND truth = 1) AS fn,
         count(*) FILTER (WHERE pred <> 1 AND truth <> 1) AS tn
  FROM pairs WHERE pred IS NOT NULL AND truth IS NOT NULL)
"""


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END"


_N = "(tp + fp + fn + tn)"
_PE = f"(CAST((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn) AS DOUBLE) / ({_N} * {_N}))"

# DuckDB SELECT of the classification metrics from `cells`.
METRICS_SELECT = f"""
SELECT tp, fp, fn, tn,
  {_ratio('tp + tn', _N)} AS accuracy,
  CASE WHEN {_N} = 0 OR {_PE} = 1 THEN NULL ELSE ({_ratio('tp + tn', _N)} - {_PE}) / (1 - {_PE}) END AS kappa,
  {_ratio('greatest(tp + fn, fp + tn)', _N)} AS nir,
  {_ratio('tp', 'tp + fn')} AS sensitivity,
  {_ratio('tn', 'tn + fp')} AS specificity,
  {_ratio('tp', 'tp + fp')} AS precision,
  {_ratio('tn', 'tn + fn')} AS npv,
  CASE WHEN tp = 0 THEN NULL ELSE 2.0 * tp / (2.0 * tp + fp + fn) END AS f1,
  {_ratio('tp + fn', _N)} AS prevalence,
  {_ratio('tp', _N)} AS detection_rate,
  {_ratio('tp + fp', _N)} AS detection_prevalence,
  ({_ratio('tp', 'tp + fn')} + {_ratio('tn', 'tn + fp')}) / 2 AS balanced_accuracy
FROM cells
"""
