"""Scoring model verdicts against human labels, and row-count summaries.

Every score is one global aggregate of four conditional counts (partial per
task, one final row) followed by arithmetic on that row, so scoring costs a
single pass over the pairs and no shuffle of paragraphs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.stats import confusion_counts, metric_columns, significance_columns


def complete_pairs(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct") -> DataFrame:
    """Rows with both a prediction and a gold label."""
    return df.where(F.col(pred).isNotNull() & F.col(truth).isNotNull())


def counts(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct", positive: int = 1) -> DataFrame:
    """One row ``tp, fp, fn, tn`` over the complete pairs."""
    return complete_pairs(df, pred, truth).agg(*confusion_counts(pred, truth, positive))


def confusion_matrix(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct") -> DataFrame:
    """Four rows ``(prediction, truth, n)`` for levels 0 and 1, zero cells
    included; pairs with a NULL side are ignored."""
    c = counts(df, pred, truth)
    cells = F.array(
        F.struct(F.lit(1).alias("prediction"), F.lit(1).alias("truth"), F.col("tp").alias("n")),
        F.struct(F.lit(1).alias("prediction"), F.lit(0).alias("truth"), F.col("fp").alias("n")),
        F.struct(F.lit(0).alias("prediction"), F.lit(1).alias("truth"), F.col("fn").alias("n")),
        F.struct(F.lit(0).alias("prediction"), F.lit(0).alias("truth"), F.col("tn").alias("n")),
    )
    return c.select(F.inline(cells))


def classification_metrics(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct",
                           positive: int = 1) -> DataFrame:
    """Cells, accuracy, kappa, no-information rate and class metrics."""
    return counts(df, pred, truth, positive).select(*metric_columns())


def metrics_by(df: DataFrame, by: str, pred: str = "conflict", truth: str = "conflict_correct",
               positive: int = 1) -> DataFrame:
    """``classification_metrics`` per value of ``by``: the four counts are
    partial per task, so only a few rows per task and group are shuffled.
    Rows with a NULL side are not counted, but their group still appears."""
    return df.groupBy(by).agg(*confusion_counts(pred, truth, positive)).select(by, *metric_columns())


def accuracy_significance(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct",
                          level: float = 0.95) -> DataFrame:
    """Exact accuracy interval, accuracy p-value and McNemar p-value."""
    return counts(df, pred, truth).select(*significance_columns(level))


def full_report(df: DataFrame, pred: str = "conflict", truth: str = "conflict_correct",
                positive: int = 1, level: float = 0.95) -> DataFrame:
    """Metrics and significance in one row."""
    return counts(df, pred, truth, positive).select(*metric_columns(), *significance_columns(level))


def yearly_attack_share(final: DataFrame, key: str = "article_id", date: str = "date",
                        verdict: str = "conflict", review: str = "conflict_improved") -> DataFrame:
    """Per publication ``year``: ``articles``, those with a verdict
    (``with_verdict``), those flagged (``flagged``, verdict 1), those with a
    human review (``reviewed``) and ``share`` = flagged / with_verdict.

    An article counts once even when shared review texts repeat its row; a
    repeated article is flagged when any of its rows is. The first grouping
    (by article) shuffles four narrow columns, the second one row per task and
    year.
    """
    per_article = final.groupBy(key).agg(
        F.max(F.year(date)).alias("year"),
        F.max(F.col(verdict).isNotNull().cast("int")).alias("_has"),
        F.max((F.col(verdict) == 1).cast("int")).alias("_flag"),
        F.max(F.col(review).isNotNull().cast("int")).alias("_rev"),
    )
    return per_article.groupBy("year").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("_has").alias("with_verdict"),
        F.sum(F.coalesce(F.col("_flag"), F.lit(0))).alias("flagged"),
        F.sum("_rev").alias("reviewed"),
    ).withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("with_verdict")))


def detection_by(df: DataFrame, by: str, pred: str = "conflict") -> DataFrame:
    """Per value of ``by`` (NULL is a value of its own): ``codes`` (rows),
    ``with_verdict`` (non-NULL ``pred``), ``flagged`` (``pred`` = 1) and
    ``share`` = flagged / with_verdict. Counts are partial per task."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("codes"),
        F.count(pred).alias("with_verdict"),
        F.count_if(F.col(pred) == 1).alias("flagged"),
    ).withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("with_verdict")))


def fleiss_kappa(ratings: DataFrame, item: str, label: str) -> DataFrame:
    """Agreement of repeated ratings of the same items: one row ``items``,
    ``ratings``, ``observed``, ``expected``, ``kappa`` (Fleiss, for any
    number of ratings per item).

    Only items with two or more non-NULL ratings count. Everything comes from
    per-item class counts (partial per task, never pairs of ratings): for
    item i with n_i ratings and n_ij in class j, the observed agreement is the
    mean of (sum_j n_ij^2 - n_i) / (n_i (n_i - 1)), the expected one is
    sum_j p_j^2 with p_j the share of all ratings in class j.
    """
    cells = ratings.where(F.col(label).isNotNull()).groupBy(item, label).agg(F.count(F.lit(1)).alias("_nij"))
    per_item = cells.groupBy(item).agg(F.sum("_nij").alias("_ni"), F.sum(F.col("_nij") * F.col("_nij")).alias("_sq"))
    repeated = per_item.where(F.col("_ni") >= 2)
    item_part = repeated.agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("_ni").alias("ratings"),
        F.avg((F.col("_sq") - F.col("_ni")) / (F.col("_ni") * (F.col("_ni") - 1))).alias("observed"),
        F.lit(None).cast("double").alias("_pj_sq"),
    )
    classes = cells.join(repeated.select(item), item).groupBy(label).agg(F.sum("_nij").alias("_nj"))
    class_part = classes.agg(
        F.lit(None).cast("long").alias("items"),
        F.lit(None).cast("long").alias("ratings"),
        F.lit(None).cast("double").alias("observed"),
        F.sum(F.col("_nj") * F.col("_nj")).cast("double").alias("_pj_sq"),
    )
    one = item_part.unionByName(class_part).agg(
        F.max("items").alias("items"), F.max("ratings").alias("ratings"),
        F.max("observed").alias("observed"), F.max("_pj_sq").alias("_pj_sq"))
    expected = F.try_divide(F.col("_pj_sq"), F.col("ratings").cast("double") * F.col("ratings"))
    return one.select(
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        "observed",
        expected.alias("expected"),
        F.try_divide(F.col("observed") - expected, F.lit(1.0) - expected).alias("kappa"),
    )


def label_counts(df: DataFrame, label: str = "conflict") -> DataFrame:
    """Row count per label value, NULL as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def stage_counts_by(stages: dict[str, DataFrame], by: str) -> DataFrame:
    """One ``(stage, by, n)`` row per named stage and value of ``by`` (NULL
    is a value of its own). Each stage is a grouped count, so map-side partial
    counts leave one row per task and value for the shuffle."""
    parts = [
        df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), by, "n")
        for name, df in stages.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One ``(stage, n)`` row per named stage, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
        for name, df in stages.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
