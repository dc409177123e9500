"""Classification scores as Column expressions over four confusion counts.

The counts come from one global aggregate (partial per partition, one final
row), so scoring never moves paragraphs to a single task. Exact binomial and
beta terms use the Commons Math special functions that ship with Spark,
reached through ``reflect``; they stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

METRIC_COLUMNS = (
    "tp", "fp", "fn", "tn", "accuracy", "kappa", "nir", "sensitivity", "specificity",
    "precision", "npv", "f1", "prevalence", "detection_rate", "detection_prevalence",
    "balanced_accuracy",
)
SIGNIFICANCE_COLUMNS = ("acc_lower", "acc_upper", "acc_p", "mcnemar_p")


def confusion_counts(pred: Column | str, truth: Column | str, positive: int = 1) -> list[Column]:
    """Aggregate expressions for TP, FP, FN, TN (prediction first)."""
    p = F.col(pred) if isinstance(pred, str) else pred
    t = F.col(truth) if isinstance(truth, str) else truth
    pos, neg = p == positive, p != positive
    tpos, tneg = t == positive, t != positive
    return [
        F.count_if(pos & tpos).alias("tp"),
        F.count_if(pos & tneg).alias("fp"),
        F.count_if(neg & tpos).alias("fn"),
        F.count_if(neg & tneg).alias("tn"),
    ]


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def metric_columns() -> list[Column]:
    """Accuracy, kappa, NIR and the class metrics from columns tp, fp, fn, tn.

    A zero denominator gives NULL.
    """
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    accuracy = _div(tp + tn, n)
    pe = _div((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sensitivity = _div(tp, tp + fn)
    specificity = _div(tn, tn + fp)
    precision = _div(tp, tp + fp)
    return [
        F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"),
        accuracy.alias("accuracy"),
        _div(accuracy - pe, F.lit(1.0) - pe).alias("kappa"),
        _div(F.greatest(tp + fn, fp + tn), n).alias("nir"),
        sensitivity.alias("sensitivity"),
        specificity.alias("specificity"),
        precision.alias("precision"),
        _div(tn, tn + fn).alias("npv"),
        _div(2.0 * precision * sensitivity, precision + sensitivity).alias("f1"),
        _div(tp + fn, n).alias("prevalence"),
        _div(tp, n).alias("detection_rate"),
        _div(tp + fp, n).alias("detection_prevalence"),
        ((sensitivity + specificity) / 2.0).alias("balanced_accuracy"),
    ]


def _reg_beta(x: str, a: str, b: str) -> str:
    return f"cast(reflect('{_BETA}', 'regularizedBeta', cast({x} as double), cast({a} as double), cast({b} as double)) as double)"


def _beta_quantile(q: float, a: str, b: str, steps: int = 60) -> str:
    """SQL for the q-quantile of Beta(a, b) by bisection on the regularized beta."""
    mid = "(acc.lo + acc.hi) / 2"
    return (
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0d, 'hi', 1d), "
        f"(acc, i) -> if({_reg_beta(mid, a, b)} < {q!r}d, "
        f"named_struct('lo', {mid}, 'hi', acc.hi), named_struct('lo', acc.lo, 'hi', {mid})), "
        f"acc -> {mid})"
    )


def significance_columns(level: float = 0.95) -> list[Column]:
    """Clopper-Pearson accuracy interval, one-sided accuracy p-value against
    the no-information rate, and McNemar's p-value, from tp, fp, fn, tn."""
    alpha = (1.0 - level) / 2.0
    x = "(tp + tn)"
    n = "(tp + fp + fn + tn)"
    nir = f"(try_divide(greatest(tp + fn, fp + tn), {n}))"
    lower = f"case when {n} = 0 then null when {x} = 0 then 0d else {_beta_quantile(alpha, x, f'{n} - {x} + 1')} end"
    upper = f"case when {n} = 0 then null when {x} = {n} then 1d else {_beta_quantile(1.0 - alpha, f'{x} + 1', f'{n} - {x}')} end"
    acc_p = f"case when {n} = 0 then null when {x} = 0 then 1d else {_reg_beta(nir, x, f'{n} - {x} + 1')} end"
    s = "(case when fp = fn then cast(fp - fn as double) * (fp - fn) else cast(abs(fp - fn) - 1 as double) * (abs(fp - fn) - 1) end / (fp + fn))"
    mcnemar = f"case when fp + fn = 0 then null else cast(reflect('{_ERF}', 'erfc', sqrt({s} / 2d)) as double) end"
    return [
        F.expr(lower).alias("acc_lower"),
        F.expr(upper).alias("acc_upper"),
        F.expr(acc_p).alias("acc_p"),
        F.expr(mcnemar).alias("mcnemar_p"),
    ]
