"""Quality rules: hard limits on document statistics, then boosted trees.

Statistics that any reader can check (length, repeated words and lines, symbols)
describe a document. Plain limits reject the clear cases; gradient-boosted trees,
trained on a bounded labelled sample, judge the rest. More symbols, repeated
lines or repeated words can never raise a document's score. The trees are
flattened into arrays, so a batch of documents is scored level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from presswatch.llm.support import ASCII_UPPER, is_held_out, python_ready, sample_per_label, word_blocks

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 50, 50, 3
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stops")
#: What the trees see, with the direction in which it may move the score (0: either).
MEASURES = (("words", 0), ("word_length", 0), ("symbols", -1), ("repeated_lines", -1), ("repeated_words", -1), ("words_per_line", 0), ("capitals", 0), ("stops", 0))
SAMPLE_PER_LABEL, TREES, DEPTH, BINS, RATE = 5000, 60, 3, 32, 0.2


def text_counts(text: str) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text."""
    raw, ids = text.encode("utf8", "replace"), {}
    parts = [np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)) for words in word_blocks(raw)]
    codes = np.concatenate([np.zeros(0, np.int64), *parts])
    n, repeated = len(codes), 0
    if n >= REPEAT_WINDOW:
        windows = codes[: n - REPEAT_WINDOW + 1]
        for k in range(1, REPEAT_WINDOW):  # numbers of ever longer runs of words
            if k > 1:
                windows = np.unique(windows, return_inverse=True)[1]
            windows = windows * len(ids) + codes[k : n - REPEAT_WINDOW + 1 + k]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        covered, again = np.zeros(n, bool), times[which] > 1
        for k in range(REPEAT_WINDOW):
            covered[k : k + len(again)] |= again
        repeated = int(covered.sum())
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(raw) - len(raw.translate(None, ASCII_UPPER.encode())), text.count("."))


def measures(counts: np.ndarray) -> np.ndarray:
    """Rows of ``MEASURES`` from rows of ``COUNTS``."""
    n, chars, symbols, dup_lines, repeats, lines, upper, stops = counts.astype(float).T
    words = np.maximum(n, 1)
    return np.stack([n, chars / words, symbols / words, dup_lines / np.maximum(lines, 1), repeats / words, n / np.maximum(lines, 1), upper / np.maximum(chars, 1), stops / words], axis=1)


@dataclass
class QualityTrees:
    """Complete binary trees in arrays: row ``t`` has tree ``t``, its inner nodes
    level by level, then its leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_quality(x: np.ndarray, y: np.ndarray) -> QualityTrees:
    """Boosted trees for labels 0 and 1, which respect the directions of ``MEASURES``."""
    directions = [d for _, d in MEASURES]
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    share = float(np.clip(y.mean(), 0.01, 0.99))
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(y), base), 2**DEPTH - 1
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        bounds, node = {0: (-np.inf, np.inf)}, np.zeros(len(y), np.int64)
        for k in range(inner):
            here, (low, high) = node == k, bounds[k]
            best = _best_split(binned[here], gradient[here], weight[here], cuts, directions, low, high)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if best:
                j, cut, left, right = best
                feature[k], threshold[k], middle = j, cuts[j][cut], (left + right) / 2
                if directions[j]:
                    bounds[2 * k + 1 + (directions[j] > 0)], bounds[2 * k + 1 + (directions[j] < 0)] = (middle, high), (low, middle)
            node[here] = 2 * k + 1 + (x[here, feature[k]] > threshold[k])
        sums, weights = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = RATE * np.array([np.clip(s / (w + 1), *bounds[inner + i]) for i, (s, w) in enumerate(zip(sums, weights))])
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return QualityTrees(np.stack(features), np.stack(thresholds), np.stack(leaves), base)


def _best_split(binned, gradient, weight, cuts, directions, low, high):
    """Feature, cut and the two sides' values of the split with most gain, or None."""
    best, found = 1e-6, None
    for j, own in enumerate(cuts):
        g, w, n = (np.cumsum(np.bincount(binned[:, j], v, len(own) + 1)) for v in (gradient, weight, np.ones(len(gradient))))
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
        left, right = np.clip(g[:-1] / (w[:-1] + 1), low, high), np.clip((g[-1] - g[:-1]) / (w[-1] - w[:-1] + 1), low, high)
        gain[((right - left) * directions[j] < 0) | (n[:-1] < 5) | (n[-1] - n[:-1] < 5)] = 0
        if len(gain) and gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (j, cut, left[cut], right[cut])
    return found


def document_counts(docs: DataFrame, text: str = "text") -> Column:
    """Struct of ``COUNTS`` for a text column; zeros for null and empty texts."""
    python_ready(docs)

    @arrow_udf("struct<" + ", ".join(f"{c} long" for c in COUNTS) + ">")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([text_counts(x.as_py() or "") for x in batch], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], list(COUNTS))

    return count(F.col(text))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
                  per_label: int = SAMPLE_PER_LABEL) -> QualityTrees | None:
    """Fit on about ``per_label`` documents of each label, held-out rows
    excepted; None unless both labels occur."""
    marked = labels.where(F.col(label).isin(0, 1) & ~is_held_out(doc_id)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y"))
    chosen = sample_per_label(marked, "id", "y", per_label)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(F.broadcast(chosen), "id")
    found = rows.select("id", "y", document_counts(rows, "t").alias("c")).select("id", "y", "c.*").orderBy("id").collect()
    y = np.array([r.y for r in found], float)
    return fit_quality(measures(np.array([r[2:] for r in found])), y) if len(set(y)) == 2 else None


def judged_documents(docs: DataFrame, trees: QualityTrees | None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` (too short or
    mostly repeats), ``quality`` (0 to 1) and ``kept``.

    Null and empty texts have no words and fail. Without trees every document
    that passes the limits has quality 1. Repeated rows are judged alike.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), document_counts(docs, text).alias("c")).select("doc_id", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quality = F.lit(1.0)
    if trees is not None:
        shared = docs.sparkSession.sparkContext.broadcast(trees)

        @arrow_udf("double")
        def score(*counts: pa.Array) -> pa.Array:
            return pa.array(shared.value.probability(measures(np.stack([c.to_numpy(zero_copy_only=False) for c in counts], axis=1))))

        quality = score(*COUNTS)
    return found.withColumn("base_failed", failed).withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_of_documents(spark, folder: str) -> DataFrame:
    """Statistics and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = judged_documents(docs, learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
