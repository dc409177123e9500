"""Toxicity of documents by maximum-scoring segments.

Every token has a log-odds score of toxic against other texts, smoothed by a
Dirichlet prior that follows the tokens' overall frequency. A linear-time scan
finds all maximal segments of a text, and extreme-value statistics say how
surprising a segment's score is in a harmless text of that length. The evidence
of a text's significant segments becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from presswatch.llm.support import is_held_out, python_ready, sample_per_label, saved, strings, word_blocks

#: Texts learned per label, and the tasks that read them.
SAMPLE_PER_LABEL, LEARNING_TASKS = 2000, 6
#: Weight of the prior as a share of what was counted; cost of every token, which keeps segments short.
PRIOR_SHARE, TOKEN_COST = 0.05, 0.5
#: Shortest word start that stands for words never seen, and texts it must occur in.
STEM, STEM_TEXTS = 4, 3
#: Segments this likely in a harmless text don't count.
SIGNIFICANT = 0.05
REMEMBERED_WORDS = 600_000
_LETTERS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """A word and its starts, which end in ``*``. The one with the surest
    log-odds speaks for the word, so its unseen forms count too."""
    return [word, *(word[:n] + "*" for n in range(len(word), STEM - 1, -1))]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last entry with a smaller sum before
    for at in np.flatnonzero(scores > 0):
        start, left, right = int(at), total[at], total[at + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            start, left = found[k][0], found[k][2]
            del found[k:]
        found.append((start, int(at) + 1, left, right, k))
    return [(s, e, float(right - left)) for s, e, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Token scores, extreme-value parameters and the final logistic curve."""

    log_odds: dict[str, float]
    decay: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    shift: float = 0.0
    known: dict[bytes, float] = field(default_factory=dict)

    def word_scores(self, text: bytes) -> np.ndarray:
        parts = [np.zeros(0)]
        for words in word_blocks(text):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                tokens = _LETTERS.findall(word.decode("utf8", "replace").lower())
                self.known[word] = sum((max((self.log_odds.get(f, 0.0) for f in features(t)), key=abs) for t in tokens), -TOKEN_COST)
            parts.append(np.fromiter(map(self.known.__getitem__, words), float, len(words)))
        return np.concatenate(parts)

    def passages(self, text: bytes) -> tuple[list[tuple[int, int, float]], float]:
        """The significant segments of a text, and its evidence: their scores in
        units of the extreme-value law, less what its length makes likely."""
        scores = self.word_scores(text)
        chance = np.log(self.size * max(1, len(scores)))
        rare = [s for s in maximal_segments(scores) if -np.expm1(-np.exp(min(50.0, chance - self.decay * s[2]))) < SIGNIFICANT]
        return rare, self.decay * sum(s[2] for s in rare) - chance

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -500, 500))))


def texts_per_feature(sample: DataFrame) -> dict[str, tuple[int, int]]:
    """How many harmless and how many toxic texts hold each feature that two texts
    or more hold. The empty text stands for the sum over all features."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
                # Once per text, so that a text that repeats itself weighs no more.
                own = {f for token in set(_LETTERS.findall(text.lower())) for f in features(token)}
                found[label].update(own)
                found[label][""] += len(own)
        names = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in found)], ["feature", "good", "bad"])

    parts = sample.select("label", "text").mapInArrow(count, "feature string, good long, bad long")
    counts = parts.groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).where("good + bad > 1")
    return {r.feature: (r.good, r.bad) for r in counts.collect()}


def token_log_odds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Log-odds of toxic against harmless texts for each feature, shrunk by two
    standard deviations towards zero."""
    n, log_odds = counts[""], {}
    for f, (good, bad) in counts.items():
        if f and bad + good >= (STEM_TEXTS if f[-1] == "*" else 2):
            prior = PRIOR_SHARE * (bad + good)
            shares = [(k + prior * m / sum(n)) / (m * (1 + PRIOR_SHARE)) for k, m in ((bad, n[1]), (good, n[0]))]
            odds = math.log(shares[0] / (1 - shares[0])) - math.log(shares[1] / (1 - shares[1]))
            spread = math.sqrt(sum(1 / (k + prior * m / sum(n)) for k, m in ((bad, n[1]), (good, n[0]))))
            log_odds[f] = math.copysign(max(0.0, abs(odds) - 2 * spread), odds)
    return log_odds


def fit_chance(harmless: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """``decay`` and ``size`` of the extreme-value law that the best segments of
    harmless texts follow. Tasks send each text's length and best score, and how
    often each word score occurs."""
    shared = harmless.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, lengths, times = [], [], Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                if len(scores := shared.value.word_scores(value.as_py())):
                    tops.append(max((s[2] for s in maximal_segments(scores)), default=0.0))
                    lengths.append(len(scores))
                    times.update(dict(zip(*(x.tolist() for x in np.unique(scores, return_counts=True)))))
        yield pa.RecordBatch.from_pydict({"tops": [np.array(tops, float)], "lengths": [np.array(lengths, float)], "scores": [np.array(list(times), float)], "times": [np.array(list(times.values()), float)]})

    parts = harmless.select("text").mapInArrow(measure, "tops array<double>, lengths array<double>, scores array<double>, times array<double>").collect()
    tops, lengths, scores, times = (np.array([x for part in parts for x in part[i]]) for i in range(4))
    if not len(tops):
        return 1.0, 1.0
    decay = _decay(scores, times)
    return decay, float(np.exp(np.mean(decay * tops - np.log(lengths)) - np.euler_gamma))


def _decay(scores: np.ndarray, times: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) is 1, when each
    score occurs so many times."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.average(np.exp(np.minimum(middle * scores, 600)), weights=times) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak ridge."""
    scale = max(1.0, float(np.abs(x).max()))
    data, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        w += np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2), data.T @ (y - p) - 1e-2 * w)
    return max(0.0, float(w[0] / scale)), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                   per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel | None:
    """Fit on about ``per_label`` whole texts of each label, held-out rows excepted;
    None unless both labels occur. Tasks count and score the texts, so no text
    reaches the driver, however long it is."""
    marked = labels.where(F.col(label).isin(0, 1) & ~is_held_out(doc_id)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = sample_per_label(marked, "id", "label", per_label)
    texts = python_ready(docs).where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "id").select("label", "text").repartition(LEARNING_TASKS))
    counts = texts_per_feature(sample)
    if not all(counts.get("", (0, 0))):
        return None
    model = ToxicityModel(token_log_odds(counts))
    model.decay, model.size = fit_chance(sample.where("label = 0"), model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.passages(x.as_py())[1] for x in batch.cast(pa.binary())], pa.float64())

    found = np.array(sorted(map(tuple, sample.select(evidence("text"), "label").collect())), float)
    model.slope, model.shift = _logistic(found[:, 0], found[:, 1])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> Column:
    """``struct<score, passages>`` of a text column: the probability of being
    toxic, and the significant passages as ``struct<start, end, score>`` in words.

    Null and empty texts have no passage and the score of a harmless text; all
    scores are 0 when nothing was learned.
    """
    kind = "struct<score double, passages array<struct<start int, end int, score double>>>"
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<struct<start int, end int, score double>>").alias("passages"))
    shared = python_ready(docs).sparkSession.sparkContext.broadcast(model)

    @arrow_udf(kind)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        for batch in batches:
            scores, spans = [], []
            for value in batch.cast(pa.binary()):
                found, evidence = learned.passages(value.as_py() or b"")
                scores.append(learned.probability(evidence))
                spans.append([{"start": s, "end": e, "score": x} for s, e, x in found])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["score", "passages"])

    return judge(F.col(text))


def toxicity_of_documents(spark, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from the
    labelled rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")
