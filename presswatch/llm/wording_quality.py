"""Quality of documents by their wording: naive Bayes support vectors.

A text is the set of its n-grams of words and of word shapes (capitals, letters,
digits, signs, a word that repeats the one before). Each n-gram weighs as much as the
log of its share in good texts against poor ones, and a linear model with hinge loss,
fitted by dual coordinate descent, separates the two. What it learned is one weight
per n-gram hash, so a text of any length is scored in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from presswatch.llm.support import python_ready, sample_per_label, word_blocks

#: Texts learned per label. They are read whole; a text takes 32 KB at most on the driver.
SAMPLE_PER_LABEL = 2000
#: Bits of an n-gram's hash; longest n-grams of words and of shapes.
HASH_BITS, WORD_NGRAM, SHAPE_NGRAM = 18, 2, 3
#: Added to each n-gram's count; cost of a text on the wrong side; passes over the sample; parts for calibration.
SMOOTHING, COST, PASSES, PARTS = 1.0, 1.0, 20, 3
REMEMBERED_WORDS = 300_000
_SIZE = 1 << HASH_BITS
_RUNS = re.compile(r"(?P<letters>[^\W\d_]+)|(?P<digits>\d+)|(.)\3*", re.DOTALL)
_KNOWN: dict[bytes, bytes] = {}


def word_shape(word: str) -> str:
    """``a`` for a run of small letters, ``Aa`` for one with a capital first, ``AA``
    for other letters, ``0`` for digits, and one of each run of another character."""
    def short(run: re.Match) -> str:
        if letters := run["letters"]:
            return "a" if letters.islower() else "Aa" if len(letters) == 1 or letters[1:].islower() else "AA"
        return "0" if run["digits"] else run[3]

    return _RUNS.sub(short, word)


def _numbers(word: bytes) -> bytes:
    """A word's number and that of its shape, as 16 bytes."""
    text = word.decode("utf8", "replace")
    return xxhash.xxh64_digest(text.lower(), 1) + xxhash.xxh64_digest(word_shape(text), 2)


_EDGE, _REPEAT = np.frombuffer(_numbers(b"\n"), np.uint64), np.frombuffer(xxhash.xxh64_digest("=", 2), np.uint64)[0]


def ngrams(text: bytes) -> np.ndarray:
    """Hashes of the distinct n-grams of a text, ascending. Its start and end count
    as words, so that an empty text has n-grams too."""
    found, before = np.zeros(0, np.uint32), _EDGE[None]
    for words in word_blocks(text):
        if len(_KNOWN) > REMEMBERED_WORDS:
            _KNOWN.clear()
        for word in set(words).difference(_KNOWN):
            _KNOWN[word] = _numbers(word)
        coded = np.frombuffer(b"".join(map(_KNOWN.__getitem__, words)), np.uint64).reshape(-1, 2)
        found, before = _with_ngrams(found, before, coded)
    return _with_ngrams(found, before, _EDGE[None])[0]


def _with_ngrams(found: np.ndarray, before: np.ndarray, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``found`` with the n-grams that end in ``coded``, and the last words for what follows."""
    both, known = np.concatenate([before, coded]), len(before)
    both[known:, 1][both[known:, 0] == both[known - 1 : -1, 0]] = _REPEAT
    parts = [found]
    for numbers, longest in ((both[:, 0], WORD_NGRAM), (both[:, 1], SHAPE_NGRAM)):
        mixed = np.zeros(len(both), np.uint64)
        for n in range(min(longest, len(both))):
            # The n-gram of one word more, by the word that it starts with.
            mixed = (mixed[: len(both) - n] if n == 0 else mixed[1:]) * np.uint64(0x9E3779B97F4A7C15) + numbers[: len(both) - n]
            parts.append((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - HASH_BITS)).astype(np.uint32))
    found = np.sort(np.concatenate(parts))
    return found[np.append(True, found[1:] != found[:-1])], both[-(max(WORD_NGRAM, SHAPE_NGRAM) - 1) :]


def _packed(found: np.ndarray) -> bytes:
    """A set of hashes as numbers, or as a bit for each hash where that is shorter."""
    if len(found) * 32 < _SIZE:
        return found.tobytes()
    bits = np.zeros(_SIZE, bool)
    bits[found] = True
    return np.packbits(bits).tobytes()


def _unpacked(row: bytes) -> np.ndarray:
    return np.frombuffer(row, np.uint32) if len(row) * 8 < _SIZE else np.flatnonzero(np.unpackbits(np.frombuffer(row, np.uint8)))


@dataclass
class WordingModel:
    """Weight of each n-gram hash, and the logistic curve from margin to probability."""

    weights: np.ndarray = field(repr=False)
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found)) + self.bias)

    def probability(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.shift, -500, 500))))


def log_count_ratios(rows: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Log of each n-gram's share in texts labelled 1 against those labelled 0."""
    counts = np.full((2, _SIZE), SMOOTHING)
    for row, label in zip(rows, labels):
        counts[int(label), _unpacked(row)] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_margins(rows: list[bytes], labels: np.ndarray) -> WordingModel:
    """The hinge-loss model of scaled n-grams, by dual coordinate descent. Both labels
    weigh the same, however many texts they have."""
    ratios, draw = log_count_ratios(rows, labels), np.random.default_rng(1)
    sides, weights, bias, duals = np.where(labels == 1, 1.0, -1.0), np.zeros(_SIZE), 0.0, np.zeros(len(rows))
    most = COST * len(rows) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    for _ in range(PASSES):
        moved = 0.0
        for i in draw.permutation(len(rows)):
            found = _unpacked(rows[i])
            values = ratios[found] / np.sqrt(len(found))
            slack = sides[i] * (weights[found] @ values + bias) - 1
            dual = min(max(duals[i] - slack / (values @ values + 1), 0.0), most[i])
            if step := (dual - duals[i]) * sides[i]:
                weights[found] += step * values
                bias += step
                duals[i] = dual
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return WordingModel(weights * ratios, bias)


def fit_wording(rows: list[bytes], labels: np.ndarray) -> WordingModel | None:
    """The model of all rows, calibrated on margins that each part of them gets from a
    model of the others; None unless both labels occur."""
    if len(set(labels.tolist())) < 2:
        return None
    model, part = fit_margins(rows, labels), np.arange(len(rows)) % PARTS
    margins = np.array([model.margin(_unpacked(r)) for r in rows])
    for p in range(PARTS):
        others = np.flatnonzero(part != p)
        if len(set(labels[others].tolist())) == 2:
            partial = fit_margins([rows[i] for i in others], labels[others])
            margins[part == p] = [partial.margin(_unpacked(rows[i])) for i in np.flatnonzero(part == p)]
    model.slope, model.shift = _logistic(margins, labels)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak ridge."""
    data, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        w += np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2), data.T @ (y - p) - 1e-2 * w)
    return max(0.0, float(w[0])), float(w[1])


def learn_wording(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> WordingModel | None:
    """Fit on about ``per_label`` whole texts of each label (1 good, 0 poor), rows of
    ``labels`` that are ``held_out`` excepted. None unless both labels occur."""
    marked = labels.where(F.col(label).isin(0, 1) & ~(F.lit(False) if held_out is None else held_out))
    chosen = sample_per_label(marked.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")), "id", "y", per_label)

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_packed(ngrams(t.as_py() or b"")) for t in texts.cast(pa.binary())], pa.binary())

    texts = python_ready(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(F.broadcast(chosen), "id")
    rows = texts.select("id", "y", features("t").alias("f")).orderBy("id", "y", "f").collect()
    return fit_wording([bytes(r.f) for r in rows], np.array([r.y for r in rows]))


def wording_quality(docs: DataFrame, model: WordingModel | None, text: str = "text") -> Column:
    """Probability that a text column's value is good. Null counts as empty, and an
    empty text is scored by its start and end; without a model all scores are 0."""
    if model is None:
        return F.lit(0.0)
    shared = python_ready(docs).sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.probability(t.as_py() or b"") for t in batch.cast(pa.binary())], pa.float64())

    return score(F.col(text))


def wording_of_documents(spark, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table by its wording. One row in
    four is held out by its id, and nothing is learned from it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_wording(docs, spark.read.parquet(f"{folder}/labels.parquet"), held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), wording_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
