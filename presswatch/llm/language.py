"""Language identification by prediction by partial matching.

For every language a variable-order context tree over bytes is learned from
labelled texts: how often each byte followed each context of up to
``MAX_ORDER`` bytes. A text's code length under a language is the sum over its
bytes of the bits that the longest known context needs; each context that has
not seen the byte first charges its escape. Statistics stay frozen while
scoring, so code lengths are exact and a text's score depends on nothing but
the text. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from presswatch.llm.support import is_held_out, python_ready, sample_per_label

MAX_ORDER = 3
#: Texts learned per language, and the tasks that count their contexts.
SAMPLE_PER_LANGUAGE, LEARNING_TASKS = 400, 6
UNDETERMINED = "und"
#: Bytes scored at once; bounds the memory of a very long text.
BLOCK = 1 << 19

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class ContextTrees:
    """The trees of all languages over one shared set of nodes.

    Node 0 of a level stands for "never seen". ``child[k][node, byte]`` is the
    node one byte longer; ``bits[k][node, language]`` codes the node's last byte
    after the bytes before it; ``escape[k][node, language]`` is what the node
    charges as a context when it has not seen the next byte.
    """

    languages: tuple[str, ...]
    child: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for ``text``."""
        total, data = np.zeros(len(self.languages)), text.translate(_LOWER)
        for start in range(0, len(data), BLOCK):
            lead = min(start, MAX_ORDER)
            part = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start) + lead, start - lead)
            total += self._bits_of(part, lead)
        return total

    def _bits_of(self, part: np.ndarray, lead: int) -> np.ndarray:
        contexts = [np.zeros(len(part), np.int32)]
        nodes = [part.astype(np.int32) + 1]
        for k in range(1, MAX_ORDER + 1):
            context = np.zeros(len(part), np.int32)
            context[k:] = nodes[-1][k - 1 : -1]
            contexts.append(context)
            nodes.append(self.child[k - 1].take((context << 8) + part))
        total = np.zeros(len(self.languages))
        left = np.arange(lead, len(part))
        for k in range(MAX_ORDER, -1, -1):
            node = nodes[k][left]
            known = node > 0
            total += _sum_rows(self.bits[k], node[known])
            left = left[~known]
            if k:
                total += _sum_rows(self.escape[k - 1], contexts[k][left])
        return total


def _sum_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows)) @ table.take(rows, axis=0)


Counts = tuple[np.ndarray, np.ndarray]


def _merged(parts: list[Counts]) -> Counts:
    """Distinct byte strings, ascending, and how often they occur in all parts."""
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def context_counts(text: bytes) -> list[Counts]:
    """For each order, the byte strings of a context and the byte after it, as numbers,
    with their counts."""
    data, parts = text.translate(_LOWER), [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] for _ in range(MAX_ORDER + 1)]
    for start in range(0, len(data), BLOCK):
        for k in range(MAX_ORDER + 1):
            lead = min(start, k)
            part = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start) + lead, start - lead).astype(np.int64)
            if len(part) > k:
                parts[k].append(np.unique(sum(part[i : len(part) - k + i] << 8 * (k - i) for i in range(k + 1)), return_counts=True))
    return [_merged(p) for p in parts]


def fit_context_trees(counted: dict[str, list[Counts]]) -> ContextTrees | None:
    """Trees from each language's counts by order; None without a language."""
    languages = tuple(sorted(counted))
    if not languages:
        return None
    child, bits, escape = [], [], []
    grams = np.arange(256)
    uniform = np.full((257, len(languages)), 8.0)
    for k in range(MAX_ORDER + 1):
        longer = np.arange(256) if k == 0 else np.unique(np.concatenate([counted[name][k][0] for name in languages]))
        counts = np.zeros((len(longer), len(languages)), np.int64)
        for i, name in enumerate(languages):
            counts[np.searchsorted(longer, counted[name][k][0]), i] = counted[name][k][1]
        if k == 0:
            parent, n_parents, shorter = np.zeros(256, np.int64), 1, uniform[1:]
        else:
            parent, n_parents = np.searchsorted(grams, longer >> 8), len(grams)
            table = np.zeros((n_parents + 1, 256), np.int32)
            table[parent + 1, longer & 255] = np.arange(1, len(longer) + 1)
            child.append(table)
            shorter = bits[-1][np.searchsorted(grams, longer & (1 << 8 * k) - 1) + 1]
        followed, kinds = np.zeros((2, n_parents, len(languages)))
        np.add.at(followed, parent, counts)
        np.add.at(kinds, parent, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(followed > 0, np.log2((followed + kinds) / kinds), 0.0)
            own = np.log2((followed + kinds)[parent] / counts)
        cost = np.where(counts > 0, own, leave[parent] + shorter)
        bits.append(np.vstack([np.zeros(len(languages)), cost]))
        if k:
            escape.append(np.vstack([np.zeros(len(languages)), leave]))
        grams = longer
    return ContextTrees(languages, child, bits, escape)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Fit on about ``per_language`` whole labelled texts of each language, held-out
    rows excepted. Tasks count contexts, so no text reaches the driver."""
    usable = python_ready(docs).where(~is_held_out(doc_id) & F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[list[Counts]]] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for order, new in zip(found.setdefault(name, [[] for _ in range(MAX_ORDER + 1)]), context_counts(value.as_py())):
                    order.append(new)
                    if len(order) == 100:
                        order[:] = [_merged(order)]
        for name, orders in found.items():
            for k, (grams, counts) in enumerate(map(_merged, orders)):
                yield pa.RecordBatch.from_pydict({"lang": [name], "k": pa.array([k], pa.int32()), "grams": [grams.tobytes()], "counts": [counts.tobytes()]})

    # Few tasks, as each sends its own list of contexts.
    sample = sample_per_label(usable, "id", "lang", per_language).select("lang", "text").repartition(LEARNING_TASKS)
    counted: dict[str, list[list[Counts]]] = {}
    for r in sample.mapInArrow(count, "lang string, k int, grams binary, counts binary").collect():
        counted.setdefault(r.lang, [[] for _ in range(MAX_ORDER + 1)])[r.k].append((np.frombuffer(r.grams, np.int64), np.frombuffer(r.counts, np.int64)))
    return fit_context_trees({name: [_merged(parts) for parts in orders] for name, orders in counted.items()})


def identify_language(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> Column:
    """``struct<lang, score>`` of a text column: the language with the shortest
    code and its share of the posterior (even prior).

    Null texts, texts without a letter, and all texts when nothing was learned
    give ``und`` with score 0.
    """
    if trees is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    shared = python_ready(docs).sparkSession.sparkContext.broadcast(trees)

    @arrow_udf("struct<lang string, score double>")
    def shortest_code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch.cast(pa.binary()):
                lengths = model.code_lengths(value.as_py() or b"")
                best = int(lengths.argmin())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp2(np.clip(lengths[best] - lengths, -1000, 0)).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter, shortest_code(F.col(text))).otherwise(nothing)


def language_of_documents(spark, folder: str) -> DataFrame:
    """Language of every document of the ``documents`` table, learned from the
    labelled rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), identify_language(docs, learn_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
