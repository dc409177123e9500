"""Removal of long passages that repeat across documents.

A window is a run of words. Every window holds an anchor, the smallest hash of
the shorter runs in it, and equal windows have equal anchors. A count-min sketch
of how many documents hold each anchor therefore never underestimates how many
hold a window. Each task sketches its own documents, the sketches are added up,
and a second pass groups exactly those windows that the sketch calls repeated.
A small sketch lets more windows through, but never loses one.

Windows are shuffled once: each group finds its first document where it lies.
Only groups of very many documents, which one task shouldn't hold, are found by
an aggregate and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128, xxh3_128_digest

from presswatch.llm.support import join_by_size, python_ready, saved, word_blocks

WINDOW_WORDS = 50
#: The sketch: rows of 2**SKETCH_BITS cells each. Its last form, one bit a cell, is 32 MB.
SKETCH_ROWS, SKETCH_BITS = 2, 27
#: Windows whose anchor more documents hold than this count as common.
COMMON_DOCS = 1000
REMEMBERED_WORDS = 500_000
#: Odd multipliers of the two rolling hashes, and of the sketch's rows.
_ROLL = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_CELLS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_BITMAP = 1 << 15
_WORDS: dict[bytes, bytes] = {}
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of each multiplier and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [np.cumprod(np.full(max(n, 1 << 16), x, np.uint64)) for m in _ROLL for x in (m, pow(m, -1, 1 << 64))]
    return _POWERS


def _hashed(words: list[bytes]) -> np.ndarray:
    """Two 64-bit numbers for each word."""
    if len(_WORDS) > REMEMBERED_WORDS:
        _WORDS.clear()
    for word in set(words).difference(_WORDS):
        _WORDS[word] = xxh3_128_digest(word)
    return np.frombuffer(b"".join(map(_WORDS.__getitem__, words)), np.uint64).reshape(-1, 2)


def _runs(sums: np.ndarray, length: int, which: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the running sums of one hash."""
    return (sums[length:] - sums[:-length]) * _powers(len(sums))[2 * which + 1][: len(sums) - length]


def windows(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a text's windows: the first one's start, both hashes, anchors."""
    done = 0
    for words in word_blocks(text, length - 1):
        at = done - min(done, length - 1)
        done = at + len(words)
        if len(words) < length:
            continue
        values, powers = _hashed(words), _powers(len(words) + 1)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[:, i] * powers[2 * i][: len(words)])]) for i in (0, 1)]
        short = (length + 1) // 2
        lowest, width = _runs(sums[0], short, 0), 1
        while width < length - short + 1:
            step = min(width, length - short + 1 - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        yield at, _runs(sums[0], length, 0), _runs(sums[1], length, 1), lowest


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The sketch cell of each anchor, one line for each row of the sketch."""
    return np.stack([(anchors * np.uint64(m) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64) + (row << SKETCH_BITS) for row, m in enumerate(_CELLS[:SKETCH_ROWS])])


def _sketched(length: int):
    @arrow_udf("struct<digest binary, n_words long, cells array<int>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Digest of a text's words, their number, and the cells of its anchors."""
        for batch in batches:
            digests, sizes, cells = [], [], []
            for value in batch.cast(pa.binary()):
                text, whole, n = value.as_py() or b"", xxh3_128(), 0
                for words in word_blocks(text):
                    whole.update(b" ".join(words) + b" ")
                    n += len(words)
                anchors = [np.unique(a) for _, _, _, a in windows(text, length)]
                digests.append(whole.digest())
                sizes.append(n)
                cells.append(_cells(np.unique(np.concatenate(anchors))).ravel().astype(np.int32) if anchors else np.zeros(0, np.int32))
            ends = pa.array(np.cumsum([0, *map(len, cells)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *cells])))
            yield pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), lists], ["digest", "n_words", "cells"])

    return sketch(F.col("text"))


def _repeated_cells(cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """One bit for each cell of the sketch that counted more than one document,
    and the sorted cells that counted more than ``COMMON_DOCS``."""
    repeated = cells.groupBy("cell").count().where("count > 1")
    maps = repeated.groupBy((F.col("cell") / _BITMAP).cast("int").alias("k")).agg(
        F.bitmap_construct_agg(F.col("cell").cast("long") % _BITMAP).alias("bits"),
        F.collect_list(F.when(F.col("count") > COMMON_DOCS, F.col("cell"))).alias("common"))
    found, common = np.zeros(SKETCH_ROWS << SKETCH_BITS - 3, np.uint8), []
    for row in maps.toLocalIterator():
        found[row.k * _BITMAP // 8 :][: _BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
        common += row.common
    return found, np.sort(np.array(common, np.int64))


def _likely_windows(docs: DataFrame, repeated: np.ndarray, common: np.ndarray, length: int) -> DataFrame:
    """The windows that the sketch calls repeated: two hashes, document, start, and
    whether they are common. Equal windows are all common, or none is."""
    shared = docs.sparkSession.sparkContext.broadcast((repeated, np.append(common, SKETCH_ROWS << SKETCH_BITS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, often = shared.value
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for at, one, two, anchors in windows(value.as_py() or b"", length):
                    cells = _cells(anchors)
                    likely = np.flatnonzero((bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(axis=0))
                    if len(likely):
                        cells = cells[:, likely]
                        in_many = (often[np.searchsorted(often, cells)] == cells).all(axis=0)
                        yield pa.RecordBatch.from_arrays([pa.array(one[likely].view(np.int64)), pa.array(two[likely].view(np.int64)), pa.array(np.full(len(likely), doc_id)), pa.array(likely + at), pa.array(in_many)], ["one", "two", "doc_id", "start", "common"])

    return docs.select("doc_id", "text").mapInArrow(find, "one long, two long, doc_id long, start long, common boolean")


def _later_windows(likely: DataFrame) -> DataFrame:
    """``doc_id, start`` of each window that a document with a smaller id holds too."""
    # A common window is grouped with those of its own document only, and looked up below.
    group = Window.partitionBy("one", "two", F.when(F.col("common"), F.col("doc_id")))
    found = saved(likely.withColumn("first", F.min("doc_id").over(group)).where("common or first < doc_id"))
    common = found.where("common").drop("first")
    later = join_by_size(common, saved(_first_holders(common, ["one", "two"])), ["one", "two"], "inner").where("first < doc_id")
    return found.where("not common").select("doc_id", "start").union(later.select("doc_id", "start"))


def _first_holders(rows: DataFrame, key: list[str]) -> DataFrame:
    """The smallest document of each key that several documents hold. Saved before
    it is joined, so that the join can leave a very common key where it is, or split it."""
    ends = rows.groupBy(*key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return ends.where("first < last").drop("last")


def _merged(starts: str):
    @arrow_udf("array<long>")
    def merge(lists: pa.Array) -> pa.Array:
        """Starts of windows as runs: first start, last start, and so on."""
        found = []
        for value in lists:
            own = np.unique(value.values.to_numpy())
            breaks = np.flatnonzero(np.diff(own) > 1)
            found.append(np.stack([own[np.r_[0, breaks + 1]], own[np.r_[breaks, len(own) - 1]]], axis=1).ravel())
        return pa.array(found, pa.list_(pa.int64()))

    return merge(F.col(starts))


def _kept(length: int):
    @arrow_udf("struct<n_words long, n_removed long, text string>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        """What is left of each text without the words in its runs of windows."""
        sizes, removed, kept = [], [], []
        for text, run in zip(texts.cast(pa.binary()), runs):
            words = [w for block in word_blocks(text.as_py() or b"") for w in block]
            left, at = [], 0
            for first, last in zip(*[iter(run.as_py() or ())] * 2):
                left += words[at : max(at, first)]
                at = max(at, last + length)
            left += words[at:]
            sizes.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf8", "replace"))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])

    return cut


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = WINDOW_WORDS) -> DataFrame:
    """Remove from every document the words of each ``length``-word window that
    also occurs in a document with a smaller id.

    One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the
    words left, joined by single spaces. Null and short texts keep all they
    have; a passage that only repeats within its document stays. An id must
    stand for one text; equal rows give equal results. Documents without an id
    stay whole and remove nothing elsewhere.
    """
    docs = python_ready(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    marked = saved(docs.where("doc_id is not null").select("doc_id", _sketched(length).alias("s")).select("doc_id", "s.*"))
    # Of texts equal word for word, only the first needs a closer look.
    firsts = saved(_first_holders(marked.where(F.col("n_words") >= length), ["digest"]))
    copies = saved(join_by_size(marked.select("digest", "doc_id", "n_words"), firsts, "digest", "inner").where("doc_id > first").select("doc_id", "n_words").distinct())
    cells = join_by_size(marked, copies.select("doc_id"), "doc_id", "left_anti").select(F.explode("cells").alias("cell"))
    repeated, common = _repeated_cells(cells)
    closer = join_by_size(docs.where("doc_id is not null"), copies.select("doc_id"), "doc_id", "left_anti")
    runs = _later_windows(_likely_windows(closer, repeated, common, length)).groupBy("doc_id").agg(F.collect_list("start").alias("starts")).select("doc_id", _merged("starts").alias("runs"))
    whole = copies.select("doc_id", F.array(F.lit(0).cast("long"), F.col("n_words") - length).alias("runs"))
    removed = saved(runs.union(whole))
    joined = join_by_size(docs, removed, "doc_id", "left", F.size("runs"))
    return joined.select("doc_id", _kept(length)(F.col("text"), F.col("runs")).alias("k")).select("doc_id", "k.*")


def unrepeated_text_of_documents(spark, folder: str) -> DataFrame:
    """How much of every document of the ``documents`` table repeats an earlier
    document, and the SHA-256 of what is left."""
    found = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
