"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds the majority of the bits of its shingles'
hashes. Structured bit masks find the fingerprints that differ in few bits:
every bit gets a non-zero vector over two elements, of one dimension more than
the largest distance, and each non-zero direction gives a mask of the bits whose
vectors aren't orthogonal to it. The few vectors of a pair's differing bits
always leave a direction orthogonal to all of them, so every pair within the
distance agrees on some mask: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from presswatch.llm.support import ASCII_LOWER, ASCII_UPPER, join_by_size, python_ready, saved, word_blocks

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
#: Buckets with more fingerprints are divided by further masks over their free bits.
BUCKET = 1024
HASH_SEED = 42
_LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_LOWER.encode())


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 without a word."""
    ones, n = np.zeros(64, np.int64), 0
    for words in word_blocks(text.translate(_LOWER), shingle_words - 1):
        shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column; null and wordless texts have fingerprint 0."""
    python_ready(docs)

    @arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(x.as_py() or b"", shingle_words) for x in batch.cast(pa.binary())], pa.int64())

    return of_texts(F.col(text))


def covering_masks(fixed: int, distance: int) -> list[int]:
    """Masks that hold the bits of ``fixed`` and part of the others: any two
    numbers that agree on ``fixed`` and differ in at most ``distance`` bits
    agree on one of them."""
    free = [b for b in range(64) if not fixed >> b & 1]
    directions = range(1, 1 << distance + 1)
    masks = {fixed | sum(1 << b for k, b in enumerate(free) if (d & k % len(directions) + 1).bit_count() & 1) for d in directions}
    return sorted(m - (m >> 63 << 64) for m in masks)


def _bucket_links(distance: int):
    @arrow_udf("array<struct<a long, b long>>")
    def links(buckets: pa.Array) -> pa.Array:
        """Per bucket of ``struct<fp, node>``, enough links to connect what is connected in it."""
        found = []
        for bucket in buckets:
            values = bucket.values
            prints, nodes = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= distance  # unsigned: else it counts the bits of the absolute value
            left, out = np.ones(len(prints), bool), []
            for start in range(len(prints)):
                if left[start]:
                    group = edge = near[start]
                    while edge.any():
                        wider = near[edge].any(axis=0)
                        group, edge = group | wider, wider & ~group
                    left &= ~group
                    members = nodes[group]
                    out += [{"a": int(x), "b": int(members.min())} for x in members if x != members.min()]
            found.append(out)
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` (a > b) between the nodes of distinct fingerprints
    (``fp``, ``node``) that differ in at most ``distance`` bits.

    Within a bucket, links that a chain of others replaces may be left out. A
    crowded bucket goes through further masks over the bits still free, until
    too few bits are left for it to be crowded.
    """
    spark = prints.sparkSession
    masks, found = covering_masks(0, distance), []
    rows = prints.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    while True:
        keyed = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = saved(keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"))
        shared = join_by_size(keyed, sizes, ["mask", "key"], "inner")
        buckets = shared.where(F.col("n") <= BUCKET).groupBy("mask", "key").agg(F.collect_list(F.struct("fp", "node")).alias("bucket"))
        found.append(buckets.select(F.inline(_bucket_links(distance)(F.col("bucket")))))
        if not (crowded := [r.mask for r in sizes.where(F.col("n") > BUCKET).select("mask").distinct().collect()]):
            break
        finer = [(m, f) for m in crowded for f in covering_masks(m & (1 << 64) - 1, distance)]
        table = spark.createDataFrame(finer, "mask long, finer long")
        rows = shared.where(F.col("n") > BUCKET).join(F.broadcast(table), "mask").select("fp", "node", F.col("finer").alias("mask")).distinct()
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it (``root``), for every
    node with a link ``a``, ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then its smaller neighbours are. The number
    of links never grows, and the number of rounds grows with the logarithm of
    a component's size.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        before = after
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(links.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low).distinct())


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``,
    the smallest id reachable over fingerprints at most ``distance`` bits apart.

    Null and empty texts share fingerprint 0 and so one group. Rows of the same
    id each give a row. A null id keeps its fingerprint and joins the group of
    those that share it. An empty table gives an empty result.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(docs, text, shingle_words).alias("fp")))
    prints = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    roots = connected_components(near_links(prints.where("node is not null").select("fp", "node"), distance))
    groups = prints.join(roots, "node", "left").where("copies > 1 or root is not null").select("fp", F.coalesce("root", "node").alias("root"))
    joined = marked.join(groups, "fp", "left")
    return joined.select("doc_id", F.col("fp").alias("fingerprint"), F.coalesce("root", "doc_id").alias("component_id"))


def near_duplicates_of_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate group and fingerprint of every document of the
    ``documents`` table: 3-word shingles, at most 3 differing bits."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
