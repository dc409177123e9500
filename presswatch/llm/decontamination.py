"""Benchmark decontamination: test items found inside documents.

Items are divided by size. An item's signature is the smallest hashes of its
shingles, as many as the largest item of its size class may miss, and one more.
A document that holds the wanted share of an item's shingles can't avoid all of
them, so looking a document's shingles up among the signatures finds every
candidate, however long the document is. Hashes are ranked by how many documents
hold them first, so a phrase that stands everywhere is in no signature unless
its item has little else. Exact containment of the shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from presswatch.llm.support import join_by_size, saved

SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
_WORD_GAP = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _WORD_GAP), "")


def _each_shingle(make, length: int = SHINGLE_WORDS) -> Column:
    """``make`` of the first position of each run of ``length`` words in the column
    ``words``. Fewer words are one shingle, no words none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    return F.when(F.size("words") > 0, F.transform(starts, make)).otherwise(F.array())


def _shingle_hashes(length: int = SHINGLE_WORDS) -> Column:
    return _each_shingle(lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(length))), length)


def _shingles() -> Column:
    return F.array_distinct(_each_shingle(lambda i: F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " ")))


def candidate_pairs(read: DataFrame, known: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Distinct ``doc_id``, ``item_id`` where the document holds a shingle of the
    item's signature. ``read`` has ``doc_id`` and ``hash``, a row for each shingle;
    ``known`` has ``item_id``, ``item_row`` (one number for each row) and ``hashes``."""
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))  # the largest size of the item's class
    missable = F.floor((1 - containment) * size_class + 1e-9)
    wanted = known.select("item_id", "item_row", missable.alias("missable"), F.explode("hashes").alias("hash"))
    hits = saved(join_by_size(read, saved(wanted.select("hash").distinct()), "hash", "inner").distinct())
    spread = hits.groupBy("hash").agg(F.floor(F.log2(F.count("*"))).alias("spread"))
    ranked = wanted.join(spread, "hash", "left").withColumn("rank", F.row_number().over(Window.partitionBy("item_row").orderBy("spread", "hash")))
    signatures = saved(ranked.where("rank <= missable + 1").select("item_id", "hash").distinct())
    return join_by_size(hits, signatures, "hash", "inner").select("doc_id", "item_id").distinct()


def contaminated_documents(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
                           item_id: str = "item_id", containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and test item of which it holds at least the share
    ``containment`` of distinct five-word shingles: ``doc_id``, ``item_id``,
    ``containment``.

    Case and punctuation don't count. An item of under five words is found where
    these words stand in a row. Null and wordless texts match nothing, rows without
    an id are left out, equal rows give one, and an empty table gives none.
    """
    known = items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words")).where("item_id is not null and size(words) > 0")
    known = known.select("item_id", F.size("words").alias("n"), _shingles().alias("item"), F.array_distinct(_shingle_hashes()).alias("hashes")).distinct()
    known = saved(known.withColumn("item_row", F.monotonically_increasing_id()))

    read = docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words")).where("doc_id is not null")
    short = [r.n for r in known.where(F.col("n") < SHINGLE_WORDS).select("n").distinct().collect()]
    hashes = read.select("doc_id", F.explode(F.concat(_shingle_hashes(), *map(_shingle_hashes, sorted(short)))).alias("hash"))
    pairs = saved(candidate_pairs(hashes, known, containment))

    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")) if short else F.lit(None).cast("string")
    found = join_by_size(read, pairs, "doc_id", "inner").select("doc_id", "item_id", spaced.alias("spaced"), _shingles().alias("document"))
    in_a_row = F.col("spaced").contains(F.concat(F.lit(" "), F.col("item")[0], F.lit(" "))).cast("double")
    shared = F.when(F.col("n") < SHINGLE_WORDS, in_a_row).otherwise(F.size(F.array_intersect("document", "item")) / F.size("item"))
    verified = join_by_size(found, known.select("item_id", "n", "item"), "item_id", "inner", F.size("item"))
    return verified.select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= containment).distinct()


def benchmark_in_documents(spark, folder: str) -> DataFrame:
    """Every item of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
