"""From raw documents to training sequences, stage by stage.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table of a folder.
Every stage's result is written to the shared folder that ``spark.checkpoint.dir``
names and read from there, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from presswatch.llm.decontamination import contaminated_documents
from presswatch.llm.language import UNDETERMINED, identify_language, learn_languages
from presswatch.llm.near_duplicates import near_duplicate_groups
from presswatch.llm.packing import VOCABULARY, pack_documents
from presswatch.llm.pii import surrogate_key, with_surrogates
from presswatch.llm.support import join_by_size, saved
from presswatch.session import run_dir


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with that language in ``lang``.
    Null texts and texts without a letter go. Without any labelled document
    there is nothing to tell languages by, and all stay."""
    trees = learn_languages(docs)
    if trees is None:
        return docs
    found = docs.withColumn("lang", identify_language(docs, trees)["lang"])
    return found.where(F.col("lang") != UNDETERMINED)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows
    that repeat an id stay together; rows without an id stay."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return _without(docs, contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return with_surrogates(docs, surrogate_key(spark))


def in_training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", in_training_sequences),
]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_by_size(docs, saved(rejected.select("doc_id").distinct()), "doc_id", "left_anti")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of the ``documents`` table, after all stages."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
