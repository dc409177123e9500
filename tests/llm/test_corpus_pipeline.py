"""The corpus pipeline from documents to sequences, on rows made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from presswatch.llm import packing

WORDS = {
    "en": "the thing that they think is here with another one because nobody knew where those people went after lunch".split(),
    "de": "und der Zug ist nicht über die große Brücke gefahren weil niemand wusste wohin diese Leute nachher gingen".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(lang, seed, n=40):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a near copy, a benchmark passage, personal data, a null text and a repeated row."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(("en", "de")[i % 2], i) for i in range(40)}
    item = sentence("en", 1000)
    texts |= {40: texts[2].upper(), 41: f"{sentence('en', 1001)} {item} {sentence('en', 1002)}", 42: sentence("en", 1003) + " mail a.person@mail.example", 43: None, 44: "", 45: "12 34 !"}
    rows = [(i, t, ("en", "de")[i % 2], "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(pieces):
    tokens = {}
    for p in pieces.orderBy("doc_id", "piece").collect():
        tokens.setdefault(p.doc_id, []).extend(p.tokens)
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    return {i: vocabulary.decode(t, skip_special_tokens=True) for i, t in tokens.items()}


def test_stages_keep_clean_documents_only(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "decontamination", "personal_data", "packing"]
    kept = texts_of(corpus_pipeline.run(spark, folder))
    assert set(kept) == set(range(40)) | {42}  # not 40 (a copy), 41 (holds a test item) or those without a letter
    assert "a.person" not in kept[42] and "@" in kept[42]


def test_each_stage_but_the_last_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
