"""The wording model on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.llm import wording_quality as wording

SCHEMA = "doc_id long, text string, id string, y int, t string, f string"


def text(seed, good):
    draw = random.Random(seed)
    words = [draw.choice("the old river runs past a small town and its quiet mill".split()) + draw.choice(["", "s", "ly"]) for _ in range(draw.randrange(20, 90))]
    return " ".join(words if good else [w.upper() + "!!" if seed % 4 else w + "&&&" for w in words])


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, text(i, i % 3 > 0), "x", 5, "t", "f") for i in range(240)]
    rows += [(900, None, "x", 5, "t", "f"), (901, "", "x", 5, "t", "f"), (902, " \n ", "x", 5, "t", "f"), (903, "BUY NOW!! " * 60_000, "x", 5, "t", "f"), (None, "a mill", "x", 5, "t", "f")]
    labels = [(i, int(i % 3 > 0)) for i in range(240)] + [(903, 0), (900, None), (None, 1)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    held_out = F.col("doc_id") % 4 == 2
    model = wording.learn_wording(docs, labels, held_out)
    scores = docs.select("doc_id", wording.wording_quality(docs, model).alias("score")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and r.doc_id % 4 == 2 and r.doc_id < 240)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[900] == by_id[901] == by_id[902] and by_id[903] < 0.5


def test_ngrams_of_long_texts_reach_over_blocks(monkeypatch):
    words = text(1, True) + " Two two TWO 17 x--y"
    whole = wording.ngrams(words.encode())
    blocks = wording.word_blocks
    monkeypatch.setattr(wording, "word_blocks", lambda t: blocks(t, size=7))
    assert (wording.ngrams(words.encode()) == whole).all()
    assert len(wording.ngrams(b"")) > 0 and [wording.word_shape(w) for w in ("Two", "x--y", "TWO!!", "a17")] == ["Aa", "a-a", "AA!", "a0"]


def test_coordinate_descent_reaches_the_least_loss(monkeypatch):
    """No small step from the solution may lower the loss that it stands for."""
    monkeypatch.setattr(wording, "PASSES", 500)
    draw = np.random.default_rng(3)
    rows = [np.sort(draw.choice(40, 12, replace=False) + 20 * (i % 2)).astype(np.uint32) for i in range(60)]
    labels, packed = np.arange(60) % 2, [r.tobytes() for r in rows]
    model, ratios = wording.fit_margins(packed, labels), wording.log_count_ratios(packed, labels)
    data = np.array([[ratios[k] / np.sqrt(len(r)) if k in r else 0.0 for k in range(60)] + [1.0] for r in rows])
    solved = np.append(model.weights[:60] / np.where(ratios[:60] == 0, 1, ratios[:60]), model.bias)

    def loss(w):
        return w @ w / 2 + wording.COST * np.maximum(0, 1 - np.where(labels, 1, -1) * (data @ w)).sum()

    assert all(loss(solved + draw.normal(0, 0.05, 61)) > loss(solved) - 1e-3 for _ in range(300))


def test_long_rows_are_packed_as_bits():
    many = np.arange(0, 2**18, 3, dtype=np.uint32)
    assert len(wording._packed(many)) == 2**15 and (wording._unpacked(wording._packed(many)) == many).all()


def test_nothing_to_learn(spark, tables):
    docs, labels = tables
    assert wording.learn_wording(docs, labels.where("quality = 1")) is None
    assert docs.select(wording.wording_quality(docs, None).alias("s")).where("s = 0").count() == docs.count()
    empty = spark.createDataFrame([], SCHEMA)
    assert wording.learn_wording(empty, labels.limit(0)) is None and empty.select(wording.wording_quality(empty, None)).count() == 0
