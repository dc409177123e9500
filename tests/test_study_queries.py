"""Queries about the study's corpus, on small rows made up for the tests."""

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch import jobs
from presswatch.functions.markup import ARTICLE_FIELDS
from presswatch.operators import annotation
from presswatch.operators import segment as segment_ops
from presswatch.plans import archive, attacks, clean, evaluate, harvest, label, predict, segment
from presswatch.schemas import CRAWL_PAGES, HANDCODES, MODEL_REPLIES, RAW_ARTICLES, SEARCH_SPECS


def answered(text):
    return json.dumps({"choices": [{"message": {"content": text}}]})


def replies_of(spark, rows):
    """Model replies from (paragraph, response), each later than the one before."""
    times = pd.date_range("2023-01-01", periods=max(1, len(rows)), freq="h")
    return spark.createDataFrame([(i, text, "m", times[i].to_pydatetime(), response) for i, (text, response) in enumerate(rows)], MODEL_REPLIES)


def raw_rows(spark, shards):
    return spark.createDataFrame([(s, i, body, f"t{s}.{i}", "3", "1. März 2020, 10:00", "l") for s, bodies in shards.items() for i, body in enumerate(bodies, 1)], RAW_ARTICLES)


def test_merged_shard_equals_cleaning_everything(spark, scratch):
    raw = raw_rows(spark, {1: ["a", None, "b", "a"], 2: ["b", "c", "", "c", None]})
    store = archive.Archive.below(spark, scratch)
    for _ in range(2):  # merging again adds nothing
        merged = archive.merge_newest(store, raw)
        columns = ["article_id", "id", "article", "title", "date", "comments"]
        assert sorted(map(tuple, merged.select(columns).collect())) == sorted(map(tuple, clean.clean_articles(raw).select(columns).collect()))
        assert {r.article_id: (r.is_new, r.batch_rows) for r in merged.collect()} == {1: (False, 0), 2: (False, 1), 3: (False, 1), 4: (True, 2), 5: (True, 1)}


def test_a_later_merge_reads_only_the_new_shard(spark, scratch):
    store = archive.Archive.below(spark, scratch)
    archive.merge_newest(store, raw_rows(spark, {1: ["a", "b"], 2: ["c"]}))
    # The old shards' texts are other ones now; only their row counts are looked at.
    merged = archive.merge_newest(store, raw_rows(spark, {1: ["x", "y"], 2: ["z"], 3: ["c", "d"]}))
    assert [(r.article_id, r.article, r.is_new) for r in merged.orderBy("article_id").collect()] == [(1, "a", False), (2, "b", False), (3, "c", False), (4, "d", True)]
    with pytest.raises(ValueError, match="changed"):
        archive.merge_newest(store, raw_rows(spark, {1: ["a"], 4: ["e"]}))


def line(i):
    return f"Die Justiz berichtet in einem langen Satz Nummer {i} über das Gericht."


def test_an_extended_study_equals_one_over_all_shards(spark, scratch):
    old = {1: [f"{line(1)}\n{line(2)}", None], 2: [f"{line(2)}\nkurz.\n{line(3)}"]}
    new = [f"{line(1)}\n  {line(4)} \n{line(5)}", old[1][0], f"{line(5)}\n{line(6)}", f"{line(6)}"]
    raw, harvest = raw_rows(spark, old), raw_rows(spark, {9: new}).withColumn("link_pos", F.col("shard_row") - 1)
    store = archive.Archive.below(spark, scratch)
    whole = segment.segment_paragraphs(clean.clean_articles(raw_rows(spark, old | {3: new})))[1].select(archive.PARAGRAPH)
    expected = sorted(r[:5] for r in map(tuple, whole.collect()))
    before = [r[:5] for r in map(tuple, segment.segment_paragraphs(clean.clean_articles(raw))[1].select(archive.PARAGRAPH).collect())]
    for _ in range(2):
        added = archive.extend_study(store, raw, harvest)
        assert sorted(before + [r[:5] for r in map(tuple, added.collect())]) == expected
    assert len(expected) == 6 and store.articles.read().count() == 6 and store.paragraphs.read().count() == 6
    later = archive.extend_study(store, raw, harvest.withColumn("article", F.concat("article", F.lit(f"\n{line(7)}"))))
    assert [(r.id_paragraph, r.article) for r in later.collect()] == [(7, line(7))]


def test_a_stopped_extension_is_finished_later(spark, scratch):
    store = archive.Archive.below(spark, scratch)
    store.add_articles(raw_rows(spark, {1: [line(1)]}))  # stopped before the paragraphs
    store.add(raw_rows(spark, {1: [line(1)]}))
    assert store.articles.read().count() == store.paragraphs.read().count() == 1


def test_no_article_text_is_shuffled_for_dedup_and_numbering(spark):
    articles = clean.clean_articles(raw_rows(spark, {1: [line(1)]}))
    plan = segment_ops.number_paragraphs(segment_ops.first_places(articles))._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("sha2")]  # what happens once paragraphs are known by their digests
    assert "Aggregate" in above and not re.search(r"\b(title|links|article|text)#", above)


def test_coding_status_of_each_task(spark):
    tasks = spark.createDataFrame([(i, t, "x") for i, t in enumerate("abcdef")], "id_paragraph long, article string, texts string")
    rows = [("b", "VfGH"), ("b", "VfGH"), ("b", ""), ("c", "Keine"), ("c", "Gericht"), ("d", None), ("e", "vfgh"), ("e", ""), ("f ", "VfGH")]
    answers = spark.createDataFrame([(1, t, c, "k", pd.Timestamp("2023-01-01").to_pydatetime()) for t, c in rows], HANDCODES)
    ledger, unmatched = annotation.coding_status(tasks.drop("texts"), answers)
    assert sorted(map(tuple, ledger.collect())) == [
        (0, 0, [], "open", None), (1, 3, ["VfGH"], "coded", "VfGH"), (2, 2, ["Gericht", "Keine"], "contradictory", None),
        (3, 1, [], "blank", None), (4, 2, [], "invalid", None), (5, 0, [], "open", None)]
    assert [r.texts for r in unmatched.collect()] == ["f "]


def verdict_rows(spark, rows):
    return spark.createDataFrame([(i, a, t, t.lower(), v) for i, (a, t, v) in enumerate(rows)], "id_paragraph long, article_id long, article string, article_small string, conflict int")


def test_attack_vocabulary(spark):
    found = {r.word: r for r in attacks.attack_vocabulary(verdict_rows(spark, [(1, "JUSTIZ Justiz-Krise 7", 1), (2, "Justiz", 0), (3, "Krise", None), (4, "ruhig", 0)])).collect()}
    assert {w: (r.attacks, r.others) for w, r in found.items()} == {"justiz": (1, 1), "krise": (1, 0), "ruhig": (0, 1)}
    assert found["krise"].log_odds == pytest.approx(math.log(1.5 / 0.5) - math.log(0.5 / 2.5))
    assert attacks.attack_vocabulary(verdict_rows(spark, [(1, "x", None)])).count() == 0


def test_topic_stem_yield(spark):
    verdicts = verdict_rows(spark, [(1, "WKStA prüft", 1), (2, "Justiz", 1), (3, "Justiz und WKSTA", 0), (4, "Justiz", None)])
    found = [tuple(r) for r in attacks.topic_stem_yield(verdicts, ("wksta", "ksta", "justiz", "bia")).collect()]
    assert found == [("wksta", 2, 0, 2, 1, 0), ("ksta", 2, 0, 2, 1, 0), ("justiz", 3, 2, 2, 1, 1), ("bia", 0, 0, 0, 0, 0)]


def test_reprinted_attacks(spark):
    verdicts = verdict_rows(spark, [(1, "Angriff", 1), (3, "Zweiter", 1), (2, "nichts", 0)])
    lines = spark.createDataFrame([(1, "Angriff"), (1, "Angriff"), (2, "Angriff"), (3, "Angriff"), (3, "Zweiter"), (2, "nichts")], "article_id long, text string")
    day = lambda d: pd.Timestamp(f"2020-01-0{d}").to_pydatetime()
    articles = spark.createDataFrame([(1, day(3)), (2, day(1)), (3, None)], "article_id long, date timestamp_ntz")
    assert sorted(map(tuple, attacks.reprinted_attacks(verdicts, lines, articles).collect())) == [
        (0, 1, "Angriff", 3, 1, day(1), day(3)), (1, 3, "Zweiter", 1, 0, None, None)]


def test_pages_of_another_site(spark, scratch, sf001):
    html = "<article><h1>Big &amp; small</h1><p>one<p><b> </b><p>two</article><time> </time><p>other"
    pages = spark.createDataFrame([(1, "u", html), (2, "v", None)], "page_id long, url string, html string")
    assert sorted(map(tuple, harvest.read_other_site(pages).collect())) == [(1, "one\ntwo", "Big & small", "NA", "", "u"), (2, "NA", "NA", "NA", "NA", "v")]
    own = harvest.read_other_site(jobs._article_pages(spark, sf001), ARTICLE_FIELDS).select("page_id", "commentno", "time", "article", "title")
    assert sorted(map(tuple, own.collect())) == sorted(map(tuple, jobs.fill_missing_fields(spark, sf001).collect()))


def test_attacks_by_institution(spark):
    verdicts = spark.createDataFrame(
        [(1, "Das Verfassungsgericht", 1), (1, "Richter am GERICHT", 0), (2, "die wksta", 1), (3, "Gericht", 1), (3, "Gericht", None), (3, "nichts", 1)],
        "article_id long, article string, conflict int").withColumn("date", F.when(F.col("article_id") < 3, F.lit("2020-05-01")).cast("timestamp_ntz"))
    final = spark.createDataFrame([(1, None), (2, 0), (2, 1), (3, 1)], "article_id long, conflict_improved int")
    found = {(r.year, r.institution): tuple(r[2:]) for r in label.attacks_by_institution(verdicts, final).collect()}
    assert found == {(2020, "Gericht"): (2, 1, 1, 0.5), (2020, "VfGH"): (1, 1, 1, 1.0), (2020, "Richter"): (1, 0, 0, 0.0),
                     (2020, "WKstA"): (1, 0, 0, 0.0), (None, "Gericht"): (1, 1, 1, 1.0)}


def test_pending_requests(spark):
    topic = spark.createDataFrame([(i, 1, t) for i, t in enumerate(["new", "failed", "answered", "empty", "retried"])], "id_paragraph long, article_id long, article string")
    error = json.dumps({"error": {"message": "overloaded"}})
    replies = replies_of(spark, [("failed", None), ("failed", error), ("answered", answered("2) no")), ("empty", answered("")), ("retried", answered("x")), ("retried", "{broken")])
    found = {r.id_paragraph: (r.attempts, r.last_error, json.loads(r.request)["messages"][1]["content"]) for r in label.pending_requests(topic, replies).collect()}
    assert found == {0: (0, None, "new"), 1: (2, "overloaded", "failed"), 4: (2, None, "retried")}


def test_corpus_accuracy_weighs_strata(spark):
    cue = K.CUE_STEMS[0]
    texts = [f"{cue} {i}" for i in range(100)] + [f"- {i}" for i in range(900)]
    yes = set(texts[:10])  # coded paragraphs with a cue are all called attacks
    topic = spark.createDataFrame(list(enumerate(texts)), "id_paragraph long, article string")
    replies = replies_of(spark, [(t, answered("2) yes" if t in yes else "2) no")) for t in texts])
    codes = [(t, "Gericht" if i < 5 else "Keine") for i, t in enumerate(texts[:10])] + [(t, "Gericht" if i < 1 else "Keine") for i, t in enumerate(texts[100:109])]
    handcodes = spark.createDataFrame([(i, t, c, "x", None) for i, (t, c) in enumerate(codes)], HANDCODES)
    r = evaluate.corpus_accuracy(topic, replies, handcodes).first()
    assert (r.paragraphs, r.pairs) == (1000, 19) and tuple(r[2:6]) == pytest.approx((50, 50, 100, 800)) and r.sensitivity == pytest.approx(1 / 3)
    one_sided = evaluate.corpus_accuracy(topic, replies, handcodes.where("task_id < 10")).first()
    assert (one_sided.paragraphs, one_sided.pairs, one_sided.tp, one_sided.accuracy) == (1000, 10, None, None)
    assert evaluate.corpus_accuracy(topic.limit(0), replies, handcodes).first().paragraphs == 0


def test_replay_accuracy(spark):
    stored = replies_of(spark, [("a", answered("2) no")), ("a", answered("2) yes")), ("b", answered("2) no")), ("c", answered("2) no")), ("d", None)])
    fresh = replies_of(spark, [("a", answered("2) yes")), ("b", answered("3) yes")), ("d", answered("2) no")), ("z", answered("2) no"))])
    r = evaluate.replay_accuracy(stored, fresh).first()
    assert tuple(r)[:8] == (4, 3, 2, 1, 1, 0, 1, 0.5)


def test_model_is_asked_again(spark, scratch):
    replies_of(spark, [("a", answered("2) yes")), ("b", answered("2) no")), ("c", answered("2) no"))]).write.parquet(f"{scratch}/model_replies.parquet")

    def model(broken):
        def client(request, request_id):
            text = json.loads(request)["messages"][1]["content"]
            if text in broken:
                raise PermissionError("wrong key")
            return json.dumps({"choices": [{"message": {"content": "2) yes"}}]})

        return lambda: client

    r = jobs.classify_replay_accuracy(spark, scratch, model("c")).first()
    assert (r.asked_again, r.compared, r.agree, r.to_positive) == (3, 2, 1, 1)
    with pytest.raises(RuntimeError, match="all 3 model calls failed.*wrong key"):
        jobs.classify_replay_accuracy(spark, scratch, model("abc"))


def test_predicted_verdicts(spark, scratch):
    texts = [f"{'skandal angriff' if i % 2 else 'urteil bericht'} wort{i % 7} nummer{i}" for i in range(300)]
    topic = spark.createDataFrame(list(enumerate(texts + ["angriff skandal", ""])), "id_paragraph long, article string")
    replies = replies_of(spark, [(t, answered("2) yes" if i % 2 else "2) no")) for i, t in enumerate(texts)])
    found = predict.predict_verdicts(topic, replies, f"{scratch}/both").collect()
    assert len(found) == 302 and 30 <= sum(r.held_out for r in found) <= 90
    assert all(r.predicted == r.verdict for r in found if r.held_out) and next(r for r in found if r.id_paragraph == 300).predicted == 1
    assert spark.read.parquet(f"{scratch}/both/metrics").first().accuracy == 1.0
    single = predict.predict_verdicts(topic, replies.where("reply_id % 2 = 1"), f"{scratch}/one").collect()
    assert {(r.score, r.predicted) for r in single} == {(1.0, 1)}
    assert {r.score for r in predict.predict_verdicts(topic, replies.limit(0), f"{scratch}/none").collect()} == {None}


def test_recrawl_queue_and_term_overlap(spark):
    day = pd.Timestamp("2020-01-01").date()
    specs = spark.createDataFrame([(1, "a", None, day, day, 2), (2, "b", None, day, day, 1), (3, "c", None, day, day, 0)], SEARCH_SPECS)
    urls = {(r.spec_id, r.page): r.url for r in harvest.search_url_grid(specs).collect()}
    def teasers(*names):
        return "".join(f'<div class="teaser-inner"><a href="https://news.example/story/{n}">x</a></div>' for n in names)
    body = '<div class="article-body"><p>%s</p></div>'
    pages = [(urls[1, 1], teasers("good", "empty", "good")), (urls[2, 1], teasers("good", "gone", "down")),
             ("https://news.example/story/good", body % "text"), ("https://news.example/story/empty", body % "&nbsp; "), ("https://news.example/story/down", None)]
    at = pd.Timestamp("2021-01-01").to_pydatetime()
    crawl = spark.createDataFrame([(i, u, at, 200, h) for i, (u, h) in enumerate(pages)], CRAWL_PAGES)
    found = {r.url.rsplit("/", 1)[-1] if r.kind == "article" else r.url: (r.reason, r.wanted, r.tries, r.last_try) for r in harvest.recrawl_queue(specs, crawl).collect()}
    assert found == {urls[1, 2]: ("missing", 1, 0, None), "empty": ("no_text", 1, 1, at), "gone": ("missing", 1, 0, None), "down": ("failed", 1, 1, at)}
    assert {tuple(r) for r in harvest.search_term_overlap(specs, crawl).collect()} == {("a", 1, 2, 1, 3, 2, 1), ("b", 1, 1, 1, 3, 3, 2), ("c", 1, 0, 0, 0, 0, 0)}


def test_paragraph_label_counts_cover_every_row(spark, sf001):
    counts = {r.conflict: r.n for r in jobs.paragraph_label_counts(spark, sf001).collect()}
    assert sum(counts.values()) == jobs.join_gold_by_text(spark, sf001).count() and {0, 1} <= set(counts)
