"""Plan checks: the native chain stays in the JVM, no corpus-sized data is
moved to one partition, and scans read only the columns a job needs."""

import contextlib
import io
import json
import os
import re
import uuid
from datetime import datetime

import pytest

from presswatch import jobs
from presswatch.operators.segment import cue_filter
from presswatch.plans.clean import clean_articles
from presswatch.plans.segment import paragraph_places, segment_paragraphs
from presswatch.schemas import TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")


@pytest.fixture(autouse=True)
def fresh_stage_scope(spark):
    """Plan checks look at computed plans, so no saved stage may stand in."""
    before = spark.conf.get("presswatch.stage.scope", "shared")
    spark.conf.set("presswatch.stage.scope", f"plans-{uuid.uuid4().hex[:12]}")
    yield
    spark.conf.set("presswatch.stage.scope", before)


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def node_details(plan: str) -> list[str]:
    return re.split(r"\n\(\d+\) ", plan)[1:]


def test_native_chain_has_no_python(spark, sf001):
    frames = {
        "articles": jobs._articles(spark, sf001),
        "topic": jobs._topic(spark, sf001),
        "final": jobs._final_plan(spark, sf001),
        "metrics": jobs.classification_metrics(spark, sf001),
        "reevaluate": jobs.reevaluate_articles(spark, sf001),
        "replies": jobs.attach_model_replies(spark, sf001),
        "questions": jobs.question_metrics(spark, sf001),
        "targets": jobs.detection_by_target(spark, sf001),
        "years": jobs.attacks_by_year(spark, sf001),
        "funnel": jobs.stage_counts_by_year(spark, sf001),
    }
    for name, df in frames.items():
        plan = formatted(df)
        assert not any(n in plan for n in PYTHON_NODES), name


def test_paragraphs_join_their_replies_without_a_lower_case_copy(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to broadcast
    exchanges = [d for d in node_details(formatted(jobs._verdicts(spark, sf001))) if d.startswith("Exchange")]
    spark.conf.set(limit, before)
    assert any(re.search(r"\barticle#", d) for d in exchanges)
    assert not any("article_small#" in d for d in exchanges)


def test_articles_are_numbered_without_their_texts(spark, sf001):
    """Rows of a shard are numbered in one task, which must not sort texts."""
    windows = [d for d in node_details(formatted(clean_articles(jobs._raw(spark, sf001)))) if d.startswith("Sort") and "_bucket" in d]
    assert windows
    for d in windows:
        assert not re.search(r"\b(article|title|links)#", d), d


def study(spark, folder) -> str:
    """A study of three different articles, made up for the tests: the first has
    a copy and two reviews, the last no text."""
    attack, topic, other = (f"{start} wird in einem langen Satz mit vielen Worten beschrieben." for start in (
        "Ein Angriff auf das Gericht", "Die Arbeit der Justiz", "Das Wetter im ganzen Land"))
    first = f"{attack}\n{other}\nKurz."
    bodies = [first, f"{topic}\n{attack}", first, None]
    asked = datetime(2023, 1, 1)
    answers = {attack: "2) Yes", topic: "2) No"}
    tables = {
        "raw_articles": [(1, i, body, "t", "3", "1. März 2020, 10:00", "l") for i, body in enumerate(bodies)],
        "model_replies": [(i, text, "m", asked, json.dumps({"choices": [{"message": {"content": said}}]})) for i, (text, said) in enumerate(answers.items())],
        "reviews": [(i, first, "no", "r", asked) for i in range(2)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_counting_stages_moves_no_text_after_cleaning(spark, scratch):
    """Only the articles are saved with their texts, and paragraphs are deduplicated,
    numbered and filtered without them."""
    folder = study(spark, scratch)
    assert {r.stage: r.n for r in jobs.stage_counts(spark, folder).collect()} == {
        "raw_rows": 4, "articles": 3, "lines": 6, "filtered_lines": 4, "paragraphs": 3, "topic_paragraphs": 2, "cue_paragraphs": 1,
        "queued": 1, "final_rows": 4}
    with_text = []
    for base, _, files in os.walk(jobs._store(spark).root.removeprefix("file:")):
        if "_SUCCESS" in files and dict(spark.read.parquet(base).dtypes).get("article") == "string":
            with_text.append(os.path.basename(os.path.dirname(base)))
    assert with_text == ["articles"]
    plan = formatted(paragraph_places(jobs._articles(spark, folder)))
    exchanges = [d for d in node_details(plan) if d.startswith("Exchange")]
    assert exchanges
    for d in exchanges:
        assert not re.search(r"\b(article|line|text|text_small)#", d), d


def test_paragraph_places_are_those_of_the_paragraphs(spark, scratch):
    """Numbers, places and both filters agree with the paragraphs that carry texts."""
    articles = jobs._articles(spark, study(spark, scratch))
    paragraphs, topic = segment_paragraphs(articles)
    places, topic_places = segment_paragraphs(articles, texts=False)
    columns = ["id_paragraph", "id", "article_id", "pos", "date"]

    def rows(df):
        return sorted(map(str, df.select(columns).collect()))

    assert rows(places) == rows(paragraphs)
    assert rows(topic_places) == rows(topic)
    assert rows(cue_filter(topic_places, mark="has_cue")) == rows(cue_filter(topic)) != []


def test_single_partition_exchanges_carry_only_bucket_counts(spark, sf001):
    plan = formatted(jobs._final_plan(spark, sf001))
    singles = [d for d in node_details(plan) if d.startswith("Exchange") and "SinglePartition" in d]
    assert singles, "numbering should gather its small bucket table"
    for d in singles:
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", d).group(1)
        assert "_bucket" in inputs and "article" not in inputs, d


def test_projection_reaches_scan(spark, sf001):
    plan = formatted(jobs.parse_timestamp(spark, sf001))
    read = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert read == "struct<shard:int,shard_row:bigint,time:string>"


def test_keyword_filter_plan_uses_contains(spark, sf001):
    plan = formatted(jobs.cue_filter(spark, sf001))
    assert "Contains" in plan and "RLike" not in plan.split("Window")[0]
