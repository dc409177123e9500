"""Whole jobs: saved stages, resuming, and jobs without reference SQL."""

import os

from presswatch import jobs
from presswatch.plans.end_to_end import attack_reports
from presswatch.plans.stages import StageStore
from presswatch.sources.stages import complete_versions


def test_end_to_end_resumes_from_saved_stages(spark, sf001, scratch):
    def read(name):
        return jobs._table(spark, sf001, name)

    store = StageStore(os.path.join(scratch, "stages"))
    args = (read("raw_articles"), read("model_replies"), read("handcodes"), read("reviews"))
    first = sorted(map(tuple, attack_reports(*args, store).collect()), key=str)
    stages = sorted(os.listdir(store.root))
    assert {"articles", "paragraphs", "topic_paragraphs", "coding_tasks", "gold", "classified_paragraphs",
            "review_queue", "final_articles", "evaluation_report"} <= set(stages)
    # Simulate a stop before the last stages: a half-written final table.
    os.makedirs(os.path.join(store.path("final_articles"), "v99999999999999999999-partial"))
    second = sorted(map(tuple, attack_reports(*args, store).collect()), key=str)
    assert first == second
    for name in stages:
        assert len(complete_versions(spark, store.path(name))) == 1, name


def test_harvest_articles_rows(spark, sf001):
    rows = jobs.harvest_articles(spark, sf001).collect()
    links = jobs.join_fields_to_links(spark, sf001).collect()
    assert len(rows) == len(links)
    assert [r.link_pos for r in sorted(rows, key=lambda r: r.link_pos)] == list(range(len(rows)))
    assert all("jetzt/livebericht" not in r.links for r in rows)
    assert all(v is not None for r in rows for v in (r.article, r.title, r.commentno, r.time))


def test_page_lookup_never_more_rows_than_grid(spark, sf001):
    assert jobs.page_lookup(spark, sf001).count() == jobs.search_url_grid(spark, sf001).count()


def test_flatten_and_slice_agree(spark, sf001):
    flat = jobs.flatten_result_links(spark, sf001).collect()
    assert sorted(r.link_pos for r in flat) == list(range(len(flat)))
    assert len(flat) == jobs.extract_links(spark, sf001).count()
    ordinary = jobs.slice_rows(spark, sf001).count()
    assert ordinary == jobs.route_live_links(spark, sf001).where("not is_live").count()
    assert jobs.head_rows(spark, sf001).count() == min(5, ordinary)


def test_write_raw_shards_manifest(spark, sf001):
    manifest = jobs.write_raw_shards(spark, sf001).collect()
    assert sum(r.rows for r in manifest) == jobs._table(spark, sf001, "raw_articles").count()


def test_quarantining_jobs(spark, sf001):
    checked = jobs.annotation_exchange(spark, sf001).collect()
    assert {r.status for r in checked} <= {"coded", "blank", "invalid"}
    reviews = jobs.review_answer_check(spark, sf001).collect()
    assert all((r.status == "coded") == (r.conflict == "yes") for r in reviews)
    assert jobs.scan_raw_shards(spark, sf001).count() == jobs.union_shards(spark, sf001).count()


def test_evaluation_report_matches_metrics(spark, sf001):
    report = jobs.evaluate_classifier(spark, sf001).collect()[0]
    metrics = jobs.classification_metrics(spark, sf001).collect()[0]
    sig = jobs.accuracy_significance(spark, sf001).collect()[0]
    assert report.tp == metrics.tp and report.kappa == metrics.kappa
    assert report.acc_lower == sig.acc_lower


def test_chat_requests(spark, sf001):
    import json

    reqs = jobs.build_chat_requests(spark, sf001).limit(3).collect()
    body = json.loads(reqs[0].request)
    assert body["model"] == "gpt-3.5-turbo" and body["temperature"] == 0 and body["presence_penalty"] == -2
    assert [m["role"] for m in body["messages"]] == ["system", "user"]
    assert len(reqs[0].request_id) == 64


def test_cells_sum_to_complete_pairs(spark, sf001):
    cells = jobs.confusion_matrix(spark, sf001).collect()
    assert sum(r.n for r in cells) == jobs.complete_pairs(spark, sf001).count()


def test_chain_independent_of_input_partitioning(spark, sf001):
    from presswatch.plans.clean import clean_articles
    from presswatch.plans.label import label_articles
    from presswatch.plans.segment import segment_paragraphs

    def final_rows(parts):
        raw = jobs._raw(spark, sf001).repartition(parts)
        articles = clean_articles(raw)
        topic = segment_paragraphs(articles)[1]
        final = label_articles(articles, topic, jobs._replies(spark, sf001).repartition(parts),
                               jobs._reviews(spark, sf001))
        return sorted(map(tuple, final.collect()), key=str)

    assert final_rows(1) == final_rows(11)


def test_funnel_by_year_sums_to_funnel(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        total = {r.stage: r.n for r in jobs.stage_counts(spark, folder).collect()}
        by_year = {}
        for r in jobs.stage_counts_by_year(spark, folder).collect():
            by_year[r.stage] = by_year.get(r.stage, 0) + r.n
        assert by_year == total
        assert total["raw_rows"] >= total["articles"] >= total["final_rows"]
