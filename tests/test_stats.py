import pytest
from pyspark.sql import functions as F

from presswatch.operators import evaluation


def pairs(spark, tp, fp, fn, tn, extra_nulls=0):
    rows = [(1, 1)] * tp + [(1, 0)] * fp + [(0, 1)] * fn + [(0, 0)] * tn + [(None, 1), (1, None)] * extra_nulls
    return spark.createDataFrame(rows, "conflict int, conflict_correct int")


def test_metrics_worked_example(spark):
    df = pairs(spark, 40, 10, 5, 45, extra_nulls=3)
    r = evaluation.full_report(df).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (40, 10, 5, 45)
    expected = dict(accuracy=0.85, nir=0.55, kappa=0.7, sensitivity=0.888889, specificity=0.818182,
                    precision=0.8, npv=0.9, f1=0.842105, prevalence=0.45, detection_rate=0.4,
                    detection_prevalence=0.5, balanced_accuracy=0.853535, acc_lower=0.764692,
                    acc_upper=0.913546, mcnemar_p=0.3017)
    for k, v in expected.items():
        assert getattr(r, k) == pytest.approx(v, abs=1e-6), k
    assert r.acc_p == pytest.approx(1.71598e-10, rel=1e-4)


def test_confusion_matrix_zero_cells(spark):
    df = pairs(spark, 3, 0, 0, 0, extra_nulls=1)
    cells = {(r.prediction, r.truth): r.n for r in evaluation.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 3, (1, 0): 0, (0, 1): 0, (0, 0): 0}


def test_degenerate_denominators(spark):
    r = evaluation.full_report(pairs(spark, 0, 0, 0, 5)).collect()[0]
    assert r.sensitivity is None and r.precision is None and r.f1 is None
    assert r.accuracy == 1.0 and r.acc_upper == 1.0 and r.mcnemar_p is None
    empty = evaluation.full_report(pairs(spark, 0, 0, 0, 0)).collect()[0]
    assert empty.accuracy is None and empty.acc_lower is None


def test_mcnemar_equal_off_diagonal(spark):
    r = evaluation.accuracy_significance(pairs(spark, 5, 3, 3, 5)).collect()[0]
    assert r.mcnemar_p == pytest.approx(1.0)


def test_label_and_stage_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "conflict int")
    assert dict(evaluation.label_counts(df).collect()) == {1: 2, 0: 1, None: 1}
    counts = evaluation.stage_counts({"all": df, "ones": df.where(F.col("conflict") == 1)}).collect()
    assert [(r.stage, r.n) for r in counts] == [("all", 4), ("ones", 2)]


def test_metrics_by_matches_ungrouped(spark):
    rows = [
        ("a", 1, 1), ("a", 1, 0), ("a", 0, 0), ("a", 0, 0), ("a", None, 1), ("a", 0, None),
        ("b", 1, 1), ("b", 1, 1), ("b", 0, 1),
        ("c", None, 0), ("c", 1, None),
    ]
    df = spark.createDataFrame(rows, "g string, pred int, truth int")
    got = {r.g: r.asDict() for r in evaluation.metrics_by(df, "g", pred="pred", truth="truth").collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["c"]["tp"], got["c"]["fp"], got["c"]["fn"], got["c"]["tn"]) == (0, 0, 0, 0)
    for g in ("a", "b"):
        want = evaluation.classification_metrics(df.where(f"g = '{g}'"), pred="pred", truth="truth").first().asDict()
        assert {k: v for k, v in got[g].items() if k != "g"} == want


def test_yearly_attack_share_counts_articles_once(spark):
    import datetime as dt

    d = dt.datetime
    rows = [
        (1, d(2019, 3, 1), 1, None),
        (2, d(2019, 5, 1), 0, 1),
        (2, d(2019, 5, 1), 1, 1),      # the same article twice (shared review text)
        (3, d(2019, 7, 1), None, None),
        (4, d(2020, 1, 1), 0, None),
        (5, None, 1, None),
        (6, None, None, None),
    ]
    df = spark.createDataFrame(rows, "article_id long, date timestamp_ntz, conflict int, conflict_improved int")
    got = {r.year: (r.articles, r.with_verdict, r.flagged, r.reviewed, r.share)
           for r in evaluation.yearly_attack_share(df).collect()}
    assert got == {
        2019: (3, 2, 2, 1, 1.0),
        2020: (1, 1, 0, 0, 0.0),
        None: (2, 1, 1, 0, 1.0),
    }


def test_detection_by_keeps_null_groups_and_unjudged_rows(spark):
    rows = [("VfGH", 1), ("VfGH", 0), ("VfGH", None), ("Keine", 0), ("Keine", 1), (None, None), ("", 0)]
    df = spark.createDataFrame(rows, "target string, conflict int")
    got = {r.target: (r.codes, r.with_verdict, r.flagged, r.share) for r in evaluation.detection_by(df, "target").collect()}
    assert got == {"VfGH": (3, 2, 1, 0.5), "Keine": (2, 2, 1, 0.5), None: (1, 0, 0, None), "": (1, 1, 0, 0.0)}


def test_fleiss_kappa_matches_brute_force(spark):
    codes = [
        (1, "VfGH"), (1, "VfGH"),
        (2, "Keine"), (2, "Gericht"),
        (3, "Keine"), (3, "Keine"), (3, "Gericht"),
        (4, "Keine"),                      # coded once: left out
        (5, None), (5, "Richter"),         # one real code: left out
        (6, ""), (6, ""),
    ]
    df = spark.createDataFrame(codes, "task_id long, cls string")
    got = evaluation.fleiss_kappa(df, "task_id", "cls").first()

    by_task = {}
    for t, c in codes:
        if c is not None:
            by_task.setdefault(t, []).append(c)
    rated = {t: cs for t, cs in by_task.items() if len(cs) >= 2}
    n = sum(len(cs) for cs in rated.values())
    p_i = [sum(cs.count(c) * (cs.count(c) - 1) for c in set(cs)) / (len(cs) * (len(cs) - 1)) for cs in rated.values()]
    observed = sum(p_i) / len(p_i)
    shares = {}
    for cs in rated.values():
        for c in cs:
            shares[c] = shares.get(c, 0) + 1 / n
    expected = sum(v * v for v in shares.values())
    assert (got.items, got.ratings) == (4, 9)
    assert got.observed == pytest.approx(observed)
    assert got.expected == pytest.approx(expected)
    assert got.kappa == pytest.approx((observed - expected) / (1 - expected))

    empty = evaluation.fleiss_kappa(df.where("task_id = 4"), "task_id", "cls").first()
    assert (empty.items, empty.ratings, empty.kappa) == (0, 0, None)
