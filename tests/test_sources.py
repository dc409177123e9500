import datetime as dt
import os

from pyspark.sql import functions as F

from presswatch import jobs
from presswatch.plans.stages import StageStore
from presswatch.sources.stages import complete_versions, stage_checkpoint

RAW = "shard int, shard_row long, article string, title string, commentno string, time string, links string"


def test_stage_checkpoint_reuse_and_incomplete(spark, scratch):
    path = os.path.join(scratch, "stage")
    assert sorted(r.id for r in stage_checkpoint(spark.range(5), path).collect()) == [0, 1, 2, 3, 4]
    assert stage_checkpoint(spark.range(5), path).count() == 5
    assert len(complete_versions(spark, path)) == 1
    # A save cut short (no completion marker) is ignored.
    os.makedirs(os.path.join(path, "v99999999999999999999-broken"))
    assert stage_checkpoint(spark.range(5), path).count() == 5
    # Another plan never gets these rows, and reuse off recomputes.
    assert stage_checkpoint(spark.range(7), path).count() == 7
    stage_checkpoint(spark.range(5), path, reuse=False)
    assert len(complete_versions(spark, path)) == 3


def test_stages_follow_inputs_and_parameters(spark, scratch):
    store, table = StageStore(os.path.join(scratch, "stages")), os.path.join(scratch, "table")
    spark.range(10).write.parquet(f"{table}/part=1")

    def stage(least=0):
        return store.save("stage", spark.read.parquet(table).where(F.col("id") >= least)).agg(F.sum("id"), F.count("*")).first()[:]

    assert stage() == stage() == (45, 10) and stage(5) == (35, 5)
    assert len(complete_versions(spark, store.path("stage"))) == 2
    # A rewrite below the top folder, with as many rows of equal width.
    spark.range(10, 20).write.mode("overwrite").parquet(f"{table}/part=1")
    assert stage() == (145, 10) and stage(15) == (85, 5)


def test_stages_are_shared_between_jobs(spark, sf001):
    jobs.clean_articles(spark, sf001)
    path = jobs._store(spark).path("articles")
    before = complete_versions(spark, path)
    jobs.label_articles(spark, sf001)
    jobs.evaluate_classifier(spark, sf001)
    jobs.stage_counts(spark, sf001)
    assert complete_versions(spark, path) == before
