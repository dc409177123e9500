from pyspark.sql import functions as F

from presswatch.operators import sampling


def topic(spark, n):
    return spark.range(1, n + 1).select(
        F.col("id").alias("id_paragraph"),
        F.when(F.col("id") % 4 == 0, F.lit("ein Angriff auf das Gericht")).otherwise(F.lit("Gericht")).alias("article"))


def test_sample_n_exact_and_reproducible(spark):
    df = topic(spark, 1000)
    a = [r.id_paragraph for r in sampling.sample_n(df, 100, seed=7).collect()]
    b = [r.id_paragraph for r in sampling.sample_n(df.repartition(9), 100, seed=7).collect()]
    assert len(set(a)) == 100 and sorted(a) == sorted(b)
    assert sampling.sample_n(df, 5000).count() == 1000


def test_enriched_sample_counts_and_disjoint(spark):
    df = topic(spark, 1000)
    s = sampling.enriched_sample(df, n_cue=100, n_rest=300).collect()
    cue = [r for r in s if r.stratum == "cue"]
    assert len(cue) == 100 and len(s) == 400
    assert len({r.id_paragraph for r in s}) == 400
    assert all("Angriff" in r.article for r in cue)
    small = sampling.enriched_sample(topic(spark, 40), n_cue=100, n_rest=300).collect()
    assert len(small) == 40


def test_exclude_sampled_ignores_null(spark):
    df = topic(spark, 10)
    drawn = spark.createDataFrame([(1,), (None,)], "id_paragraph long")
    assert sampling.exclude_sampled(df, drawn).count() == 9


def test_slice_and_head(spark):
    df = spark.range(10).withColumnRenamed("id", "link_pos")
    assert [r.link_pos for r in sampling.slice_rows(df, "link_pos", 6, -1).collect()] == [6, 7, 8]
    assert [r.link_pos for r in sampling.slice_rows(df, "link_pos", 8).collect()] == [8, 9]
    assert [r.link_pos for r in sampling.head_rows(df, "link_pos", 3).collect()] == [0, 1, 2]
