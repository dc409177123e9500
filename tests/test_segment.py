from pyspark.sql import functions as F

from presswatch.operators import ordering
from presswatch.operators import segment as S
from presswatch.plans import clean

LONG = "Dies ist ein recht langer Satz über das Gericht, der mehr als fünfzig Zeichen hat."


def test_split_keeps_empty_pieces_and_null(spark):
    df = spark.createDataFrame([(1, "a\n\nb\n"), (2, None), (3, "x\r\ny")], "article_id long, article string")
    rows = sorted((r.article_id, r.pos, r.line) for r in S.split_paragraphs(df).collect())
    assert rows == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, None), (3, 0, "x\r"), (3, 1, "y")]


def test_line_filters(spark):
    lines = ["", "   ", "Galerie: Bilder des Tages.", "****", "Ohne Satzzeichen", "Frage?", "Ja: so.", None]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "pos int, line string")
    noise = [r.line for r in S.drop_noise_lines(df).orderBy("pos").collect()]
    assert noise == ["   ", "Ohne Satzzeichen", "Frage?", "Ja: so."]
    heads = [r.line for r in S.drop_headlines(S.drop_noise_lines(df)).orderBy("pos").collect()]
    assert heads == ["Ja: so."]


def test_min_length_counts_before_squish(spark):
    df = spark.createDataFrame([("x" * 50,), ("x" * 51,), ("Kurz." + " " * 46,)], "line string")
    kept = [r.line for r in S.min_length_filter(df).collect()]
    assert kept == ["x" * 51, "Kurz." + " " * 46]


def test_dedup_paragraphs_keeps_first_article(spark):
    # Article 2 and 10 share a paragraph; string ordering would wrongly pick 10.
    df = spark.createDataFrame([(10, 0, LONG), (2, 3, LONG), (2, 1, "anders " + LONG)],
                               "article_id long, pos int, text string")
    rows = sorted((r.article_id, r.pos) for r in S.dedup_paragraphs(df).collect())
    assert rows == [(2, 1), (2, 3)]


def test_keyword_and_cue_filters(spark):
    df = spark.createDataFrame([("Der Bericht",), ("BEHÖRDE",), ("Das Wetter",)], "text string")
    assert [r.text for r in S.keyword_filter(df).collect()] == ["Der Bericht", "BEHÖRDE"]
    cues = spark.createDataFrame([("Angriff",), ("Frontalangriff",), ("attackiert",)], "article string")
    assert [r.article for r in S.cue_filter(cues).collect()] == ["Angriff", "attackiert"]


def test_number_rows_gap_free_any_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7 + 1).cast("int").alias("shard"), (F.col("id") * 3).alias("shard_row"))
    for parts in (1, 13):
        numbered = ordering.number_articles(df.repartition(parts), width=97)
        rows = numbered.orderBy("shard", "shard_row").collect()
        assert [r.article_id for r in rows] == list(range(1, 5001))
        assert all(r.id == str(r.article_id) for r in rows)


def test_number_articles_repeated_positions_any_partitioning(spark):
    # A third of the positions appear twice, with different bodies.
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).cast("int").alias("shard"), (F.col("id") % 500).alias("shard_row"),
        F.concat(F.lit("body "), F.col("id").cast("string")).alias("article"))
    runs = [sorted((r.article, r.article_id) for r in
                   ordering.number_articles(df.repartition(parts), width=37).collect()) for parts in (1, 11)]
    assert runs[0] == runs[1]
    assert sorted(a for _, a in runs[0]) == list(range(1, 2001))


def test_keep_first_independent_of_partitioning(spark):
    # A hot key: one body repeated in a third of all rows.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("article"),
        (F.col("id") % 4).cast("int").alias("shard"), (3000 - F.col("id")).alias("shard_row"))
    a = sorted(ordering.keep_first(df.repartition(1), "article", ["shard", "shard_row"]).collect())
    b = sorted(ordering.keep_first(df.repartition(17), "article", ["shard", "shard_row"]).collect())
    assert a == b and len(a) == 2001
    hot = [r for r in a if r.article == "hot"][0]
    assert (hot.shard, hot.shard_row) == (0, 3000 - 2988)


def test_numbered_articles_keep_first_rows_in_order(spark):
    """Made-up rows: a body repeats, places repeat with other bodies, places and bodies are null."""
    rows = [(1, 2, "b", "x"), (1, 1, "a", "z"), (1, 1, "a", "y"), (1, 3, "a", "w"), (2, 1, "d", "x"), (2, 1, "c", "x"),
            (None, 5, None, "n"), (2, 9, None, "m"), (2, 8, "b", "v")]
    df = spark.createDataFrame(rows, "shard int, shard_row long, article string, title string")
    for parts in (1, 5):
        found = clean.numbered_articles(df.repartition(parts)).select("article_id", "shard", "shard_row", "article", "title", "id")
        assert sorted(map(tuple, found.collect())) == [
            (1, None, 5, None, "n", "1"), (2, 1, 1, "a", "y", "2"), (3, 1, 2, "b", "x", "3"), (4, 2, 1, "c", "x", "4"), (5, 2, 1, "d", "x", "5")]
