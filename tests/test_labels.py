import datetime as dt

from pyspark.sql import functions as F

from presswatch.functions import labels as L
from presswatch.operators import labelling


def test_parse_verdict_default_and_strict(spark):
    cases = [
        ("2) Ja, Kritik. 3) Nein.", 1, 1),
        ("2) Nein. 3)yes", 1, 1),
        ("2) Nein. 3) Nein. 4) Nein. 5) Nein.", 0, 0),
        ("2) Nein. 3) Nein. 4) Nein. 5) Ja.", 1, 0),
        ("2) Nein. 3) Nein, nicht in diesem Jahr.", 1, 0),
        ("2) No. 3) No. 4) Yes.", 0, 0),
        ("2) JA", 0, 1),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "r string")
    rows = df.select(L.parse_verdict("r").alias("d"), L.parse_verdict("r", strict=True).alias("s")).collect()
    assert [(r.d, r.s) for r in rows] == [(c[1], c[2]) for c in cases]


def test_answer_to_question_matches_python(spark):
    # Made-up model answers, including missing, run-together and odd markers.
    texts = [
        "2) Nein, es wird keine Kritik geäußert. 3) Nein. 4) Nein. 5) Ja, 2019.",
        "2) JA. 3) ja 4) nein 5) NEIN",
        "2) Yes. 3) No. 4) no. 5) yes",
        "2) Nein. 3) Nein.",
        "12) Ja. 2) Nein. 13) Ja",
        "2)Ja 3)\nNein 4)  Vielleicht 5) ",
        "3) Nein. 2) Ja.",
        "Keine Antwort.",
        "",
        None,
    ]

    def brute(text, q):
        if text is None:
            return None
        for i in range(len(text)):
            if text.startswith(f"{q})", i) and (i == 0 or not text[i - 1].isdigit()):
                rest = text[i + len(f"{q})"):].lstrip()
                word = ""
                for ch in rest:
                    if not ch.isalpha():
                        break
                    word += ch
                if word:
                    word = word.lower()
                    return 1 if word in ("ja", "yes") else 0 if word in ("nein", "no") else None
        return None

    df = spark.createDataFrame([(t,) for t in texts], "r string")
    cols = [L.answer_to_question("r", q).alias(f"q{q}") for q in (2, 3, 4, 5)]
    rows = df.select(*cols).collect()
    got = [tuple(r) for r in rows]
    want = [tuple(brute(t, q) for q in (2, 3, 4, 5)) for t in texts]
    assert got == want
    assert got[0] == (0, 0, 0, 1)
    assert got[4] == (0, None, None, None)
    assert got[5] == (1, 0, None, None)


def test_binarizers(spark):
    df = spark.createDataFrame([("",), ("Keine",), ("Andere",), (None,), (" Keine",), ("yes",), ("Yes",)], "c string")
    rows = df.select(L.binarize_handcode("c").alias("h"), L.binarize_review("c").alias("r")).collect()
    assert [r.h for r in rows] == [0, 0, 1, None, 1, 1, 1]
    assert [r.r for r in rows] == [0, 0, 0, None, 0, 1, 0]


def test_extract_response_text(spark):
    # Made-up model responses, malformed on purpose.
    values = [
        '{"choices":[{"message":{"content":"2) Ja"}}]}',
        '{"choices":[]}',
        '{"error":{"message":"rate limit"}}',
        '{"choices":[{"message":{"content":',
        '{"choices":[{"message":{"content":5}}]}',
        '{"choices":[{"message":{"content":"ge\\u00e4u\\u00dfert"}}]}',
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(L.extract_response_text("r")).collect()]
    assert got == ["2) Ja", None, None, None, None, "geäußert", None]


def test_apply_corrections_modes(spark):
    inside, outside = dt.datetime(2018, 5, 1), dt.datetime(2010, 5, 1)
    cases = [
        (1, 0, inside, 0, 0),
        (1, 1, inside, 1, 1),
        (1, None, inside, None, 1),
        (0, None, inside, None, 0),
        (None, None, inside, None, None),
        (1, None, outside, 1, 1),
        (0, None, outside, 0, 0),
        (1, None, None, None, 1),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "conflict int, improved int, date timestamp_ntz")
    rows = df.select(
        L.apply_corrections("conflict", "improved", "date").alias("lit"),
        L.apply_corrections("conflict", "improved", "date", mode="override").alias("ovr"),
    ).collect()
    assert [(r.lit, r.ovr) for r in rows] == [(c[3], c[4]) for c in cases]


def test_rollup_article_flag(spark):
    df = spark.createDataFrame(
        [("a", 0), ("a", 0), ("b", 0), ("b", 1), ("c", 1), ("c", None), ("d", None)], "id string, conflict int"
    )
    prop = dict(labelling.rollup_article_flag(df).collect())
    ign = dict(labelling.rollup_article_flag(df, nulls="ignore").collect())
    assert prop == {"a": 0, "b": 1, "c": None, "d": None}
    assert ign == {"a": 0, "b": 1, "c": 1, "d": None}


def test_review_queue_bounds(spark):
    df = spark.createDataFrame([
        ("1", dt.datetime(2015, 1, 1, 0, 0), 1),
        ("2", dt.datetime(2015, 1, 1, 0, 1), 1),
        ("3", dt.datetime(2022, 1, 1, 0, 0), 1),
        ("4", None, 1),
        ("5", dt.datetime(2018, 1, 1), 0),
    ], "id string, date timestamp_ntz, conflict int")
    assert [r.id for r in labelling.review_queue(df).collect()] == ["2"]


def test_join_review_by_text_multiplies(spark):
    reviews = spark.createDataFrame([(1, "same text", "yes"), (2, "same text", ""), (3, None, "yes")],
                                    "review_id long, texts string, conflict string")
    queue = spark.createDataFrame([("1", 1, "same text"), ("2", 2, "same text"), ("3", 3, None)],
                                  "id string, article_id long, article string")
    rows = labelling.join_review_by_text(reviews, queue).collect()
    assert len(rows) == 5
    assert sorted((r.review_id, r.article_id, r.conflict_improved) for r in rows) == [
        (1, 1, 1), (1, 2, 1), (2, 1, 0), (2, 2, 0), (3, 3, 1)]


def test_attach_model_replies_latest(spark):
    topic = spark.createDataFrame([(1, "p one"), (2, "p two"), (3, "p three")], "id_paragraph long, article string")
    # Made-up stored replies: a retried request and a tie on time.
    replies = spark.createDataFrame([
        (10, "p one", dt.datetime(2023, 1, 1, 9), '{"choices":[{"message":{"content":"old"}}]}'),
        (11, "p one", dt.datetime(2023, 1, 1, 10), '{"choices":[{"message":{"content":"new"}}]}'),
        (12, "p two", dt.datetime(2023, 1, 1, 10), '{"choices":[{"message":{"content":"low id"}}]}'),
        (13, "p two", dt.datetime(2023, 1, 1, 10), '{"choices":[{"message":{"content":"high id"}}]}'),
    ], "reply_id long, paragraph string, requested_at timestamp_ntz, response string")
    got = {r.id_paragraph: (r.reply_id, r.response_gpt)
           for r in labelling.attach_model_replies(topic, replies).select("id_paragraph", "reply_id", "response_gpt").collect()}
    assert got == {1: (11, "new"), 2: (13, "high id"), 3: (None, None)}
