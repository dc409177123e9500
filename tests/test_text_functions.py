import datetime as dt

from pyspark.sql import functions as F

from presswatch.functions import text as T


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_timestamp(spark):
    got = one_col(spark, [
        "5. Jänner 2016, 09:07",
        "27. März 2016, 02:30",
        "31. Februar 2020, 10:00",
        "NA",
        None,
        "1. Mai 2010, 23:59",
        "3. 12. 2004, 7:05",
        "14. Dezember 2021, 24:00",
        "9. Oct 2019, 12:30",
    ], T.parse_timestamp)
    assert got == [
        dt.datetime(2016, 1, 5, 9, 7),
        dt.datetime(2016, 3, 27, 2, 30),
        None,
        None,
        None,
        dt.datetime(2010, 5, 1, 23, 59),
        dt.datetime(2004, 12, 3, 7, 5),
        None,
        dt.datetime(2019, 10, 9, 12, 30),
    ]


def test_parse_comment_count(spark):
    got = one_col(spark, ["87 Postings", "1.234 Postings", "1,234 Postings", "NA", "99999999999", None, "-3.9 x"],
                  T.parse_comment_count)
    assert got == [87, 1, 1234, None, None, None, -3]


def test_parse_comment_count_dot_grouping(spark):
    got = one_col(spark, ["1.234 Postings", "12 Postings"], lambda c: T.parse_comment_count(c, grouping="."))
    assert got == [1234, 12]


def test_normalize_month_first_only(spark):
    got = one_col(spark, ["5. Jänner 2016 Jänner", None, "Mai"], T.normalize_month)
    assert got == ["5. Januar 2016 Jänner", None, "Mai"]


def test_strip_image_placeholder(spark):
    got = one_col(spark, ["BILD NICHT MEHR VERFÜGBAR!Text", "A\nBILD NICHT MEHR VERFÜGBAR.\nB", "BILD NICHT MEHR VERFÜGBAR\nX"],
                  T.strip_image_placeholder)
    assert got == ["Text", "A\n\nB", "BILD NICHT MEHR VERFÜGBAR\nX"]


def test_strip_photo_credits(spark):
    got = one_col(spark, ["A.\nFoto: X\nB.", "APA-FOTO: X\nB.", "A.\nFoto: X", "wwww-Foto: Y\nZ"], T.strip_photo_credits)
    assert got == ["A.\nB.", "APAB.", "A.\nFoto: X", "Z"]


def test_squish_whitespace(spark):
    raw = "\ta  b c\r"
    got = one_col(spark, [raw, "  x  ", None], T.squish_whitespace)
    assert got == ["a b c", "x", None]
    again = one_col(spark, got[:2], T.squish_whitespace)
    assert again == got[:2]


def test_length_and_lower(spark):
    assert one_col(spark, ["äöü", None], T.paragraph_length) == [3, None]
    assert one_col(spark, ["BEHÖRDE Straße"], T.lowercase_text) == ["behörde straße"]
