"""Column functions against plain-Python versions on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from presswatch.functions import labels as L
from presswatch.functions import text as T

WHITE = " \t\r\n  　\u000b\u0085"
TEXT = st.text(alphabet=st.sampled_from(list("abcÄöß.,:!?-1234567890 ") + list(WHITE)), max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def py_squish(s):
    return re.sub(r"\s+", " ", s).strip(" ")


def py_comment_count(s):
    m = re.search(r"-?\d[\d,]*(?:\.\d+)?", s)
    if not m:
        return None
    digits = m.group(0).replace(",", "")
    if digits in ("", "-"):
        return None
    value = float(digits)
    return int(value) if -2147483649 < value < 2147483648 else None


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_squish_matches_python_and_is_idempotent(spark, values):
    once = run(spark, values, T.squish_whitespace)
    assert once == [py_squish(v) for v in values]
    assert run(spark, once, T.squish_whitespace) == once


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_comment_count_matches_python(spark, values):
    assert run(spark, values, T.parse_comment_count) == [py_comment_count(v) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_verdict_matches_python(spark, values):
    pattern = re.compile(r"[23]\)\s?[yY]es|[jJ]a")
    got = run(spark, values, L.parse_verdict)
    assert got == [int(bool(pattern.search(v))) for v in values]


ANSWER_TOKENS = st.sampled_from(
    ["2)", "3)", "4)", "5)", "12)", "ja", "Ja", "JA", "nein", "Nein", "yes", "No", "Jahr", "ö", "ß", ".", ",",
     " ", "  ", "\t", "\n", " ", "1", "x"])
ANSWERS = st.lists(ANSWER_TOKENS, max_size=14).map("".join)


def py_answer(text, question):
    # Java's \s without the Unicode flag is ASCII white space only.
    m = re.search(rf"(?:^|[^0-9]){question}\)[ \t\n\x0b\f\r]*([^\W\d_]+)", text)
    if not m:
        return None
    word = m.group(1).lower()
    return 1 if word in ("ja", "yes") else 0 if word in ("nein", "no") else None


@SETTINGS
@given(st.lists(ANSWERS, min_size=1, max_size=20))
def test_answer_to_question_matches_python(spark, values):
    for q in (2, 3, 4, 5):
        got = run(spark, values, lambda c, q=q: L.answer_to_question(c, q))
        assert got == [py_answer(v, q) for v in values], q
