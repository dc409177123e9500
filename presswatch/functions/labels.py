"""Column -> Column functions that turn answers into 0/1 labels.

Three-valued logic is deliberate: a NULL answer stays NULL, so a failed model
call or a blank review is never silently counted as a negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.sqltext import quote_name, quote_str


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize_handcode(c: Column | str, negatives: tuple[str, ...] = K.HANDCODE_NEGATIVES) -> Column:
    """0 for a blank or 'Keine' class, 1 for any other class, NULL for NULL."""
    return (~_col(c).isin(*negatives)).cast("int")


def binarize_review(c: Column | str, positive: str = K.REVIEW_POSITIVE) -> Column:
    """1 for exactly 'yes', 0 for any other string, NULL for NULL."""
    return (_col(c) == F.lit(positive)).cast("int")


def parse_verdict(c: Column | str, strict: bool = False) -> Column:
    """Model answer to 1 (attack reported), 0, or NULL for a missing answer.

    The default pattern counts 'ja'/'Ja' anywhere (also inside 'Jahr') and
    'yes'/'Yes' right after answer 2) or 3). ``strict=True`` only accepts
    'ja' or 'yes' as a word answering question 2) or 3), in any case.
    """
    pattern = K.VERDICT_STRICT if strict else K.VERDICT
    return F.regexp_like(_col(c), F.lit(pattern)).cast("int")


def answer_pattern(question: int) -> str:
    """Regex whose group 1 is the first word after answer marker ``question)``.

    The marker must not continue a longer number (``12)`` is not ``2)``).
    """
    return rf"(?:^|[^0-9]){int(question)}\)\s*(\p{{L}}+)"


def answer_to_question(
    c: Column | str,
    question: int,
    yes: tuple[str, ...] = K.ANSWER_YES,
    no: tuple[str, ...] = K.ANSWER_NO,
) -> Column:
    """1 or 0 for the yes/no word that opens answer ``question)``, in any case.

    NULL when the text is NULL, the answer is missing, or it opens with some
    other word: an unanswered question is not a "no".
    """
    word = F.lower(F.regexp_extract(_col(c), answer_pattern(question), 1))
    return F.when(word.isin(*yes), F.lit(1)).when(word.isin(*no), F.lit(0))


def extract_response_text(c: Column | str, path: str = "$.choices[0].message.content") -> Column:
    """String at ``path`` of a JSON chat response; NULL when absent or malformed.

    Invalid JSON, an error object, an empty choice list or a non-string
    content all give NULL. JSON escapes are decoded.
    """
    # As the only element of a list, a response with text after it is invalid too.
    listed = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    node = F.try_variant_get(listed, f"$[0]{path[1:]}", "variant")
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single & (F.schema_of_variant(node) == "STRING"), F.try_variant_get(node, "$", "string"))


def _in_window_sql(date: str, start: str, end: str) -> str:
    d = quote_name(date)
    return (f"({d} > CAST({quote_str(start)} AS TIMESTAMP_NTZ) "
            f"AND {d} < CAST({quote_str(end)} AS TIMESTAMP_NTZ))")


def in_window(date: Column | str, start: str = K.REVIEW_START, end: str = K.REVIEW_END) -> Column:
    """start < date < end on zone-free timestamps; NULL when date is NULL."""
    if isinstance(date, str):
        return F.expr(_in_window_sql(date, start, end))
    return (date > F.lit(start).cast("timestamp_ntz")) & (date < F.lit(end).cast("timestamp_ntz"))


def apply_corrections(
    conflict: Column | str,
    improved: Column | str,
    date: Column | str,
    start: str = K.REVIEW_START,
    end: str = K.REVIEW_END,
    mode: str = "literal",
) -> Column:
    """Final verdict after human review.

    ``literal``: p = (conflict != improved) AND in_window under three-valued
    logic; true gives the human verdict, false the model's, NULL gives NULL.
    ``override``: inside the window (or with no date) the human verdict wins
    when present, else the model's; outside the window the model's.
    """
    if mode not in ("literal", "override"):
        raise ValueError(f"unknown correction mode {mode!r}")
    if all(isinstance(x, str) for x in (conflict, improved, date)):
        c, i, window = quote_name(conflict), quote_name(improved), _in_window_sql(date, start, end)
        if mode == "literal":
            p = f"({c} <> {i} AND {window})"
            return F.expr(f"CASE WHEN {p} THEN {i} WHEN NOT {p} THEN {c} END")
        return F.expr(f"CASE WHEN {window} OR {quote_name(date)} IS NULL THEN coalesce({i}, {c}) ELSE {c} END")
    c, i = _col(conflict), _col(improved)
    window = in_window(date, start, end)
    if mode == "literal":
        p = (c != i) & window
        return F.when(p, i).when(~p, c)
    if mode == "override":
        return F.when(window | _col(date).isNull(), F.coalesce(i, c)).otherwise(c)
    raise ValueError(f"unknown correction mode {mode!r}")
