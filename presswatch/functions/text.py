"""Column -> Column functions on scraped text: caption removal, squishing,
lengths, dates and comment counts.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.sqltext import any_contains_sql


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_image_placeholder(c: Column | str, pattern: str = K.PLACEHOLDER) -> Column:
    """Remove every "image no longer available" notice; its line break stays."""
    return F.regexp_replace(_col(c), pattern, "")


def strip_photo_credits(c: Column | str, pattern: str = K.CREDIT) -> Column:
    """Remove each photo credit up to and including its newline.

    A credit on the last line has no newline and therefore stays, and a credit
    such as ``APA-FOTO: X`` leaves ``APA`` glued to the next line.
    """
    return F.regexp_replace(_col(c), pattern, "")


def paragraph_length(c: Column | str) -> Column:
    """Length in Unicode characters (not bytes); NULL stays NULL."""
    return F.length(_col(c))


def squish_whitespace(c: Column | str) -> Column:
    """Trim and collapse every run of Unicode white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def lowercase_text(c: Column | str) -> Column:
    """Lower-case by Unicode rules (umlauts included)."""
    return F.lower(_col(c))


def normalize_month(c: Column | str) -> Column:
    """Replace the first Austrian 'Jänner' by 'Januar'."""
    return F.regexp_replace(_col(c), r"(?s)\A(.*?)Jänner", "$1Januar")


# day. Month year, HH:MM -- separators between the date parts are any mix of
# dots, commas and spaces; the time has one colon.
_TIMESTAMP_RE = (
    r"^[\s.,]*(\d{1,2})[\s.,]+(\p{L}+|\d{1,2})[\s.,]+(\d{4})[\s.,]+(\d{1,2}):(\d{1,2})[\s.,]*$"
)


def parse_timestamp(c: Column | str, months: dict[str, int] | None = None) -> Column:
    """Parse 'day. Month year, HH:MM' to a zone-free timestamp, NULL on failure.

    Month names (German, Austrian, English, abbreviations) or numbers are
    accepted; 'Jänner' is normalised first. Impossible dates give NULL.
    """
    months = K.MONTHS if months is None else months
    text = normalize_month(c)
    matched = F.regexp_like(text, F.lit(_TIMESTAMP_RE))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP_RE, i)

    month_text = F.lower(part(2))
    lookup = F.expr("map(" + ", ".join(f"'{k}', {v}" for k, v in months.items()) + ")")
    month = F.coalesce(F.try_element_at(lookup, month_text), month_text.try_cast("int"))
    ts = F.try_make_timestamp_ntz(
        part(3).try_cast("int"), month, part(1).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), F.lit(0),
    )
    return F.when(matched, ts)


def parse_comment_count(c: Column | str, grouping: str = ",") -> Column:
    """First number in the text, grouping marks removed, truncated to int.

    '.' is the decimal mark, so with the default grouping ',' the text
    '1.234 Postings' gives 1 and '1,234 Postings' gives 1234. No number or a
    value outside the 32-bit range gives NULL.
    """
    g = re.escape(grouping)
    number = F.regexp_extract(_col(c), rf"-?\d[\d{g}]*(?:\.\d+)?", 0)
    digits = F.regexp_replace(number, g, "")
    value = F.when(digits != "", digits).try_cast("double")
    in_range = (value > -2147483649.0) & (value < 2147483648.0)
    return F.when(in_range, value.try_cast("int"))


def fill_missing(c: Column | str, marker: str = "NA") -> Column:
    """The sentinel string for an absent field; other values unchanged."""
    return F.coalesce(_col(c), F.lit(marker))


def contains_any(c: Column | str, needles: tuple[str, ...] | list[str]) -> Column:
    """True when the text holds any needle as a plain substring; NULL for NULL."""
    if isinstance(c, str):
        return F.expr(any_contains_sql(c, needles))
    col = c
    cond = None
    for n in needles:
        term = col.contains(n)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)
