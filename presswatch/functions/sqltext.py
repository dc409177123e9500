"""Helpers for writing Spark SQL expression text.

Building a long expression as one SQL string costs one call into the JVM,
where composing it from many Column objects costs one call per piece; the
predicates below are therefore written as text when their inputs are
column names.
"""

from __future__ import annotations


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_str(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_contains_sql(name: str, needles) -> str:
    """SQL: the column holds any needle as a plain substring."""
    if not needles:
        return "false"
    col = quote_name(name)
    return "(" + " OR ".join(f"contains({col}, {quote_str(n)})" for n in needles) + ")"
