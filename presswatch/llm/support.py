"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from presswatch.session import ship_package, work_dir

#: Largest number of narrow rows (ids, numbers) that a join may broadcast.
BROADCAST_ROWS = 1_000_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so
    that a lost executor costs no recomputation of what came before."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def join_by_size(big: DataFrame, small: DataFrame, on, how: str, values: Column | None = None) -> DataFrame:
    """Join ``big`` with a saved table of narrow rows. A table of up to
    ``BROADCAST_ROWS`` values (``values`` in each row, else one) is broadcast, so ``big``
    stays where it is; a larger one is shuffled."""
    n = small.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0
    return big.join(F.broadcast(small) if n <= BROADCAST_ROWS else small, on, how)


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in Python workers."""
    ship_package(df.sparkSession)
    return df


def strings(column: pa.Array) -> Iterator[str]:
    """The values one by one, null as the empty text."""
    for value in column:
        yield value.as_py() or ""


def word_blocks(text: bytes, again: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII white space), a block of
    about ``size`` bytes at a time, so that a very long text needs no list of
    all its words. Each block after the first starts with the last ``again``
    words before it."""
    start, tail = 0, []
    while start < len(text):
        gap = _SPACE.search(text, start + size) if start + size < len(text) else None
        end = gap.start() if gap else len(text)
        if words := text[start:end].split():
            yield tail + words
            tail = (tail + words)[-again:] if again else []
        start = end


def is_held_out(id_column: str) -> Column:
    """One row in five, by its id; models never learn from these rows."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def sample_per_label(df: DataFrame, id_column: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of
    the id; all rows of a value that has fewer. Rows without a label are left
    out. The label must have few distinct values."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), min(2**62, 2**62 * per_label // n)).otherwise(share)
    return df.where(F.col(label).isNotNull() & (F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(2**62)) < share))
