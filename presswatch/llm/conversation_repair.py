"""Repair of conversations: an optional system turn, then user and assistant in turn.

The turns of a conversation are aligned with every feasible length of that pattern by
Wagner and Fischer's edit distance. All lengths end alike, so they share one table,
filled from the end and only within Ukkonen's band of a repair known before. The
cheapest alignments are traced back, and the audit that comes first decides.

Tasks read turns in order and keep one letter for each, never a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presswatch.llm.support import python_ready

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: White space that a text may end in.
_SPACES = " \t\n\x0b\f\r"
#: Turns up to which a conversation is aligned length by length: the table grows with their square.
TABLE_TURNS = 2000
_NEVER = 1 << 60


def _price(turn: str) -> int:
    return TRUNCATED if turn.isupper() else 0


def cheapest_costs(turns: str) -> list[tuple[int, int, int]]:
    """For the turns from each place on, the least cost of a rest that starts with
    ``user``, with ``assistant``, or with ``user`` or nothing."""
    costs = [(2 * INSERT, INSERT, 0)]
    for gone, turn in enumerate(reversed(turns), 1):
        user, assistant, either = costs[-1]
        now = [user + DELETE, assistant + DELETE]
        if turn != "x":
            now[0] = min(now[0], assistant + _price(turn) + REROLE * (turn.lower() != "u"))
            now[1] = min(now[1], either + _price(turn) + REROLE * (turn.lower() != "a"))
        now[1] = min(now[1], min(now[0], gone * DELETE) + INSERT)
        now[0] = min(now[0], now[1] + INSERT)
        costs.append((*now, min(now[0], gone * DELETE)))
    return costs[::-1]


def _trace(turns: str, at: int, left: int, cost: Callable[[int, int], int]) -> str:
    """The first audit, in the alphabet's order, of those that cost the least from turn
    ``at`` on with ``left`` turns of the pattern to come."""
    audit, now = [], cost(at, left)
    while now or at < len(turns) or left:
        steps = [("D", DELETE, at + 1, left)] if at < len(turns) else []
        steps.append(("I", INSERT, at, left - 1))
        if at < len(turns) and turns[at] != "x":
            fits = turns[at].lower() == ("a" if left % 2 else "u")
            steps.append(("K" if fits else "R", _price(turns[at]) + REROLE * (not fits), at + 1, left - 1))
        edit, _, at, left = next(s for s in steps if s[1] + cost(s[2], s[3]) == now)
        audit.append(edit)
        now = cost(at, left)
    return "".join(audit)


def _starts(turns: str) -> Iterator[tuple[int, str, int]]:
    """Where the pattern may start: at once, or after a system turn that is kept."""
    yield 0, "", 0
    for at, turn in enumerate(turns):
        if turn in "sS":
            yield at + 1, "D" * at + "K", at * DELETE + _price(turn)


@lru_cache(1 << 16)
def aligned(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair. ``turns`` has a letter for each turn:
    its role's first one, a capital if the text is cut off, or ``x`` if it must go."""
    least = cheapest_costs(turns)
    # After a system turn at least one user turn follows.
    best = min(spent + least[at][0 if lead else 2] for at, lead, spent in _starts(turns))
    starts = [s for s in _starts(turns) if s[2] + least[s[0]][0 if s[1] else 2] == best]
    if len(turns) > TABLE_TURNS:
        return best, min(lead + _trace_long(turns, at, bool(lead), least) for at, lead, _ in starts)
    table: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
    for at in range(len(turns), -1, -1):
        rest, row = len(turns) - at, table[at]
        below = table[at + 1] if rest else {}
        for left in range(max(0, rest - best // DELETE), rest + best // INSERT + 1):
            cost = min(below.get(left, _NEVER) + DELETE, row.get(left - 1, _NEVER) + INSERT) if rest or left else 0
            if rest and left and turns[at] != "x":
                cost = min(cost, below.get(left - 1, _NEVER) + _price(turns[at]) + REROLE * (turns[at].lower() != ("a" if left % 2 else "u")))
            row[left] = cost
    audits = [lead + _trace(turns, at, left, lambda i, k: table[i].get(k, _NEVER) if i < len(table) else _NEVER)
              for at, lead, spent in starts for left, cost in table[at].items() if left % 2 == 0 and (left or not lead) and spent + cost == best]
    return best, min(audits)


def _trace_long(turns: str, at: int, led: bool, least: list[tuple[int, int, int]]) -> str:
    """The same audit as from the table, for a conversation too long for one: what
    follows depends on the next role only, not on the length."""
    audit, state = [], 0 if led else 2
    while at < len(turns) or least[at][state]:
        now, rest = least[at][state], len(turns) - at
        if state == 2 and now == rest * DELETE:
            return "".join(audit) + "D" * rest
        steps = [("D", DELETE, at + 1, state)] if rest else []
        after = 2 if state == 1 else 1
        steps.append(("I", INSERT, at, after))
        if rest and turns[at] != "x":
            fits = turns[at].lower() == ("a" if state == 1 else "u")
            steps.append(("K" if fits else "R", _price(turns[at]) + REROLE * (not fits), at + 1, after))
        edit, _, at, state = next(s for s in steps if s[1] + least[s[2]][s[3]] == now)
        audit.append(edit)
    return "".join(audit)


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn of the repaired conversation."""
    length = len(audit) - audit.count("D")
    place = 1 - length % 2  # 0 is the system turn's
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit != "D":
            yield edit, role if edit == "K" else "user" if place % 2 else "assistant", text
            place += 1


REPORT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()}


def _report(rows: Iterator[tuple]) -> tuple:
    """What is wrong with a conversation, and how to repair it."""
    seen, turns, roles, first, last, distinct = set(), [], [], None, None, 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, turn, role, end, digest in rows:
        if digest is None:  # the conversation's own row
            continue
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        fault = "blank" if not end else "duplicate" if digest in seen else "" if end in ".!?" else "truncated"
        seen.add(digest)
        letter = role if role in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
        turns.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        roles.append(letter)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return last - first + 1 - distinct if distinct else 0, *faults.values(), illegal, *aligned("".join(turns))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Runs of rows with the same first value, across batches."""
    return groupby((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), itemgetter(0))


def _emitted(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _digest(role: str, text: str) -> Column:
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), F.col(role), F.col(text)), 256))


def _turns(turns: DataFrame) -> DataFrame:
    """The columns that count, without nulls in role and text."""
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    return plain.withColumn("digest", _digest("role", "text"))


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, text``) with its
    faults and its cheapest repair.

    ``gaps``: turn numbers missing between the first and the last. ``blank``,
    ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (no full stop,
    exclamation or question mark at the end) count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` has a
    letter per edit: keep, rerole, delete or insert a turn; ``cost`` is what they cost.

    A null role or text counts as one space. Turns without a number come first, and
    those that share one are ordered by a hash. ``conversations`` (``conv_id``) adds
    conversations without a turn, whose report is empty. An empty table gives no rows.
    """
    schema = pa.schema({"conv_id": pa.int64()} | REPORT)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emitted(((key, *_report(rows)) for key, rows in _by_conversation(batches)), schema)

    end = F.right(F.expr(f"trim(TRAILING '{_SPACES}' FROM text)"), F.lit(1))
    rows = _turns(python_ready(turns)).select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), end.alias("end"), "digest")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(report, from_arrow_schema(schema))


def _with_reports(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns in order, each conversation led by its report."""
    rows = reports.select("conv_id", *REPORT, F.lit(0).alias("part")).unionByName(_turns(turns).withColumn("part", F.lit(1)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest").select("conv_id", "role", "text", *REPORT)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id``, ``turn`` from 0,
    ``edit`` (``K``, ``R`` or ``I``), ``role`` and ``text``."""
    schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emitted(((key, i, *turn) for key, rows in _by_conversation(batches)
                         for i, turn in enumerate(repaired(next(rows)[-1], (r[1:3] for r in rows)))), schema)

    return _with_reports(python_ready(turns), reports).mapInArrow(repair, from_arrow_schema(schema))


def repaired_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with ``repaired_sha256``: the hash of the repaired conversation's
    lines ``role:text``."""
    schema = pa.schema({"conv_id": pa.int64()} | REPORT | {"repaired_sha256": pa.string()})

    def digest(key: int, rows: Iterator[tuple]) -> tuple:
        report = next(rows)[3:]
        found, line_end = hashlib.sha256(), b""
        for _, role, text in repaired(report[-1], (r[1:3] for r in rows)):
            found.update(line_end + f"{role}:{text}".encode("utf8", "replace"))
            line_end = b"\n"
        return key, *report, found.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emitted((digest(key, rows) for key, rows in _by_conversation(batches)), schema)

    return _with_reports(python_ready(turns), reports).mapInArrow(digests, from_arrow_schema(schema))
