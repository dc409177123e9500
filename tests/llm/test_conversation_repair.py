"""Repairs against a search through all edits, on conversations made up for the tests."""

import hashlib
import random
from itertools import product

import pytest

from presswatch.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, part string, digest string"


def search(turns):
    """Cost and audit of the cheapest repair, by trying all edits."""
    found = []

    def go(at, roles, cost, audit):
        if cost > 3 * len(turns):
            return
        if at == len(turns):
            body = roles[1:] if roles[:1] == "s" else roles
            if not roles or body and len(body) % 2 == 0 and body == "ua" * (len(body) // 2):
                found.append((cost, audit))
        else:
            go(at + 1, roles, cost + 3, audit + "D")
            if turns[at] != "x":
                cut = int(turns[at].isupper())
                go(at + 1, roles + turns[at].lower(), cost + cut, audit + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + cut + 2, audit + "R")
        for role in "ua":
            go(at, roles + role, cost + 2, audit + "I")

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("table_turns", [2000, -1])
def test_alignment_matches_a_search_through_all_edits(monkeypatch, table_turns):
    monkeypatch.setattr(repair, "TABLE_TURNS", table_turns)
    repair.aligned.cache_clear()
    short = ["".join(t) for n in range(4) for t in product("suaoxUS", repeat=n)]
    draw = random.Random(5)
    for turns in short + ["".join(draw.choices("suaoxUAS", k=4)) for _ in range(60)]:
        assert repair.aligned(turns) == search(turns), turns
    repair.aligned.cache_clear()


def test_long_conversations_get_the_audit_of_the_table(monkeypatch):
    draw = random.Random(6)
    for _ in range(30):
        turns = "s" * draw.randrange(2) + "".join(draw.choices(["ua", "u", "a", "x", "UA", "s", "o"], weights=[8, 1, 1, 1, 1, 1, 1], k=40))
        monkeypatch.setattr(repair, "TABLE_TURNS", 2000)
        repair.aligned.cache_clear()
        by_table = repair.aligned(turns)
        monkeypatch.setattr(repair, "TABLE_TURNS", 0)
        repair.aligned.cache_clear()
        assert repair.aligned(turns) == by_table
    repair.aligned.cache_clear()


TURNS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hello?"), (1, "user", "Hello?"), (4, "assistant", "I was cut"), (None, None, None)],
    3: [(5, "assistant", " \n")],
    4: [(None, "assistant", "Only an answer. \t"), (7, "tool", "x!" * 300_000)],
}
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hello."),
    2: (2, 1, 1, 1, 2, 7, "DKDK", "user:Hello?\nassistant:I was cut"),
    3: (0, 1, 0, 0, 0, 3, "D", ""),
    5: (0, 0, 0, 0, 0, 0, "", ""),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(key, *turn, "c", "p", "d") for key, turns in TURNS.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    reports = repair.conversation_reports(turns, spark.createDataFrame([(k, "x") for k in [*TURNS, 5, 5]], "conv_id long, role string"))
    return turns, reports


def test_reports_and_digests(found):
    rows = {r.conv_id: r for r in repair.repaired_digests(*found).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    for key in (1, 2, 3, 5):
        *report, text = EXPECTED[key]
        assert tuple(rows[key])[1:] == (*report, hashlib.sha256(text.encode()).hexdigest())
    assert (rows[4].cost, rows[4].audit) == search("ao")


def test_repaired_turns_follow_the_pattern(found):
    rows = repair.repaired_turns(*found).collect()
    by_conversation = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.turn)):
        by_conversation.setdefault(r.conv_id, []).append(r)
    assert [(r.edit, r.role, r.text) for r in by_conversation[1]] == [("K", *t[1:]) for t in TURNS[1]]
    assert [r.role for r in by_conversation[4]] == ["user", "assistant"] and 3 not in by_conversation


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    reports = repair.conversation_reports(empty)
    assert reports.count() == 0 and repair.repaired_turns(empty, reports).count() == 0 and repair.repaired_digests(empty, reports).count() == 0
