"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from presswatch.llm.merkle_manifest import folded, merkle_manifest, proof_digest

SCHEMA = "doc_id long, lang string, text string, branch string, `at` int, size long, hash string, top string"
COLUMNS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes, fanout):
    """Root of a list of hashes, and the siblings of each on the way up."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % fanout
            paths[i] += "".join(nodes[k] for k in range(run, min(run + fanout, len(nodes))) if k != at)
        nodes = [sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    """Branches of 1, 2, 9 and 150 rows, one of them null and one empty, with repeated rows."""
    sizes = {"de": 150, "en": 9, None: 2, "": 1, "é": 3}
    made = [(i * 3 % 151 if lang == "de" else i, lang, "Größe " * (i % 4) if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    return [(*r, "b", 1, 2, "h", "t") for r in made + made[:1] + [(None, "en", ""), (None, "en", None)]]


@pytest.mark.parametrize("fanout, block_rows", [(2, 8), (2, 4096), (3, 9)])
def test_manifest_matches_a_tree_in_python(spark, rows, fanout, block_rows):
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS, fanout=fanout, block_rows=block_rows)
    found = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")), folded(F.col("leaf"), F.col("siblings"))).collect()
    branches = {}
    for row in rows:
        branches.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row), row[0]))
    names = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    below = {b: tree([h for _, h, _ in sorted(branches[b])], fanout) for b in names}
    root, above = tree([below[b][0] for b in names], fanout)
    expected = [(key, h, below[b][0], root, sha(path + above[i]), root)
                for i, b in enumerate(names) for (_, h, key), path in zip(sorted(branches[b]), below[b][1])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_changed_rows_lead_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = ["doc_id", "lang", F.when(F.col("doc_id") == 7, "changed for the test").otherwise(F.col("text"))]
    found = merkle_manifest(docs, COLUMNS, received=copy, block_rows=16).collect()
    assert len(found) == len(rows)
    assert all(r.verified == (r.doc_id != 7) and (r.folded_root == r.root) == r.verified for r in found)


def test_empty_table_and_single_row(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
    only = merkle_manifest(spark.createDataFrame([(1, "en", "x", "b", 1, 2, "h", "t")], SCHEMA), COLUMNS).first()
    assert only.leaf == only.subroot == only.root == leaf((1, "en", "x")) and only.siblings == []
