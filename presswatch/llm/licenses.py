"""Licence detection by ordered signature rules.

``license_rules.txt`` lists licences with hand-written patterns of their names.
Each gives several rules: its short identifier, a statement that something is under
the licence, its addresses on the web and its bare name. ``license_sentences.txt``
has a rule for each of many sentences that licence texts and notices are known by,
so a text with the terms but not the name is found as well. A rule is tried only on
texts that hold all its keywords, words that no match of it can lack. Where detections overlap, one that lies within
another is dropped; of two at the same place, the rule with the higher priority
stays.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

#: Words of a text, once it is in lower case: ASCII letters, digits and all that isn't ASCII.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Detections compared at a time in a text.
RUN = 256
#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Forms of a rule: priority and pattern around the name (``{name}``), the identifier (``{id}``) or the identifier's
#: part after "cc" (``{cc}``).
FORMS = (
    (4, "spdx license identifier {id}"),
    (3, "(?:licen[sc]ed|released|distributed|available|published|provided|made available|covered|work is licen[sc]ed) (?:under|by) (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, "opensource org licen[sc]es? {id}"),
    (2, "spdx org licen[sc]es {id}"),
    (2, "creativecommons org licen[sc]es {cc}"),
    (1, "{name}"),
)
#: How sure a match is, by the priority of its rule.
CONFIDENCE = {4: 1.0, 3: 1.0, 2: 0.9, 1: 0.8}
#: Most keywords of a rule.
KEYWORDS = 3


def _lines(file: str) -> list[list[str]]:
    lines = Path(__file__).with_name(file).read_text("utf8").splitlines()
    return [[x.strip() for x in line.split(" | ")] for line in lines if line and line[0] != "#"]


def _keywords(pattern: str) -> list[str]:
    """The longest words that every match of ``pattern`` holds: those outside of groups."""
    left = None
    while left != pattern:
        left, pattern = pattern, re.sub(r"\(\?:[^()]*\)(?:\?|\{[\d,]+\})?", " ", pattern)
    words = {w for w in left.replace(" ?", "?").split() if w.isalnum()}
    return sorted(words, key=lambda w: (-len(w), w))[:KEYWORDS]


def license_rules() -> list[tuple[str, list[str], str, int, float]]:
    """Label, keywords, pattern, priority and confidence of every rule."""
    found = []
    for priority, form in FORMS:
        for label, name, identifier in _lines("license_rules.txt"):
            parts = {"{name}": name, "{id}": identifier.strip("-"), "{cc}": identifier.removeprefix("cc ") if identifier.startswith("cc ") else ""}
            (part, words), = ((p, w) for p, w in parts.items() if p in form)
            if words:
                found.append((label, form.replace(part, words), priority))
    found += [(label, pattern, int(priority)) for label, priority, pattern in _lines("license_sentences.txt")]
    return [(label, _keywords(pattern), pattern, priority, CONFIDENCE[priority]) for label, pattern, priority in found]


def _places(text: Column, pattern: Column) -> Column:
    """Each match of ``pattern`` in space-separated words, as ``struct<start, end>``
    in words (end: the last one)."""
    marked = F.split(F.regexp_replace(text, F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])")), F.lit("\x01$0\x02")), " ")
    numbers = F.transform(marked, lambda w, i: F.struct(i.alias("i"), w.startswith("\x01").alias("first"), w.endswith("\x02").alias("last")))
    starts = F.transform(F.filter(numbers, lambda x: x["first"]), lambda x: x["i"])
    ends = F.transform(F.filter(numbers, lambda x: x["last"]), lambda x: x["i"])
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end")))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label")))


def licenses_in(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_words``, ``base`` (the places of
    ``PHRASES``: ``struct<start, label>``) and ``detections`` (``struct<start, end,
    label, confidence>`` after suppression). Positions count words from 0.

    Null and empty texts have no words and no detections; equal rows give equal
    results, and an empty table gives no rows.
    """
    rules = license_rules()
    # As SQL text, the table takes one call instead of thousands.
    table = F.expr("array({})".format(", ".join(
        f"named_struct('label', {a!r}, 'keywords', array({', '.join(map(repr, b))}), 'pattern', {c!r}, 'priority', {d}, 'confidence', {e}D)" for a, b, c, d, e in rules)))
    keywords = F.expr(f"array({', '.join(map(repr, sorted({k for r in rules for k in r[1]})))})")
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _GAP), "")
    read = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words"))
    read = read.select("doc_id", "words", F.array_intersect("words", keywords).alias("keywords"))
    tried = F.filter(table, lambda r: F.forall(r["keywords"], lambda k: F.array_contains("keywords", k)))
    read = read.select("doc_id", "words", F.when(F.size("keywords") > 0, tried).alias("tried"))
    # Each of PHRASES is a match of some rule too, so texts without a rule to try hold none.
    read = read.select("doc_id", F.size("words").cast("long").alias("n_words"), "tried", F.when(F.size("tried") > 0, F.array_join("words", " ")).alias("joined"))

    def detections(rule: Column) -> Column:
        return F.transform(_places(F.col("joined"), rule["pattern"]), lambda p: F.struct(
            p["start"].alias("start"), (-p["end"]).alias("back"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))

    every = F.array_sort(F.flatten(F.transform("tried", detections)))
    base = F.concat(*(_labelled(_places(F.col("joined"), F.lit(phrase)), label) for phrase, label in PHRASES.items()))
    found = read.select("doc_id", "n_words", F.when(F.col("joined").isNotNull(), base).alias("base"), F.when(F.col("joined").isNotNull(), every).alias("every"))
    # Sorted by start, longest first, a detection lies within another if an earlier one reaches as far. In runs of
    # RUN detections, which start from the reach of all runs before them, no long list is copied for each detection.
    run = f"slice(every, c * {RUN} + 1, {RUN})"
    found = found.withColumn("reaches", F.expr(f"transform(sequence(0, size(every) div {RUN}), c -> array_max(transform({run}, x -> -x.back)))"))
    reach = (f"flatten(transform(sequence(0, size(reaches) - 1), c -> aggregate({run}, named_struct('reach', coalesce(array_max(slice(reaches, 1, c)), -1), 'kept', slice(every, 1, 0)), "
             "(a, x) -> if(-x.back <= a.reach, a, named_struct('reach', -x.back, 'kept', concat(a.kept, array(x)))), a -> a.kept)))")
    kept = F.transform(F.expr(reach), lambda x: F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), x["label"].alias("label"), x["confidence"].alias("confidence")))
    return found.select("doc_id", "n_words", F.coalesce("base", F.expr("array()")).alias("base"), F.coalesce(kept, F.expr("array()")).alias("detections"))


def licenses_of_documents(spark, folder: str) -> DataFrame:
    """Licences of every document of the ``documents`` table, with the places of
    the phrases that always count and the confidence of the surest detection."""
    found = licenses_in(spark.read.parquet(f"{folder}/documents.parquet"))
    starts, base = F.col("base.start"), F.col("base.label")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.concat(base, F.col("detections.label"))).alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))).alias("score"))
