"""The corpus operators against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from presswatch.llm import decontamination, language, licenses, near_duplicates, packing, pii, quality, repeated_passages, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, `key` string, row string, fp long, n int, matches string"


def words(n, seed, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Odd texts and columns whose names the operators use themselves."""
    base, passage = words(300, 1), words(70, 2)
    texts = [
        " ".join(base), " ".join(base), " ".join(base[:150] + ["x"] + base[150:]), None, "", " \n\t ", "one", "Two Words",
        " ".join(words(40, 3) + passage + words(40, 4)), " ".join(words(60, 5) + passage), " ".join(passage), " ".join(words(3000, 6)),
        "same " * 200, "a | b # c\na | b # c\n" * 5, "Größe über ÜBER, naïve " * 20, "GEMİSİ. Lİ, İ.", " ".join(base[:49]), "x" * 5000,
    ]
    return [(i * 3, t, "en", "k", "r", 1, 2, "m") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text):
    w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    roots = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            roots[i] = min(roots[j] for j, b in prints.items() if (a ^ b).bit_count() <= distance)
    return roots


def test_near_duplicates_match_brute_force(docs, rows, empty):
    prints = {r[0]: simhash(r[1]) for r in rows}
    roots = components(prints)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) + 1
    assert all(r.fingerprint & 2**64 - 1 == prints[r.doc_id] and r.component_id == roots[r.doc_id] for r in found)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)
    draw = random.Random(7)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for c in centres for _ in range(40)})
    table = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fp long, node long")
    found = {r.node: r.root for r in near_duplicates.connected_components(near_duplicates.near_links(table)).collect()}
    expected = components(dict(enumerate(values)))
    assert all(found.get(i, i) == root for i, root in expected.items())


def test_masks_cover_every_pair():
    masks, draw = near_duplicates.covering_masks(0, 3), random.Random(1)
    for _ in range(2000):
        change = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not change & m & 2**64 - 1 for m in masks)


def test_repeated_passages_match_brute_force(docs, rows, empty):
    first, expected = {}, {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), doc_id) < doc_id:
                gone |= set(range(i, i + 50))
        expected[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert len(found) == len(rows) + 1 and all(tuple(r[1:]) == expected[r.doc_id] for r in found)
    assert sum(n for _, n, _ in expected.values()) > 400
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_only_common_passages_are_joined(docs, monkeypatch):
    join, joined = repeated_passages.join_by_size, []

    def counted(big, small, on, *rest):
        if on == ["one", "two"]:
            joined.append(big.count())
        return join(big, small, on, *rest)

    monkeypatch.setattr(repeated_passages, "join_by_size", counted)
    found = sorted(map(tuple, repeated_passages.without_repeated_passages(docs).collect()), key=str)
    assert sum(joined) == 0 < sum(row[2] for row in found)
    monkeypatch.setattr(repeated_passages, "COMMON_DOCS", 1)
    assert sorted(map(tuple, repeated_passages.without_repeated_passages(docs).collect()), key=str) == found
    assert sum(joined) > 0


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole = Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, size=256).orderBy("doc_id", "piece").collect()
    for doc_id, text, *_ in rows[1:]:
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sum((p.tokens for p in own), []) == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [256 * k for k in range(len(own))]
        assert all(p.checksum == zlib.crc32(np.array(p.tokens, "<u4").tobytes()) for p in own)
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def fewest_tokens(word, scores, byte_score):
    """Tokens of the likeliest of all segmentations, found by trying them all."""
    def ways(rest):
        if not rest:
            yield 0.0, 0
        for n in range(1, len(rest) + 1):
            size = len(rest[0].encode())
            options = [(scores[rest[:n]], 1)] if rest[:n] in scores else []
            for score, tokens in options + ([(size * byte_score, size)] if n == 1 else []):
                for after, more in ways(rest[n:]):
                    yield score + after, tokens + more

    best = max(score for score, _ in ways(word))
    return min(n for score, n in ways(word) if score > best - 1e-9)


def test_token_counts_match_separate_segmentation(docs, rows):
    scores = token_counts.unigram_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    together = token_counts.TokenCounter(scores)
    for text in ["thing things think", "über naïve 日本 thin the", "a" * 60]:
        alone = [token_counts.TokenCounter(scores).count(w.encode())[1] for w in text.split()]
        assert together.count(text.encode()) == (len(alone), sum(alone))
    for word in ["thinking", "unbelievable", "über", "日本x", "zzzzq"]:
        assert together.count(word.encode()) == (1, fewest_tokens("▁" + word, scores, together.byte_score))
    found = docs.select("doc_id", token_counts.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)).alias("c")).collect()
    assert {r.doc_id: r.c.n_words for r in found} == {r[0]: len((r[1] or "").split()) for r in rows}


def best_segments(scores, start=0):
    """The best segment, and likewise those left and right of it."""
    spans = [(scores[i:j].sum(), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best, i, j = max(spans, default=(0, 0, 0))
    if best <= 0:
        return []
    return best_segments(scores[:i], start) + [(start + i, start + j, pytest.approx(best))] + best_segments(scores[j:], start + j)


def test_segments_are_all_maximal_ones():
    draw = np.random.default_rng(3)
    for n in [0, 1, 2] + [30] * 60:
        scores = draw.normal(-0.2, 1, n)
        assert toxicity.maximal_segments(scores) == best_segments(scores)


def test_toxicity_learns_held_out_texts(spark):
    digits = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(words(80, i) + (["vilest", "vilely"] * 2 if i % 2 else [])).translate(digits) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    found = docs.select("doc_id", toxicity.toxicity(docs, toxicity.learn_toxicity(docs, labels)).alias("t")).collect()
    assert sum((r.t.score >= 0.5) == bool(r.doc_id % 2) for r in found if r.doc_id < 200) >= 195
    assert all(0 <= r.t.score < 0.5 for r in found if r.doc_id >= 900)
    assert docs.select(toxicity.toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0))).alias("t")).where("t.score > 0").count() == 0


def test_toxicity_learns_from_long_texts(spark):
    def text(i, n):
        return " ".join(w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words(n, i)) + (" vilest" if i % 2 else "")

    docs = spark.createDataFrame([(i, text(i, 12_000)) for i in range(60)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int"))
    assert model is not None and model.log_odds["vilest"] > 0
    assert toxicity.learn_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")) is None


def test_quality_counts_match_definitions(docs, rows):
    found = {r.doc_id: r for r in quality.judged_documents(docs, None).collect()}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[doc_id]
        assert tuple(r[1:6]) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(w) >= 50 and 100 * len(repeated) <= 50 * len(w))


def test_quality_trees_respect_directions():
    draw = np.random.default_rng(1)
    x = draw.random((600, len(quality.MEASURES)))
    trees = quality.fit_quality(x, (x[:, 2] + 0.3 * draw.standard_normal(600) < 0.5).astype(float))
    symbols = [name for name, _ in quality.MEASURES].index("symbols")
    more = x.copy()
    more[:, symbols] += 0.2
    assert (trees.probability(more) <= trees.probability(x) + 1e-12).all()
    assert ((trees.probability(x) >= 0.5) == (x[:, symbols] < 0.5)).mean() > 0.75


def test_language_of_held_out_texts(spark):
    samples = {"en": "the thing that they think is here with the other one ", "de": "und der Zug ist nicht über die große Brücke gefahren "}
    rows = [(i, " ".join(random.Random(i).sample(samples[name].split(), 6)), name, "x") for i in range(120) for name in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(500, None, "en", "x"), (501, "12 !", "de", "x")], "doc_id long, text string, lang string, score string")
    found = docs.select("doc_id", "lang", language.identify_language(docs, language.learn_languages(docs)).alias("f")).collect()
    assert sum(r.f.lang == r.lang for r in found if r.doc_id < 500) >= 118
    assert all(r.f.lang == "und" for r in found if r.doc_id >= 500)


def test_code_lengths_match_a_plain_model_and_long_texts_are_learned(spark):
    """Each byte costs the escapes of the contexts that haven't seen it, and its share where one has."""
    long = {"en": "the thing that they think is here " * 3000, "de": "und der Zug ist nicht über die Brücke " * 3000}
    docs = spark.createDataFrame([(i, t, name) for name, t in long.items() for i in range(5)], "doc_id long, text string, lang string")
    trees = language.learn_languages(docs)
    learned = [i for i in range(5) if zlib.crc32(str(i).encode()) % 5]

    def plain(text, name):
        data, bits = long[name].encode().lower(), 0.0
        for at in range(len(text)):
            for k in range(min(3, at), -1, -1):
                context = text[at - k : at]
                after = Counter(data[i + k] for i in range(len(data) - k) if data[i : i + k] == context)
                n, kinds = len(learned) * sum(after.values()), len(after)
                if after[text[at]]:
                    bits += np.log2((n + kinds) / (len(learned) * after[text[at]]))
                    break
                bits += np.log2((n + kinds) / kinds) if n else 0.0
            else:
                bits += 8
        return bits

    for text in (b"the zug", b"Die q"):
        assert trees.code_lengths(text) == pytest.approx([plain(text.lower(), name) for name in trees.languages], rel=1e-6)
    assert language.learn_languages(docs.limit(0)) is None


def test_benchmark_items_inside_long_documents(spark):
    item, long = words(40, 11, 5000), words(4000, 12, 5000)
    texts = [long[:2000] + item + long[2000:], item[:36] + ["x"] + item[37:], item[:20] + ["x"] + item[21:], long, item[:3], []]
    docs = spark.createDataFrame([(i, ", ".join(t).upper(), "z") for i, t in enumerate(texts)] + [(9, None, "z"), (0, ", ".join(texts[0]), "z")], "doc_id long, text string, hash string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:3])), (3, None), (4, ""), (1, " ".join(item))], "item_id long, text string")

    def shingles(w):
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    expected = {(i, 1) for i, t in enumerate(texts) if len(shingles(t) & shingles(item)) >= 0.8 * len(shingles(item))}
    expected |= {(i, 2) for i, t in enumerate(texts) if any(t[k : k + 3] == item[:3] for k in range(len(t)))}
    found = decontamination.contaminated_documents(docs, items).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected and {(0, 1), (0, 2)} <= expected
    assert decontamination.contaminated_documents(docs.limit(0), items).count() == decontamination.contaminated_documents(docs, items.limit(0)).count() == 0


def test_a_phrase_in_every_text_and_item_makes_no_candidates(spark):
    phrase = "which of the following is the best answer to this question"
    texts = [f"{phrase} {' '.join(words(60, i, 10**6))}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if i % 10 == 0], "item_id long, text string")
    shingled = lambda df: df.withColumn("words", F.split("text", " ")).withColumn("hashes", F.array_distinct(decontamination._shingle_hashes()))
    known = shingled(items).select("item_id", F.col("item_id").alias("item_row"), "hashes")
    pairs = decontamination.candidate_pairs(shingled(docs).select("doc_id", F.explode("hashes").alias("hash")), known)
    assert sorted(map(tuple, pairs.collect())) == [(i, i) for i in range(0, 300, 10)]
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, items).collect()) == [(i, i) for i in range(0, 300, 10)]


def test_surrogates_are_consistent_and_distinct(spark):
    # Names, addresses and numbers are made up for this test.
    texts = ["Mr. John Smith wrote to a.b@mail.com and A.B@mail.com from 10.2.3.4.", "Mr. Smith: +1 (415) 555-0101, +1-415-555-0101.", "Frau Anna Müller", "Clean text, 12 3.5", None, ""]
    texts += [f"x{i}@y.com" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], "doc_id long, text string, row string, `key` string")
    found = pii.with_surrogates(docs, "test key")
    assert found.columns == docs.columns
    new = {r.doc_id: r.text for r in found.collect()}
    assert [new[i] for i in (3, 4, 5)] == [texts[3], None, ""]
    match = re.fullmatch(r"Mr\. (\w+) (\w+) wrote to (\S+@\S+) and (\S+) from (\d+\.\d+\.\d+\.\d+)\.", new[0])
    assert match and match[3].lower() == match[4].lower() and "Smith" not in new[0] and "10.2.3.4" not in new[0]
    other = re.fullmatch(r"Mr\. (\w+): \+(\d) \((\d{3})\) (\d{3})-(\d{4}), \+(\d)-(\d{3})-(\d{3})-(\d{4})\.", new[1])
    assert other and other[1] == match[2] and other.groups()[1:5] == other.groups()[5:]
    assert re.fullmatch(r"Frau \w+ \w+", new[2]) and new[2].split()[1] in pii.NAMES["latin"][1].split()
    assert len({new[i] for i in range(6, 306)}) == 300 and not {new[i] for i in range(6, 306)} & set(texts)


def test_licenses(spark, empty):
    texts = ["Under the MIT license, under the mit-license!", None, "", "Apache License, Version 2.0 and CC BY-NC 4.0", "SPDX-License-Identifier: GPL-3.0-or-later", "a mit of text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.licenses_in(docs).collect()}
    assert [(b.start, b.label) for b in found[0].base] == [(0, "mit"), (4, "mit")]
    assert [found[i].n_words for i in (0, 1, 2)] == [8, 0, 0] and found[1].detections == found[5].detections == []
    assert [d.label for d in found[3].detections] == ["apache-2", "cc-by-nc"]
    assert [d.label for d in found[4].detections] == ["gpl-3"]
    assert licenses.licenses_in(empty).count() == 0


def test_licenses_of_a_text_with_very_many(spark):
    text = "mit license, apache license version 2 " * 50_000
    found = licenses.licenses_in(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(F.size("detections").alias("n"), F.size("base").alias("b"), F.expr("array_distinct(detections.label)").alias("labels"))
    assert [(r.n, r.b, sorted(r.labels)) for r in found.collect()] == [(100_000, 50_000, ["apache-2", "mit"])]


def sample_match(pattern, draw):
    """A text that ``pattern`` matches, with random choices at every option."""
    def group(m):
        body, times = m[1], m[2] or ""
        if times == "?" and draw.random() < 0.5:
            return ""
        return draw.choice(body.split("|")) * (2 if times.startswith("{") else 1)

    pattern = pattern.replace("[^ ]+", "someone")
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\?|\{[\d,]+\})?", group, pattern, count=1)
    pattern = re.sub(r"\[0-9\]\+", "7", pattern)
    return re.sub(r"(\[[\w-]+\]|.)(\??)", lambda m: "" if m[2] and draw.random() < 0.5 else draw.choice(re.sub(r"[][-]", "", m[1])), pattern)


def test_every_license_rule_passes_its_own_keywords():
    draw = random.Random(5)
    for label, keywords, pattern, *_ in licenses.license_rules():
        for _ in range(40):
            text = sample_match(pattern, draw)
            assert re.fullmatch(pattern, text), (pattern, text)
            assert keywords and set(keywords) <= set(text.split()), (label, pattern, text)
    for phrase in licenses.PHRASES:
        assert any(set(r[1]) <= set(phrase.split()) and re.search(r[2], phrase) for r in licenses.license_rules())


@pytest.fixture(scope="module")
def labels_of(spark):
    def labels(texts):
        found = licenses.licenses_in(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        return {texts[r.doc_id]: {d.label for d in r.detections} for r in found}

    return labels


def test_licenses_by_address_and_full_name(labels_of):
    expected = {
        "see https://spdx.org/licenses/MIT.html": {"mit"}, "https://opensource.org/license/mit": {"mit"}, "http://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
        "Open Software License 3.0": {"osl-3"}, "GNU Library General Public License version 2": {"lgpl-2"}, "the FreeBSD license": {"bsd-2"}, "0BSD": {"bsd-0"},
    }
    assert labels_of(list(expected)) == expected


def test_licenses_by_their_own_wording(labels_of):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    expected = {
        bsd: {"bsd"}, bsd + " neither the name of the holder nor the names of its contributors may be used to endorse or promote products": {"bsd", "bsd-3"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Licensed under the GPL": {"gpl"}, "GNU GPL": {"gpl"}, "GPL version 2": {"gpl-2"}, "GPLv3": {"gpl-3"}, "Alle Rechte vorbehalten.": {"proprietary"},
    }
    assert labels_of(list(expected)) == expected


def test_telephone_numbers_end_before_what_follows(spark):
    # Numbers and addresses are made up for this test.
    numbers = ["+1 (826) 555-4081", "+44 20 7946 0958", "+43 1 234 5678", "+49 30 12345678", "+33 1 23 45 67 89", "+49-30-1234567", "+14155550101", "+49 (0)30 123456"]
    after = ["", " 190.137.223.204", " 2024", ". 5 men", ", 12"]
    found = spark.createDataFrame([(n, a, n + a) for n in numbers for a in after], "number string, after string, text string")
    for r in found.select("number", "after", F.regexp_extract_all("text", F.lit(pii.ANY), F.lit(0)).alias("m")).collect():
        assert r.m == [r.number] + ([r.after.strip()] if "." in r.after[1:] else []), r
    masked = pii.with_surrogates(found.select("text"), "test key").where("text like '% 2024'").count()
    assert masked == len(numbers)


def test_bare_names_get_the_surrogates_of_the_full_ones(spark):
    # Names are made up for this test.
    texts = ["Mr Smith met Anna Weber. Smith left.", "Dr. Anna Weber spoke. Anna laughed, Weber's car", "Mr Smith's dog and Mr Smith", "Da brachte Frau Weber Kaffee.", "Smith left.", "Mr O'Brien's hat, Frau Dr. Zeynep Demir"]
    found = pii.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test key")
    new = {r.doc_id: r.text for r in found.collect()}
    smith, anna, weber = re.fullmatch(r"Mr (\w+) met (\w+) (\w+)\. \1 left\.", new[0]).groups()
    assert not {smith, anna, weber} & {"Smith", "Anna", "Weber"}
    assert new[1] == f"Dr. {anna} {weber} spoke. {anna} laughed, {weber}'s car"
    assert new[2] == f"Mr {smith}'s dog and Mr {smith}" and new[3] == f"Da brachte Frau {weber} Kaffee." and new[4] == texts[4]
    assert re.fullmatch(r"Mr \w+'s hat, Frau Dr\. \w+ \w+", new[5]) and not re.search("Brien|Zeynep|Demir", new[5])


def test_many_names_and_addresses_get_distinct_surrogates_of_their_script(spark, empty):
    # Names and addresses are made up for this test.
    code = lambda i, letters: "".join(letters[i // len(letters) ** k % len(letters)] for k in range(4))
    latin = [f"Mr {code(i, 'abcdeiklmnorstu').capitalize()}q Za{code(i, 'abcdeiklmnorstu')}" for i in range(8000)]
    cyrillic = [f"Господин Я{code(i, 'абвгдеиклмнор')} Ю{code(i, 'абвгдеиклмнор')}" for i in range(2000)]
    addresses = " ".join(f"x{i}@y.com," for i in range(20_000))
    docs = spark.createDataFrame(list(enumerate(latin + cyrillic + [addresses])), "doc_id long, text string")
    new = [r.text for r in pii.with_surrogates(docs, "test key").orderBy("doc_id").collect()]
    for k in (1, 2):
        assert len({t.split()[k] for t in new[:8000]}) == 8000 and len({t.split()[k] for t in new[8000:10_000]}) == 2000
    assert all(re.fullmatch(r"Господин [А-Яа-я-]+ [А-Яа-я]+", t) for t in new[8000:10_000])
    assert len(set(new[-1].split())) == 20_000 and not set(new[-1].split()) & set(addresses.split())
    assert pii.with_surrogates(empty, "test key").count() == 0
