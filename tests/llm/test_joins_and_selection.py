"""Similarity join, hard negatives and fill-in-middle against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import fill_in_middle, frequent_keys, hard_negatives, similarity_join

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def copies_and_others() -> list[tuple]:
    """Made-up texts: one with 40 copies that differ in up to 14 of 150 words, others alone, and odd rows."""
    pick = random.Random(3)
    words = lambda n: [pick.choice("aeiou") + str(pick.randrange(900)) for _ in range(n)]
    first = words(150)
    texts = []
    for changed in range(40):
        at = pick.randrange(120)
        texts.append(" ".join([*first[:at], *words(changed % 15), *first[at + changed % 15 :]]))
    texts += [" ".join(words(60)) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), None, "", "\n ", "one two", "One  two", " ".join(words(9000))]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], 0, None), (None, "no id and alone", 0, None)]


def plain_groups(rows: list[tuple]) -> Counter:
    sets = []
    for _, text, *_ in rows:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, *_) in zip(group, rows):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return Counter((i, len(s), least.get(g)) for (i, *_), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("crowd, together", [(4096, 1 << 21), (3, 600)])
def test_similar_documents(spark, monkeypatch, crowd, together):
    monkeypatch.setattr(similarity_join, "CROWD", crowd)
    monkeypatch.setattr(similarity_join, "TOGETHER", together)
    rows = copies_and_others()
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc long, digest string").repartition(3)
    found = similarity_join.similar_documents(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == plain_groups(rows)
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_lookup_of_frequent_and_rare_keys(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key"), "id")
    lookup = rows.groupBy("key").agg(F.count("id").alias("size"), F.max("id").alias("last"))
    found = frequent_keys.join_lookup(rows, lookup, "key", "size")
    assert found.columns == ["key", "id", "last"]
    assert found.exceptAll(rows.withColumn("last", F.when(F.col("key") == 0, 2999).otherwise(F.col("id")))).isEmpty()
    assert found.count() == 4000


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = {}
    for i, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: r[:2]):
        if vector and all(x is not None and np.isfinite(x) for x in vector):
            usable.setdefault(i, (label, np.array(vector)))
    found = set()
    for a in anchors & usable.keys():
        label, vector = usable[a]
        scores = {i: int(v @ vector) for i, (_, v) in usable.items() if len(v) == len(vector)}
        order = sorted(scores.keys() - {a}, key=lambda i: (-scores[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            inside = [i for i in order if usable[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("block", [8192, 20])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    pick = random.Random(11)
    rows = [(i, pick.randrange(3), [float(pick.randint(-4, 9)) for _ in range(4)], "x") for i in range(120)]
    rows += [(200 + i, i % 3, rows[5][2], "x") for i in range(9)]  # ties
    rows += [rows[10], (300, None, rows[0][2], None), (None, 1, rows[0][2], None), (301, 1, None, None), (302, 1, [], None)]
    rows += [(303, 1, [1.0, None, 1.0, 1.0], None), (304, 2, [1.0, float("nan"), 9.0, 9.0], None), (305, 1, [3.0, 4.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>, score string")
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0 OR vec_id = 305"))
    want = plain_negatives(rows, {i for i in range(0, 310, 10)} | {305})
    assert want and sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_slots_are_disjoint_and_cover_what_lies_below_the_highest_limit():
    limits = np.array([9.0, 7.0, 7.0, 2.0])
    assert hard_negatives.slots(np.array([10.0, 9.0, 8.0, 7.0, 3.0, 2.0, -5.0]), limits).tolist() == [-1, 0, 0, 2, 2, 3, 3]


def test_places_in_characters_and_bytes():
    text = "aé漢b😀c" * 3
    index = fill_in_middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    assert index.length == len(text)
    for i in range(len(text) + 1):
        byte = len(text[:i].encode())
        assert (index.to_byte(i), index.to_character(byte)) == (byte, i)


@pytest.mark.parametrize("unit, pattern", [("words", r"[A-Za-z]+|[^A-Za-z]"), ("characters", r"(?s:.)")])
def test_fill_in_middle(spark, unit, pattern):
    texts = ["plain English words, cut anywhere", "déjà vu — 漢字 😀 and Ünï", "a", "😀", "has <S> inside", "", None, "x y\n" * 5000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(200)] + [(None, "no key", None), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = docs.withColumn("made", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"), unit=unit))
    back = fill_in_middle.original_text(F.col("made.output"), F.col("made.form"))
    forms = Counter()
    for row in made.withColumn("back", back).collect():
        text, m = row.text or "", row.made
        pieces = re.findall(pattern, text)
        assert (m.n, row.back) == (len(pieces), text)
        forms[m.form] += 1
        if m.form == "plain":
            assert (m.output, m.prefix_chars, m.middle_chars) == (text, None, None)
            continue
        a, b = m.prefix_chars, m.prefix_chars + m.middle_chars
        assert {a, b} <= {len("".join(pieces[:i])) for i in range(len(pieces) + 1)}
        first = ("<S>", text[b:], "<P>", text[:a]) if m.form == "spm" else ("<P>", text[:a], "<S>", text[b:])
        assert m.output == "".join([*first, "<M>", text[a:b]])
    assert forms["psm"] > forms["spm"] > 0 and forms["plain"] > 0


def test_markers_that_could_be_confused_are_refused():
    for markers in (("<P>", "<P>", "<M>"), ("ab", "bc", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle.Markers(*markers).encoded()


def plain_report(rows: list[tuple]) -> list[tuple]:
    """(smallest id, size, sources) of the groups of (id, source, text) that share half of their three-word sequences."""
    sets = {}
    for i, _, text in rows:
        words = re.findall(r"[^ \t\n\r]+", (text or "").lower())
        if words and i is not None:
            sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if group[i] != group[j] and 2 * len(a & b) >= len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    members = {}
    for i, source, _ in rows:
        if i in group:
            members.setdefault(group[i], []).append(source)
    found = [(g, len(m), sorted({s for s in m if s is not None})) for g, m in members.items() if len(m) > 1]
    return sorted(found, key=lambda r: (-r[1], r[0]))


@pytest.mark.parametrize("crowd", [4096, 3])
def test_report_of_near_duplicate_groups(spark, small, monkeypatch, crowd):
    monkeypatch.setattr(similarity_join, "CROWD", crowd)
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source", "text").limit(300)
    # Made-up texts beside stored ones: an example at the limit, one apart for its form feed, odd rows.
    texts = ["a b c d", "A b c\n d  e", "ÄÖ x", "äö X", "ä\fö x y", "", None, "\t"]
    rows = [tuple(r) for r in stored.collect()]
    rows += [(10**9 + i, "feed" if i % 2 else None, t) for i, t in enumerate(texts)] + [(None, "feed", "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert [tuple(r) for r in similarity_join.group_report(docs).collect()] == plain_report(rows)
    assert (10**9, 2, ["feed"]) in plain_report(rows)


def test_loosely_similar_documents_in_crowds(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CROWD", 8)
    # Made-up texts: 80 that only share a phrase, and a chain of 25 of which each shares two thirds with the next.
    phrase = lambda i: " ".join(["read more here", *(f"w{i}x{k}" for k in range(9))])
    rows = [(i, "site", phrase(i)) for i in range(80)]
    rows += [(100 + i, f"feed{i % 3}", " ".join(f"c{k}" for k in range(10 * i, 10 * i + 60))) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert [tuple(r) for r in similarity_join.group_report(docs).collect()] == plain_report(rows) == [(100, 25, ["feed0", "feed1", "feed2"])]
    # A shared phrase alone makes no candidates, however many documents have it.
    sets = docs.where("doc_id < 80").select("doc_id", similarity_join.described(F.col("text"), 3, similarity_join.trees_needed(50)).alias("s"))
    assert similarity_join.candidate_links(sets.select(F.col("doc_id").alias("doc"), "s.tokens", "s.signature"), 50).where("a <> b").isEmpty()
