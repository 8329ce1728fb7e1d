"""Runs, repeated passages and ranked search against brute force, on texts made up for the tests."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from lamina.llm import periodic_runs, ranked_search, substring_dedup
from lamina.session import checkpoint_root

SCHEMA = "doc_id long, text string, kept string, span string, rank string, term string"
ODD = [(None, None), (None, "no id"), (1, ""), (2, " \n\t "), (5, "same"), (5, "same"), (5, "same id, another text"),
       (6, "long " * 100_000), (7, "a b " * 50_000), (8, "Ünïcode   words\x0b\x0cend")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "k", "s", "r", "t") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows(spark, rows):
    docs = frame(spark, rows)
    items = spark.createDataFrame([(1, "long"), (None, "a b"), (2, None), (3, ""), (1, "long")], "item_id long, text string")
    runs = periodic_runs.find_runs(docs).collect()
    left = substring_dedup.remove_repeated_passages(docs).collect()
    assert len(runs) == len(left) == len(rows)
    ranked = {(r.item_id, r.rank): r.doc_id for r in ranked_search.rank_documents(docs, items).collect()}
    assert ranked == ({(1, 1): 6, (None, 1): 7} if rows else {})
    if rows:
        found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs}
        assert found[6] == ([(0, 100_000, 1)], "long") and found[7] == ([(0, 100_000, 2)], "a b")
        assert {r.doc_id: r.kept for r in left}[6] == ""
        assert {r.doc_id: r.span for r in left} == {i: "s" for i, _ in rows}


def brute_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                # Periods go up, so the smallest one is there first.
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    texts = [[]]
    for _ in range(400):
        words = rng.choices([b"a", b"b", b"c"][:rng.randint(1, 3)], k=rng.randint(0, 60))
        if rng.random() < 0.5:
            words[5:5] = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(1, 9)) * rng.randint(2, 5)
        texts.append(words)
    for least in (1, 5, 12):
        for text, runs in zip(texts, periodic_runs.runs_of(texts, least)):
            assert runs == brute_runs(text, least), text


def test_collapsed_text_keeps_each_phrase_once(spark):
    text = "start " + "one two three four " * 4 + "end"
    row = periodic_runs.find_runs(frame(spark, [(1, text)])).first()
    assert (row.n_words, row.collapsed) == (18, "start one two three four end")
    digest = periodic_runs.run_digests(frame(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert tuple(digest[0])[:6] == (1, 1, 1, 16, 4, 4000) and tuple(digest[1])[:6] == (2, 0, None, None, None, None)


@pytest.mark.parametrize("max_kinds, shard_words", [(1000, 100_000), (2, 30), (0, 1)])
def test_repeated_passages_equal_brute_force(spark, max_kinds, shard_words):
    rng = random.Random(2)
    shared = [rng.choices("abcdefgh", k=n) for n in (6, 7, 9, 14, 30)]
    docs = []
    for i in range(70):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared) if rng.random() < 0.5 else rng.choices("abcdefghijklmnop", k=rng.randint(1, 12))
        docs.append((i, " ".join(words)))
    docs += [(100, docs[5][1]), (101, docs[5][1]), (102, "x y z " * 5)]
    window = 7
    count = Counter(tuple(t.split()[i:i + window]) for _, t in docs for i in range(len(t.split()) - window + 1))
    expected = {}
    for i, text in docs:
        words, gone = text.split(), set()
        for at in range(len(words) - window + 1):
            if count[tuple(words[at:at + window])] > 1:
                gone.update(range(at, at + window))
        expected[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    assert 0 < sum(n for _, n, _ in expected.values()) < sum(n for n, _, _ in expected.values())
    got = substring_dedup.remove_repeated_passages(frame(spark, docs), window, 3, max_kinds, shard_words).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


@pytest.mark.parametrize("max_kinds", [1000, 3])
def test_only_repeated_passages_stay_on_disk(spark, max_kinds):
    rng = random.Random(4)
    phrase = [f"p{i}" for i in range(12)]
    docs = [(i, " ".join([*(f"w{rng.randrange(10**6)}" for _ in range(300)), *phrase])) for i in range(300)]
    root = Path(checkpoint_root(spark))
    before = set(root.rglob("*.parquet"))
    got = substring_dedup.remove_repeated_passages(frame(spark, docs), 10, 5, max_kinds).collect()
    assert {r.n_removed for r in got} == {12}
    kept = sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - before)
    assert kept < sum(len(t) for _, t in docs) / 4


@pytest.mark.parametrize("part_bytes", [10 ** 6, 60])
def test_ranking_equals_brute_force(spark, part_bytes):
    rng = random.Random(3)
    terms = ["A", "b", "c3", "é", "the", "thé", "he"]
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(terms, range(1, 8), k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(150)] + [(500, None), (501, "the the"), (502, "the the")]
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 9, 0])] + [(9, "absent"), (10, "the")]
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = {i: Counter(split(t)) for i, t in docs}
    n_docs, total = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    expected = []
    for item, passage in items:
        scores = []
        for i, own in held.items():
            if not own:
                continue
            m = 25 + 75 * own.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held.values()) + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in split(passage))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    got = ranked_search.rank_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"),
                                       part_bytes=part_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
