"""Operators on documents, with odd rows: NULLs, empty texts, repeats and clashing columns."""

import itertools
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from lamina.llm import (decontaminate, language_id, license_scan, license_templates, line_dedup,
                        near_duplicates, piece_encoding, sharding)
from lamina.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, node string, pair string"
ODD = [(None, None), (None, "no id"), (1, ""), (2, " \n\t "), (3, "12 34!"), (4, "Ünïcode ▁ words"), (5, "same"),
       (5, "same"), (5, "same id, another text"), (6, "long " * 30_000)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], schema)


def brute_line_dedup(docs, least):
    """Every passage of ``least`` words or more, from one line with words to another, stays in its first place only."""
    def passages(lines):
        filled = [i for i, x in enumerate(lines) if x.split()]
        for a, b in itertools.combinations_with_replacement(filled, 2):
            if sum(len(x.split()) for x in lines[a:b + 1]) >= least:
                yield a, b, tuple(lines[a:b + 1])

    first, out = {}, {}
    for i, text in docs:
        for a, _, passage in passages(text.split("\n")):
            first.setdefault(passage, (i, a))
    for i, text in docs:
        lines = text.split("\n")
        gone = {p for a, b, passage in passages(lines) if first[passage] != (i, a) for p in range(a, b + 1)}
        filled = [p for p, x in enumerate(lines) if x.split()]
        gone |= {p for a, b in itertools.pairwise(filled) if {a, b} <= gone for p in range(a, b)}
        out[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    return out


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(1)
    docs = [(i, "\n".join(" ".join(rng.choices("ab", k=rng.choice([0, 2, 6]))) for _ in range(rng.randint(1, 12))))
            for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame(spark, docs), 5).collect()}
    assert got == brute_line_dedup(docs, 5)


def test_short_notices_stay_next_to_each_other_and_to_a_long_passage(spark):
    def text(name, lines):
        return "\n".join(f"{name} {i} one two three four five six" for i in range(lines))

    long, terms, contact = text("long", 8), text("terms", 3), text("contact", 3)
    docs = [(1, f"{long}\n{terms}"), (2, f"start\n{terms}\n{contact}"), (3, f"{contact}\nmiddle\n{long}\nend"),
            (4, f"{contact}\n{long}\n{terms}")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedup_lines(frame(spark, docs)).collect()}
    assert got == {1: (docs[0][1], 0), 2: (docs[1][1], 0), 3: (f"{contact}\nmiddle\nend", 8), 4: (contact, 11)}


def test_line_hashes_that_clash_are_left_out(spark):
    docs = frame(spark, [(1, "a\nb"), (2, "a\nb")]).withColumn("_key", line_dedup.row_key("doc_id", "text"))
    clash = spark.sql("select xxhash64('a')").first()[0]
    assert line_dedup._repeated_windows(docs, 1, []).count() == 2
    assert line_dedup._repeated_windows(docs, 3, [clash]).count() == 0


def near_copies(rng, count):
    base = [rng.choices("abcdefghij", k=60) for _ in range(4)]
    for i in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = rng.choice("abcxyz")
        yield i, " ".join(words)


def test_near_duplicates_keep_no_table_that_is_done_with(spark):
    docs = [(i, f"{' '.join(f'w{i // 2}x{j}' for j in range(40))} end{i}") for i in range(40)]
    shared = checkpoint_root(spark)

    def files(purpose):
        return {path for path, _, names in os.walk(f"{shared}/{purpose}") if names}

    large = ("buckets", "rarest-shingles", "rare-shingles")
    before = {purpose: files(purpose) for purpose in large}
    found = near_duplicates.link_components(frame(spark, docs), size=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i, _ in docs}
    assert {purpose: files(purpose) for purpose in large} == before


def test_near_duplicates_equal_brute_force(spark):
    docs = [*near_copies(random.Random(2), 150), (900, "Only"), (901, "only"), (902, None), (903, " ")]
    sets = {i: near_duplicates.shingles(t or "", 2) for i, t in docs}
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            if part[a] != part[b] and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
                changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.link_components(frame(spark, docs), size=2).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(s) for k, s in sets.items()}
    assert {k: c for k, (_, c) in got.items()} == part


def test_links_at_exactly_the_limit_are_found(spark):
    docs = [(2 * g + i, " ".join(f"g{g}w{k}" for k in [*range(16), *range(16 + 2 * i, 18 + 2 * i)])) for g in range(400) for i in (0, 1)]
    below = [(5000 + i, " ".join(f"b{k}" for k in [*range(15), *range(15 + 2 * i, 17 + 2 * i)])) for i in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates.link_components(frame(spark, docs + below), size=1).collect()}
    assert got == {i: i - i % 2 for i in range(800)} | {5000: 5000, 5001: 5001}


def test_rare_shingles_are_told_from_frequent_ones_in_a_large_corpus(spark):
    # With more shingles there are more slots, so that a slot doesn't fill up with different ones.
    assert [near_duplicates.slots_for(n) for n in (0, 10 ** 7, 10 ** 8)] == [1 << 16, 1 << 19, 1 << 22]
    docs = [(i, f"common words own{i}") for i in range(300)] + [(300, None), (301, " ")]
    slots = near_duplicates.slots_for(10 ** 8)
    often = near_duplicates.shingle_frequency(frame(spark, docs), 2, slots)
    common, own = (int(near_duplicates.shingle_hashes([t], 2)[0][0]) % slots for t in ("common words", "words own7"))
    assert len(often) == slots
    assert often[common] > 60 and often[own] == 8


def test_small_parts_beside_a_large_one_are_linked(spark):
    common = [f"w{i}" for i in range(100)]
    # Neighbours in the group are similar, and each holds the common words and 28 more: too many for the last two texts.
    group = [(i, " ".join([*common, *(f"x{k}" for k in range(4 * i, 4 * i + 28))])) for i in range(300)]
    small = [(i, " ".join([*common, f"y{i}"])) for i in (1000, 1001)]
    got = {r.doc_id: r.component_id for r in near_duplicates.link_components(frame(spark, group + small), size=1).collect()}
    assert got == {i: 0 for i in range(300)} | {1000: 1000, 1001: 1000}


def test_texts_that_just_miss_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    rng = random.Random(7)
    common = [f"c{k}" for k in range(200)]
    core = [f"w{k}" for k in range(100)]
    group = [(i, " ".join([*core[:98], f"x{i}", f"y{i}"])) for i in range(600)]
    near = [(i, " ".join([*core[:75], *rng.sample(common, 25)])) for i in range(1000, 1040)]
    # The words that set these apart are more frequent than those of the group.
    other = [(i, " ".join([*common, *(f"o{i}x{k}" for k in range(150))])) for i in range(2000, 2800)]
    compared = []
    made = near_duplicates._remaining_pairs

    def counted(*args):
        pairs = made(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_remaining_pairs", counted)
    found = near_duplicates.link_components(frame(spark, group + near + other), size=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 0 if i < 600 else i for i, _ in group + near + other}
    assert len(compared) == 1 and compared[0] < 1000


def test_buckets_with_nothing_left_to_compare_are_dropped(spark):
    buckets = {1: (1, 2), 2: (1, 3), 3: (1, 2, 3), 4: (3, 4, 5)}
    members = spark.createDataFrame([(key, node) for key, nodes in buckets.items() for node in nodes], "key long, node long")
    parts = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    left = [{r.key for r in near_duplicates._open_buckets(members, parts, turn).collect()} for turn in (1, 2)]
    assert left == [{2, 3, 4}, {3, 4}]


def test_shards_fit_and_only_large_ones_split(spark):
    rng = random.Random(3)
    docs = [(i, "x" * rng.randint(0, 90)) for i in range(300)] + [(7, "y" * 40)] * 200 + [(1000, "z" * 5000)]
    rows = sharding.assign_shards(frame(spark, docs), 1000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == len(docs)
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert all(n <= 1000 or n == 5000 for n in sizes.values())


@pytest.mark.parametrize("part_bytes", [10 ** 6, 40])
def test_contamination_equals_brute_force(spark, part_bytes):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(["A", "b", "c3", "é"], k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(80)]
    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 5, 6, 9, 12, 0])] + [(9, "b c3")]
    expected = {}
    for i, t in docs:
        words, hit, found = t.lower().split(), set(), set()
        for item, passage in items[1:]:
            own = passage.lower().split()
            n = min(5, len(own))
            for a, b in itertools.product(range(len(own) - n + 1 if n else 0), range(len(words) - n + 1)):
                if own[a:a + n] == words[b:b + n]:
                    hit.update(range(b, b + n))
                    found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items[1:] + items[1:3], "item_id long, text string")
    got = decontaminate.find_contamination(frame(spark, docs), benchmark, window=5, part_bytes=part_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected


def test_piece_ids_equal_the_library(spark):
    model = piece_encoding.default_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    texts = ["", " ", "  two  spaces ", "aaaaaaaaaaaaaaaaaaa", "x\ty\nz", "日本語 \U0001f600 ﬁ", "=====---- 1000000000",
             *("".join(rng.choices("theinga  n.é\n", k=50)) for _ in range(200))]
    encoded = piece_encoding.encode_texts(frame(spark, enumerate(texts)), model, restored="same")
    assert encoded.where("not same").isEmpty()
    both = piece_encoding.decode_ids(encoded, model, text="back")
    for r in both.collect():
        assert (r.ids, r.back) == (library.encode(texts[r.doc_id]), texts[r.doc_id])


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    words = {"en": ["the", "and", "with", "house"], "de": ["der", "und", "mit", "haus"], "fr": ["le", "et", "avec", "maison"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(5, 200))), lang, "", "")
            for i, lang in enumerate(itertools.islice(itertools.cycle(words), 300))]
    net = language_id.fit_language_network(spark.createDataFrame(rows[:150], SCHEMA))
    unseen = spark.createDataFrame([*rows[150:], (999, "12!", "und", "", "")], SCHEMA)
    assert all(r.lang_pred == r.lang for r in language_id.identify_language(unseen, net).collect())


def test_missing_languages_are_filled(spark):
    words = {"en": "the and with house", "de": "der und mit haus"}
    rows = [(i, " ".join([words[lang]] * 5), lang if i < 100 else None, "", "")
            for i, lang in enumerate(itertools.islice(itertools.cycle(words), 104))]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "de" if i % 2 else "en" for i in range(104)}


def test_license_notices_with_changed_words(spark):
    docs = [(1, "Text. Licensed under the Apache Licence, Version 2.0. More text."), (2, "the MIT press released a license"),
            (3, "Released under the MIT License.\nReleased under the MIT License."), (4, "All rights reserved.")]
    got = {r.doc_id: r.notices for r in license_scan.scan_licenses(frame(spark, docs)).collect()}
    assert [n.license for n in got[1]] == ["Apache-2.0"] and got[1][0].coverage == pytest.approx(6 / 7)
    assert docs[0][1][got[1][0].start:got[1][0].end] == "Licensed under the Apache Licence, Version 2.0"
    assert [len(got[i]) for i in (2, 3, 4)] == [0, 2, 0]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Released under the ISC License", "ISC"), ("Licensed under the BSD 2-Clause License", "BSD-2-Clause"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    *((text, name) for name, text in license_templates.LICENSE_TEMPLATES),
])
def test_license_variants_are_told_apart(text, expected):
    scanner = license_scan.LicenseScanner(license_templates.LICENSE_TEMPLATES, 0.8)
    assert [hit[0] for hit in scanner.scan(text)] == [expected]


def test_alignment_recurses_between_anchors():
    assert license_scan.align(list("axbxc"), list("zaxbyxc")) == [(0, 1), (1, 2), (2, 3), (3, 5), (4, 6)]
