"""Find stretches of text that repeat themselves, such as a phrase said twenty times in a row.

The suffixes of a text (from each word to the end) are put in order, so that those
that start alike are neighbours. Neighbours are then united by decreasing length
of their common start, as Kruskal's algorithm unites nodes by decreasing weight.
Each class keeps its positions in order. When a union puts two positions next to
each other that are no farther apart than their common start is long, the words
between them are said at least twice in a row: they seed a run.

A run always shows up this way, and with its smallest period: had the words
between two positions a shorter period, a third position would lie between them.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.llm.common import with_computed
from lamina.llm.word_hashes import Stretches, hashed_words, scramble, split_words, text_blocks

Run = tuple[int, int, int]  # start, length, period


def _neighbours(words: np.ndarray, text: np.ndarray, repeated: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the number of words that each has in common with the next one of its text.

    ``repeated`` are the positions whose first ``least`` words occur again in the
    text. Their suffixes are compared by ranks of 1, 2, 4 ... times as many words.
    The words after a repeated position matter too, hence the second half of the places.
    """
    places = np.union1d(repeated, repeated + least)
    padded = np.concatenate([words, np.zeros(least, np.uint64)])
    keys = [padded[places + i] for i in reversed(range(least))] + [text[places]]
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        new |= np.diff(key[order], prepend=key[order[:1]]) != 0
    ranks, size = [], least
    while True:
        rank = np.zeros(len(words) + 1, np.int64)
        rank[places[order]] = np.cumsum(new)
        ranks.append((size, rank))
        pair = rank[places] * (len(places) + 1) + rank[np.minimum(places + size, len(words))]
        order = np.argsort(pair, kind="stable")
        new = np.diff(pair[order], prepend=pair[order[:1]]) != 0
        if new[1:].all():
            break
        size *= 2
    suffixes = places[order]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for size, rank in reversed(ranks):
        common += size * (rank[a + common] == rank[b + common])
    growing = common >= least
    for _ in range(least - 1):
        growing = growing & (padded[a + common] == padded[b + common])
        common += growing
    return suffixes, common


def _seeds(suffixes: list[int], common: list[int], order: list[int]) -> list[tuple[int, int, int]]:
    """(position, next position, common words) of the pairs that unions make neighbours in their class."""
    parent = list(range(len(suffixes)))
    members = [[p] for p in suffixes]
    found = []
    for edge in order:
        shared = common[edge]
        a, b = edge, edge + 1
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        large, small = members[a], members[b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        # The positions of the smaller class fall into gaps of the larger one; only
        # the first and the last in a gap get new neighbours.
        gap, last = -1, 0
        for position in small:
            at = bisect(large, position)
            if at != gap:
                if gap >= 0 and gap < len(large) and large[gap] - last <= shared:
                    found.append((last, large[gap], shared))
                if at and position - large[at - 1] <= shared:
                    found.append((large[at - 1], position, shared))
                gap = at
            last = position
        if gap < len(large) and large[gap] - last <= shared:
            found.append((last, large[gap], shared))
        if len(small) < 32:
            for position in small:
                insort(large, position)
        else:
            large += small
            large.sort()
        parent[b] = a
        members[b] = []
    return found


def runs_of(texts: list[list[bytes]], min_words: int) -> list[list[Run]]:
    """The runs of ``min_words`` words or more of each text, by start and period."""
    out: list[list[Run]] = [[] for _ in texts]
    least = max(1, (min_words + 1) // 2)  # two places of a run have at least half of it in common
    words, ends = hashed_words([[*own, b""] for own in texts])  # the empty word ends a text
    if len(words) < least:
        return out
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    words[ends - 1] = scramble(np.arange(1, len(texts) + 1, dtype=np.uint64))
    start = np.arange(len(words) - least + 1)
    start = start[start + least < ends[text[start]]]
    hashes = Stretches(words).hashes(start, start + least) ^ scramble(text[start].astype(np.uint64))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    repeated = start[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else start
    if not len(repeated):
        return out
    suffixes, common = _neighbours(words, text, repeated, least)
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    firsts = np.concatenate([[0], ends])
    for a, b, shared in _seeds(suffixes.tolist(), common.tolist(), edges.tolist()):
        # A run starts where going one word back breaks the period.
        if shared + b - a >= min_words and words[a - 1] != words[b - 1]:
            own = text[a]
            out[own].append((int(a - firsts[own]), shared + b - a, b - a))
    for own in out:
        own.sort(key=lambda run: (run[0], run[2]))
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words without the repetitions of each run, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add the runs of each text, and the text with every run said only once.

    A run is a stretch of at least ``min_words`` words, and at least twice its
    smallest period, in which words one period apart are equal and which can't be
    made longer. Words end at ASCII white space and are compared as they are.

    Added columns: n_words; runs, an array of (start, length, period) in words by
    start and period; collapsed, the words outside the repetitions joined by
    single spaces. Columns of these names are replaced, others pass through. A
    NULL text has no words, no runs and a NULL ``collapsed``. Each row counts for
    itself, so repeated rows and missing ids change nothing.
    """
    def make():
        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out: dict[str, list] = {"n_words": [], "runs": [], "collapsed": []}
            for block in text_blocks(batch.column("text")):
                words = [split_words(t) for t in block]
                for text, own, runs in zip(block, words, runs_of(words, min_words)):
                    out["n_words"].append(len(own))
                    out["runs"].append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    out["collapsed"].append(None if text is None else collapsed(own, runs))
            return out
        return compute

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return with_computed(docs, {
        "n_words": ("long", pa.int64()), "runs": ("array<struct<start:long,length:long,period:long>>", pa.list_(run)),
        "collapsed": ("string", pa.string())}, make)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
