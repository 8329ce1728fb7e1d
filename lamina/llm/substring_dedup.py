"""Remove every passage that stands in more than one place of the corpus, word for word.

A passage counts from ``window`` words on, so the question is which windows of
that many words occur twice. Suffix automata answer it: built from one part of the
corpus (a shard), an automaton tells for each word of another text how long a
match ends there and how often that match occurs in the shard.

Comparing every document with every shard would take time that grows with the
square of the corpus. Instead each window names an anchor: the one of its short
word sequences with the smallest hash. Equal windows have equal anchors, so
neighbouring windows with one anchor travel together, as a span, and a shard
holds all spans of its anchors. Spans whose anchor occurs only once are left out,
and equal spans travel once, with their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import discard, read, saved, with_computed
from lamina.llm.word_hashes import Stretches, hashed_words, split_words, text_blocks


class SuffixAutomaton:
    """All stretches of some word sequences, with the number of their occurrences."""

    def __init__(self) -> None:
        self.following: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.times.append(0)
        return len(self.length) - 1

    def _reached(self, state: int, word: bytes) -> int:
        """The state for the stretch of ``state`` and ``word``, split off from one that also holds longer ones."""
        following, link = self.following, self.link
        found = following[state][word]
        length = self.length[state] + 1
        if self.length[found] == length:
            return found
        own = self._state(length, dict(following[found]), link[found])
        link[found] = own
        while state >= 0 and following[state].get(word) == found:
            following[state][word] = own
            state = link[state]
        return own

    def add(self, words: list[bytes], times: int) -> None:
        """Add a sequence that occurs ``times`` times."""
        following, link = self.following, self.link
        last = 0
        for word in words:
            if word in following[last]:
                last = self._reached(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in following[state]:
                    following[state][word] = new
                    state = link[state]
                if state >= 0:
                    link[new] = self._reached(state, word)
                last = new
            self.times[last] += times

    def count(self) -> None:
        """Let every stretch know the occurrences of the longer ones that end with it. Call it once, after adding."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def repeated(self, words: list[bytes], window: int) -> list[tuple[int, int]]:
        """The longest (start, end) of ``words`` that windows which occur at least twice cover."""
        following, link, length, times = self.following, self.link, self.length, self.times
        found: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            while matched > window and length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            if matched >= window and times[state] > 1:
                start = end - window
                if found and start <= found[-1][1]:
                    start = found.pop()[0]
                found.append((start, end))
        return found


def _anchored(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """The spans of each text: (text_id, start, size, anchor, span).

    A span is ``size`` windows in a row with the same anchor, the first at word
    ``start``; ``anchor`` and ``span`` are hashes of the words of both.
    """
    choices = window - anchor_words + 1

    def spans(ids: list[bytes], texts: list[str | None]) -> pa.RecordBatch:
        words, ends = hashed_words([split_words(t) for t in texts])
        text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        firsts = np.concatenate([[0], ends])
        start = np.arange(max(0, len(words) - window + 1))
        start = start[start + window <= ends[text[start]]]
        stretches = Stretches(words)
        gram = np.arange(max(0, len(words) - anchor_words + 1))
        grams = stretches.hashes(gram, gram + anchor_words)
        at = start.copy()
        if len(start):
            views = np.lib.stride_tricks.sliding_window_view(grams, choices)
            for i in range(0, len(start), 20_000):
                at[i:i + 20_000] += views[start[i:i + 20_000]].argmin(axis=1)
        new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
        size = np.diff(new, append=len(start))
        start, at = start[new], at[new]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.binary()).take(pa.array(text[start])), pa.array((start - firsts[text[start]]).astype(np.int32)),
             pa.array(size.astype(np.int32)), pa.array(grams[at].view(np.int64)),
             pa.array(stretches.hashes(start, start + size + window - 1).view(np.int64))],
            names=["text_id", "start", "size", "anchor", "span"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text")):
                yield spans(batch.column("text_id")[at:at + len(block)].to_pylist(), block)
                at += len(block)

    return texts.mapInArrow(run, "text_id binary, start int, size int, anchor long, span long")


def _passages(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The words of each distinct span, cut from one text that holds it: (anchor, span, times, words)."""
    wanted = spans.select("first.text_id", F.struct("anchor", "span", "times", "first.start", "first.size").alias("part")).groupBy(
        "text_id").agg(F.collect_list("part").alias("parts"))
    held = texts.groupBy("text_id").agg(F.any_value("text").alias("text")).join(wanted, "text_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("text"), batch.column("parts")):
                words = split_words(text.as_py())
                parts = parts.as_py()
                columns = [pa.array([p[name] for p in parts], pa.int64()) for name in ("anchor", "span", "times")]
                cut = [b" ".join(words[p["start"]:p["start"] + p["size"] + window - 1]) for p in parts]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], ["anchor", "span", "times", "words"])

    return held.mapInArrow(run, "anchor long, span long, times long, words binary")


def _matched(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """The repeated parts of each span, found with the automaton of its shard: (anchor, span, parts)."""
    def match(shard: dict[tuple[int, int], tuple[int, list[bytes]]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        for times, words in shard.values():
            automaton.add(words, times)
        automaton.count()
        # All windows of a span that occurs twice do so too.
        found = {key: parts for key, (times, words) in shard.items()
                 if (parts := [(0, len(words))] if times > 1 else automaton.repeated(words, window))}
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array([anchor for anchor, _ in found], pa.int64()), pa.array([span for _, span in found], pa.int64()),
             pa.array([[{"start": a, "end": b} for a, b in parts] for parts in found.values()], kind)],
            names=["anchor", "span", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[tuple[int, int], tuple[int, list[bytes]]] = {}
        size, last = 0, None
        for batch in batches:
            for anchor, span, times, words in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size > shard_words:
                    yield match(shard)
                    shard, size = {}, 0
                last = anchor
                shard[anchor, span] = times, words.split()
                size += len(shard[anchor, span][1])
        yield match(shard)

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, span long, parts array<struct<start:int,end:int>>")


def _matched_windows(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Like ``_matched``, but each window is looked up by itself, so that no shard has to hold all of an anchor's spans."""
    name = F.concat_ws(",", "anchor", "span")
    # A span that occurs more than once is there twice.
    texts = passages.select(F.encode(name, "UTF-8").alias("text_id"), F.col("words").cast("string").alias("text"),
                            F.explode(F.sequence(F.lit(1), F.least("times", F.lit(2)).cast("int")))).drop("col")
    # With whole windows as anchors, an anchor has a single span.
    parts = _repeated_parts(texts, window, window, 1, shard_words)
    name = F.split(F.col("text_id").cast("string"), ",")
    return parts.groupBy(name[0].cast("long").alias("anchor"), name[1].cast("long").alias("span")).agg(
        F.collect_set(F.struct("start", "end")).alias("parts"))


def _repeated_parts(texts: DataFrame, window: int, anchor_words: int, max_kinds: int, shard_words: int) -> DataFrame:
    """(text_id, start, end) of repeated passages."""
    every = saved(_anchored(texts, window, anchor_words), "spans")
    often = saved(every.groupBy("anchor").count().where("count > 1").select("anchor"), "often")
    # Merge joins work alike at every size, and a frequent anchor is split over tasks.
    places = saved(every.join(often.hint("merge"), "anchor"), "repeated-anchors")
    discard(every, often)
    spans = saved(places.groupBy("anchor", "span").agg(
        F.count("*").alias("times"), F.min(F.struct("text_id", "start", "size")).alias("first")), "distinct-spans")
    crowded = saved(spans.groupBy("anchor").count().where(F.col("count") > max_kinds).select("anchor"), "crowded-anchors")
    passages = _passages(texts, spans, window)
    if crowded.isEmpty():
        found = saved(_matched(passages, window, shard_words), "repeated-spans")
    else:
        # Saved, so that the texts are moved only once.
        passages = saved(passages, "passages")
        found = saved(_matched(passages.join(crowded, "anchor", "left_anti"), window, shard_words).unionByName(
            _matched_windows(passages.join(crowded, "anchor", "left_semi"), window, shard_words)), "repeated-spans")
        discard(passages)
    discard(spans, crowded)
    return places.join(found.hint("merge"), ["anchor", "span"]).select("text_id", "start", F.explode("parts").alias("part")).select(
        "text_id", (F.col("start") + F.col("part.start")).alias("start"), (F.col("start") + F.col("part.end")).alias("end"))


def remove_repeated_passages(docs: DataFrame, window: int = 35, anchor_words: int = 16, max_kinds: int = 5000,
                             shard_words: int = 100_000) -> DataFrame:
    """Add the text without the words of any repeated passage of ``window`` words or more.

    Every copy goes, the first one too, also where both stand in one text. Words
    end at ASCII white space and are compared as they are; passages never reach
    over the end of a text. All passages are judged on the given texts, not on what
    is left of them.

    Added columns: n_words; n_removed; spans, an array of the removed (start, end)
    in words; kept, the other words joined by single spaces. Columns of these names
    are replaced, others pass through. Repeated rows are copies of each other. A
    NULL text has no words, and its ``kept`` is NULL.

    An anchor with more than ``max_kinds`` different surroundings, such as a common
    phrase, doesn't hold its spans together: these windows are looked up one by one.
    Tasks hold automata of about ``shard_words`` words.
    """
    docs = docs.drop("n_words", "n_removed", "spans", "kept").withColumn("_text_id", F.unhex(F.md5("text")))
    texts = docs.where(F.col("text").isNotNull()).select(F.col("_text_id").alias("text_id"), "text")
    parts = _repeated_parts(texts, window, min(anchor_words, window), max_kinds, shard_words)
    gone = parts.distinct().groupBy(F.col("text_id").alias("_text_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("_parts"))
    return _cut(docs.join(gone, "_text_id", "left")).drop("_text_id", "_parts")


def _cut(docs: DataFrame) -> DataFrame:
    def make():
        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out: dict[str, list] = defaultdict(list)
            for text, parts in zip(batch.column("text"), batch.column("_parts")):
                text = text.as_py()
                words, spans, kept, end = split_words(text), [], [], 0
                for part in sorted(parts.as_py() or (), key=lambda p: p["start"]):
                    if spans and part["start"] <= end:
                        spans[-1]["end"] = end = max(end, part["end"])
                    else:
                        kept += words[end:part["start"]]
                        spans.append(part)
                        end = part["end"]
                kept += words[end:]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["spans"].append(spans)
                out["kept"].append(None if text is None else b" ".join(kept).decode())
            return out
        return compute

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return with_computed(docs, {
        "n_words": ("long", pa.int64()), "n_removed": ("long", pa.int64()),
        "spans": ("array<struct<start:int,end:int>>", pa.list_(span)), "kept": ("string", pa.string())}, make)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur twice."""
    found = remove_repeated_passages(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
