"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are windows of benchmark words, and the search moves over words.
A table of two-word blocks says how far a position can skip ahead without
missing a pattern; most blocks occur in none, so most words are never looked
at. Where the skip is zero, the pattern's first word and last block choose a
bucket, and its patterns are compared word by word.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, with_computed

#: Lower-cases A-Z and turns every other ASCII character that isn't a digit or letter into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


class WordSearch:
    """Searches words for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length = length
        self.block = min(2, length)
        self.skip: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block:end]
                self.skip[block] = min(self.skip.get(block, length), length - end)
            self.buckets[words[0], words[-self.block:]].append((list(words), items))

    def find(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words inside occurrences in ``hit`` and add their items."""
        length, block, skip, buckets = self.length, self.block, self.skip, self.buckets
        furthest, marks = length - block + 1, b"\1" * length
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = skip.get(last, furthest)
            if not step:
                start = end - length
                for pattern, owners in buckets.get((words[start], last), ()):
                    if words[start:end] == pattern:
                        hit[start:end] = marks
                        items |= owners
                step = 1
            end += step


def searches(items: Iterable[tuple[str, str]], window: int) -> list[WordSearch]:
    """A search for each pattern length: ``window``, and the lengths of shorter items."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(item_id)
    return [WordSearch(length, patterns) for length, patterns in by_length.items()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5,
                       part_bytes: int = 16 * 1024 * 1024) -> DataFrame:
    """Add what each document shares with the benchmark.

    Words are runs of ASCII digits, letters (case ignored) and non-ASCII
    characters. A window is ``window`` consecutive words of an item, or a
    shorter item as a whole. Added columns: n_words; n_hit, the words inside any
    occurrence of a window; items, the sorted ids (as strings) of the items that
    occur; contaminated, true if at least one word and ``min_percent`` percent
    of the words are hit. Columns of these names are replaced, others pass
    through. NULL and empty texts have no words and are not contaminated; items
    without id or words are ignored, and repeated items count once.

    Each task holds at most about ``part_bytes`` of benchmark text: a larger
    benchmark is searched for in several passes over the documents, which then
    carry the words found so far.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    docs = docs.drop("_hit", "_found")
    for part in range(parts):
        if part:
            docs = docs.withColumnRenamed("_hit_next", "_hit").withColumnRenamed("_found_next", "_found")
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        docs = _search(docs, own, window, min_percent, first=part == 0, last=part == parts - 1)
    return docs


def _search(docs: DataFrame, items: list[tuple[str, str]], window: int, min_percent: int,
            first: bool, last: bool) -> DataFrame:
    def make():
        own = searches(items, window)

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out = defaultdict(list)
            texts = batch.column("text").to_pylist()
            before = [(None, ())] * len(texts) if first else zip(
                batch.column("_hit").to_pylist(), batch.column("_found").to_pylist())
            for text, (hit, found) in zip(texts, before):
                words = words_of(text)
                hit, found = bytearray(hit or len(words)), set(found)
                for search in own:
                    search.find(words, hit, found)
                n_hit = hit.count(1)
                if last:
                    out["n_words"].append(len(words))
                    out["n_hit"].append(n_hit)
                    out["items"].append(sorted(found))
                    out["contaminated"].append(n_hit > 0 and 100 * n_hit >= min_percent * len(words))
                else:
                    out["_hit_next"].append(bytes(hit))
                    out["_found_next"].append(sorted(found))
            return out
        return compute

    strings = ("array<string>", pa.list_(pa.string()))
    fields = {"n_words": ("long", pa.int64()), "n_hit": ("long", pa.int64()), "items": strings,
              "contaminated": ("boolean", pa.bool_())} if last else {
                  "_hit_next": ("binary", pa.binary()), "_found_next": strings}
    return with_computed(docs, fields, make).drop("_hit", "_found")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark passages in every document, with a digest of the items found."""
    found = find_contamination(read(spark, sf_dir, "documents").select("doc_id", "text"),
                               read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
