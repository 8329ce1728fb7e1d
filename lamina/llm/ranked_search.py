"""Rank documents for short queries by their words, without an index of the documents.

All words of the queries ("items") make one Aho-Corasick automaton, which is
broadcast. Each word stands in it between two spaces, so it is only found as a
whole. One scan over the texts counts the words of the items in every document;
the counts are kept in a table, since the weight of a word depends on how many
documents hold it. A second pass over that table turns counts into scores and
keeps the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.common import read, saved, with_computed

#: Lower-cases A-Z and turns every other ASCII character that isn't a digit or letter into a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def _spaced(text: str | None) -> bytes:
    """The terms of ``text`` between spaces."""
    return b" " + (text or "").encode().translate(_TERM_BYTES) + b" "


class Items:
    """The terms of some items: how often each item asks for each term."""

    def __init__(self, texts: list[str | None]) -> None:
        self.number: dict[str, int] = {}
        item, term, times = [], [], []
        for i, text in enumerate(texts):
            for word, n in Counter(_spaced(text).decode().split()).items():
                item.append(i)
                term.append(self.number.setdefault(word, len(self.number)))
                times.append(n)
        self.item, self.term, self.times = (np.array(x, np.int64) for x in (item, term, times))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, i in self.number.items():
            found.add_word(f" {word} ", i)
        found.make_automaton()
        return found


def count_terms(docs: DataFrame, items: Items) -> DataFrame:
    """(doc_id, n, terms, times): the number of terms of each text, and how often it holds which terms of the items."""
    shared = docs.sparkSession.sparkContext.broadcast(items.automaton() if items.number else None)

    def make():
        automaton = shared.value

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out: dict[str, list] = {"n": [], "terms": [], "times": []}
            for text in batch.column("text"):
                spaced = _spaced(text.as_py())
                found = Counter(map(itemgetter(1), automaton.iter(spaced.decode()))) if automaton else {}
                out["n"].append(len(spaced.split()))
                out["terms"].append(list(found))
                out["times"].append(list(found.values()))
            return out
        return compute

    return with_computed(docs.select("doc_id", "text"), {
        "n": ("long", pa.int64()), "terms": ("array<int>", pa.list_(pa.int32())),
        "times": ("array<int>", pa.list_(pa.int32()))}, make).drop("text")


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int) -> None:
        self.top = top
        self.floor = np.ones(items, np.int64)  # a document needs this score to get in
        self.rows = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, scores: np.ndarray, columns: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each of the items ``columns``."""
        at, column = np.nonzero(scores >= self.floor[columns])
        rows = np.concatenate([self.rows, [columns[column], scores[at, column], docs[at]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        item = rows[0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = rows[:, place < self.top]
        last = rows[:, place == self.top - 1]
        self.floor[last[0]] = last[1]


def _best_documents(table: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(item, score, doc_id): the best documents of each item in each partition of ``table``."""
    term, times = items.term, items.times
    columns, starts = np.unique(items.item, return_index=True)
    rows = max(1, 2_000_000 // max(1, len(term)))

    def best(batches):
        kept = _Best(int(columns[-1]) + 1, top)
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            # Python's integers don't overflow, however long a text is.
            length = np.array([8 * (25 + 75 * n * n_docs // n_terms) for n in batch.column("n").to_pylist()], np.int64)
            found, often = batch.column("terms"), batch.column("times")
            ends = found.offsets.to_numpy() - found.offsets[0].as_py()
            found, often = (x.flatten().to_numpy().astype(np.int64) for x in (found, often))
            row = np.repeat(np.arange(len(docs)), np.diff(ends))
            worth = weights[found] * (1_000_000_000 * often // (1000 * often + length[row]))
            for at in range(0, len(docs), rows):
                end = min(at + rows, len(docs))
                own = slice(ends[at], ends[end])
                table = np.zeros((end - at, len(weights)), np.int64)
                table[row[own] - at, found[own]] = worth[own]
                kept.add(np.add.reduceat(table[:, term] * times, starts, axis=1), columns, docs[at:end])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept.rows], ["item", "score", "doc_id"])

    return table.mapInArrow(best, "item long, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, part_bytes: int = 1024 * 1024) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``top`` documents of each item, best first.

    Terms are runs of ASCII digits, letters (A-Z are lower-cased) and non-ASCII
    characters. A document's score is the sum over the item's terms, repeats
    included, of the term's weight (higher for rarer terms) times a value that
    grows with its occurrences, up to a limit, and shrinks with the document's
    length. Scores are integers, so that they don't depend on the order of
    additions; equal ones are ordered by doc_id. Documents that score 0 are left out.

    NULL and empty texts have no terms. Documents without doc_id count in the
    statistics but aren't ranked; rows that share a doc_id are ranked one by one.
    Repeated items (id and text) count once, and texts that share an item_id are
    ranked one by one. Items without terms, and an empty table, give no rows.

    Tasks hold at most ``part_bytes`` of item texts (or a single longer one): more
    items are searched for in several passes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(2 * size / part_bytes))
    ranked = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                       "rank int, doc_id long, score long")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        ranked = ranked.unionByName(_ranked_part(docs, [r.item_id for r in own], Items([r.text for r in own]), top,
                                                 ranked.schema))
    return ranked


def _ranked_part(docs: DataFrame, ids: list, items: Items, top: int, schema) -> DataFrame:
    spark = docs.sparkSession
    table = saved(count_terms(docs, items).where("n > 0"), "term-counts")
    n_docs, n_terms = table.agg(F.count("*"), F.sum("n")).first()
    if not n_docs or not items.number:
        return spark.createDataFrame([], schema)
    held = np.zeros(len(items.number), np.int64)
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    found = _best_documents(table.where("doc_id is not null"), items, weights, n_docs, n_terms, top)
    order = [F.col("score").desc(), "doc_id"]
    # Each task gives its best documents; a first round in groups keeps the last one small.
    for groups in ([F.pmod(F.xxhash64("doc_id"), F.lit(256))], []):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", *groups).orderBy(*order))).where(
            F.col("rank") <= top)
    names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
