"""Find near-duplicate documents by MinHash with tensored banding.

A document's words become a set of shingles, and two documents are linked if
their sets overlap enough. Candidates share a table key. In plain banding each
of L tables needs hashes of its own. Here two small collections of hash groups
are made, and each pair of groups, one from either, gives a table key: 2 x 9
groups of 3 hashes make 81 tables from 54 hashes instead of 486.

Every link is confirmed on the full shingle sets. Documents with one and the
same set are folded into one before the search. In a bucket of many similar
documents, pairs are tried only between parts that aren't connected yet, a few for
each part, which connects most of them. What is then still apart is compared wherever
two sets share one of their rarest shingles, so no link is left to chance.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.common import discard, read, saved, with_computed
from lamina.llm.components import connected_components
from lamina.llm.word_hashes import hashed_words, text_blocks

GROUPS = 9  # in each of the two collections; their square is the number of tables
ROWS = 3    # hashes in a group
SLOT_SHINGLES = 32  # counted in one slot on average, to tell rare from frequent ones
MAX_SLOTS = 1 << 24  # each a byte in every task
CHUNK = 1 << 14  # slots that are added up together
SHARED = 4  # of their rarest shingles that two sets must share to be compared
LARGE = 500  # nodes of a part whose common shingles count as frequent
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, size: int) -> set[tuple[bytes, ...]]:
    """The distinct ``size``-word shingles; fewer words make one shingle, none make none.

    A-Z are lower-cased; words are separated by ASCII white space.
    """
    words = text.encode().lower().split()
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size))))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's shingle set."""
    words = [t.encode().lower().split() if t else [] for t in texts]
    hashes, ends = hashed_words(words)
    mixed = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        mixed = _scramble(mixed + hashes[i:i + len(mixed)])
    out = []
    for own, end in zip(words, ends):
        if len(own) >= size:
            found = mixed[end - len(own):end - size + 1]
        else:
            found = np.full(min(1, len(own)), len(own), np.uint64)
            for h in hashes[end - len(own):end]:
                found = _scramble(found + h)
        out.append(np.unique(found))
    return out


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Add n_shingles, set_id (a 128-bit digest of the set) and the MinHash groups ``left`` and ``right``."""
    def make():
        rng = np.random.default_rng(11)
        count = 2 * GROUPS * ROWS
        salts = rng.integers(0, 2 ** 63, count, np.uint64)
        factors = rng.integers(0, 2 ** 63, count, np.uint64) * np.uint64(2) + np.uint64(1)

        def groups_of(s: np.ndarray) -> np.ndarray:
            least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(s), 4096):
                least = np.minimum(least, (((s[i:i + 4096, None] ^ salts) * factors) >> np.uint64(20)).min(axis=0))
            mixed = np.arange(2 * GROUPS, dtype=np.uint64)
            for row in least.reshape(-1, ROWS).T:
                mixed = _scramble(mixed + row)
            return mixed.view(np.int64)

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out: dict[str, list] = {"n_shingles": [], "set_id": [], "left": [], "right": []}
            texts = batch.column("text")
            for at in range(0, len(texts), 500):
                for s in shingle_hashes(texts[at:at + 500].to_pylist(), size):
                    out["n_shingles"].append(len(s))
                    out["set_id"].append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                    groups = groups_of(s) if len(s) else []
                    out["left"].append(groups[:GROUPS])
                    out["right"].append(groups[GROUPS:])
            return out
        return compute

    longs = ("array<long>", pa.list_(pa.int64()))
    return with_computed(docs, {"n_shingles": ("long", pa.int64()), "set_id": ("binary", pa.binary()),
                                "left": longs, "right": longs}, make)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` or more."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def make():
        known = lru_cache(maxsize=32)(lambda text: shingles(text, size))

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            linked = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                one, two = known(x.as_py()), known(y.as_py())
                common = len(one & two)
                linked.append(100 * common >= percent * (len(one) + len(two) - common))
            return {"linked": linked}
        return compute

    return with_computed(both, {"linked": ("boolean", pa.bool_())}, make).select("a", "b", "linked")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each node with the smallest node of its buckets that shares most keys with it."""
    pivots = members.groupBy("key").agg(F.min("node").alias("b"))
    return (members.join(pivots, "key").where("node != b").groupBy("node", "b").agg(F.count("*").alias("n"))
            .groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))


def _open_buckets(members: DataFrame, parts: DataFrame, turn: int) -> DataFrame:
    """(key, node, part) of the buckets in which there is something left to compare.

    Buckets of a single part are done. So are those of two nodes after the first turn, which compares them.
    """
    several = _of_several(_with_parts(members.select("key", "node"), parts).select("key", "node", "part"), "part")
    if turn == 1:
        return several
    return several.withColumn("nodes", F.count("*").over(Window.partitionBy("key"))).where("nodes > 2").drop("nodes")


def _further_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """In each bucket, one node of every part with one of the largest part and one of the next part.

    The nodes and the order of the parts differ from turn to turn, so that a part
    that is similar to only some nodes of another meets them.
    """
    lot = F.xxhash64(F.lit(turn), "key", "node")
    held = buckets.groupBy("key", "part").agg(F.count("*").alias("n"), F.min_by("node", lot).alias("node"))
    top = held.groupBy("key").agg(
        F.max(F.struct("n", F.xxhash64(F.lit(turn), "key", "part").alias("lot"), "part", "node")).alias("top"))
    following = F.lead("node").over(Window.partitionBy("key").orderBy(F.xxhash64(F.lit(turn), "part"), "part"))
    return (held.join(top, "key").withColumn("next", following)
            .select("node", F.explode(F.array("top.node", "next")).alias("other")).where("node != other")
            .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct())


def slots_for(n_shingles: int) -> int:
    """The number of slots in which to count so many shingles: a power of two that grows with them."""
    return min(MAX_SLOTS, max(4 * CHUNK, 1 << (max(1, n_shingles // SLOT_SHINGLES) - 1).bit_length()))


def shingle_frequency(texts: DataFrame, size: int, slots: int) -> np.ndarray:
    """How frequent the shingles of each slot are in ``texts``, as a byte on a logarithmic scale.

    A shingle's slot is its hash modulo ``slots``. Counts of over 255 in one task count as 255.
    """
    def count(batches):
        total = np.zeros(slots, np.uint32)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                np.add.at(total, (np.concatenate(shingle_hashes(block, size)) % np.uint64(slots)).view(np.int64), np.uint32(1))
        chunks = np.minimum(total, 255).astype(np.uint8).reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(chunks))), pa.array([zlib.compress(c.tobytes(), 1) for c in chunks])], ["chunk", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.int64)
        for n in table["n"]:
            total += np.frombuffer(zlib.decompress(n.as_py()), np.uint8)
        return pa.table({"chunk": table["chunk"][:1], "level": [(8 * np.log2(total + 1)).clip(0, 255).astype(np.uint8).tobytes()]})

    found = np.zeros((slots // CHUNK, CHUNK), np.uint8)
    for chunk, level in (texts.select("text").mapInArrow(count, "chunk long, n binary").groupBy("chunk")
                         .applyInArrow(add, "chunk long, level binary").collect()):
        found[chunk] = np.frombuffer(level, np.uint8)
    return found.ravel()


def shingle_order(texts: DataFrame, parts: DataFrame, size: int, slots: int) -> np.ndarray:
    """A byte for the shingles of each slot: low for rare ones, and high for those that a large part has in common.

    Sets that just miss a large part have most of its shingles, too. With these in the last
    places, such a set starts with what sets it apart, and so doesn't meet every node of the part.
    About 16 nodes of a large part tell what it has in common: shingles that 7 of them have.
    The order decides only how much there is to compare, not what is linked.
    """
    often = shingle_frequency(texts, size, slots)
    large = parts.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") >= LARGE)
    some = saved(parts.join(large, "component").where("pmod(xxhash64(node), n) < 16").select("node"), "large-parts")
    if some.isEmpty():
        return often
    common = shingle_frequency(texts.join(some, "node", "left_semi"), size, slots) >= 8 * np.log2(7 + 1)
    return often // 2 + np.uint8(128) * common


def _rare_shingles(order: np.ndarray, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, node, n, part, place, top): the rarest shingles of the set of n of each of ``texts``, if sets of another part have them among theirs.

    ``top`` is the part in which most sets have the shingle.

    Put all shingles in one order, which gives each one a place in its sets. Sets that
    overlap by ``percent`` percent have n * percent / 100 shingles in common, so the first
    SHARED of these have places below n - n * percent / 100 + SHARED. The order goes by
    ``order``, the result of ``shingle_order``, so that few sets share these.
    """
    slots = np.uint64(len(order))

    def rarest(batches):
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text")):
                sets = shingle_hashes(block, size)
                first = [s[np.lexsort((s, order[s % slots]))[:len(s) + SHARED - -(-percent * len(s) // 100)]] for s in sets]
                counts = [len(x) for x in first]
                nodes, parts = (batch.column(c)[at:at + len(block)].to_numpy(zero_copy_only=False) for c in ("node", "part"))
                at += len(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(nodes, counts), pa.int64()),
                     pa.array(np.repeat([len(s) for s in sets], counts), pa.int64()),
                     pa.array(np.repeat(parts, counts), pa.int64()),
                     pa.array(np.concatenate([np.arange(n) for n in counts]), pa.int32())], ["key", "node", "n", "part", "place"])

    found = texts.select("node", "text", "part").mapInArrow(rarest, "key long, node long, n long, part long, place int")
    # Most shingles belong to one part, so few rows are left.
    many = _of_several(found, "part").withColumn("many", F.count("*").over(Window.partitionBy("key", "part")))
    top = F.max(F.struct("many", "part")).over(Window.partitionBy("key"))["part"]
    return saved(many.withColumn("top", top).drop("many"), "rare-shingles")


def _of_several(keyed: DataFrame, owner: str) -> DataFrame:
    """The rows whose key belongs to more than one ``owner``."""
    same = Window.partitionBy("key")
    owners = keyed.withColumn("_least", F.min(owner).over(same)).withColumn("_most", F.max(owner).over(same))
    return owners.where("_least != _most").drop("_least", "_most")


def _remaining_pairs(held: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes in different parts that share enough rare shingles to be a link.

    The nodes outside a shingle's largest part are joined with all of its nodes,
    so the pairs inside a large part are never made.

    Two sets of n and m shingles are linked if they share at least
    percent * (n + m) / (100 + percent). The first SHARED of these have all others behind
    them in both sets, which bounds their places. The bound of the very first one is the
    closest, so it alone makes the pairs. Of these, only pairs that share SHARED shingles
    within their bounds are left to be compared by their texts.
    """
    def common(n: str, other_n: str) -> Column:
        return F.expr(f"({percent} * ({n} + {other_n}) + {99 + percent}) div {100 + percent}")

    small = held.where("part != top")
    others = held.select("key", *[F.col(c).alias(f"other_{c}") for c in ("n", "part", "place")], F.col("node").alias("other"))
    alike = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
    least = common("n", "other_n")
    first = (F.col("place") <= F.col("n") - least) & (F.col("other_place") <= F.col("other_n") - least)
    pairs = (small.join(others, "key").where(alike & first & F.expr("part != other_part and (other_part = top or node > other)"))
             .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct())

    # Rows that share a doc_id can have sets of different sizes.
    sets = held.groupBy("node", "n").agg(F.collect_list(F.struct("place", "key")).alias("rare"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("rare").alias(f"rare_{side}")), side)
    pairs = pairs.withColumn("least", common("n_a", "n_b")).withColumn("enough", F.least("least", F.lit(SHARED)))
    early = [F.expr(f"filter(rare_{side}, x -> x.place < n_{side} - least + enough).key") for side in ("a", "b")]
    return pairs.where(F.size(F.array_intersect(*early)) >= F.col("enough")).select("a", "b").distinct()


def _with_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    return members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))


def link_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), one row per row of ``docs``.

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles
    of the two; ``component_id`` is the smallest doc_id that links lead to.
    NULL texts and texts without words have 0 shingles and no links. Rows that
    share a doc_id count as one document. A row without doc_id is linked with
    nothing and has no component. An empty table gives no rows.

    All links count, except that documents which others connect already aren't
    compared again.
    """
    sketches = saved(signatures(docs.select("doc_id", "text"), size).drop("text"), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    first = usable.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    folded = usable.groupBy("set_id").agg(F.min_by(F.struct("doc_id", "left", "right"), "doc_id").alias("s"))
    keyed = folded.select(F.col("s.doc_id").alias("node"), F.explode(F.flatten(F.transform(
        "s.left", lambda x: F.transform("s.right", lambda y: F.xxhash64(x, y))))).alias("key"))
    members = saved(_of_several(keyed, "node"), "buckets")
    every_text = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where(F.col("text").isNotNull())
    texts = saved(every_text.join(members.select("node").distinct(), "node"), "texts")

    results = saved(_confirmed(_first_pairs(members), texts, size, percent), "pairs")
    tested = results.select("a", "b")
    parts = connected_components(results.where("linked"))
    turn, last = 1, False
    while not last:
        # Once a turn finds no link, few pairs of parts are left to be linked.
        last = turn > 1 and links.isEmpty()
        if last:
            discard(members, texts)
            order = shingle_order(every_text, parts, size, slots_for(sketches.agg(F.sum("n_shingles")).first()[0] or 0))
            rare = _rare_shingles(order, _with_parts(every_text.join(first.select("node"), "node", "left_semi"), parts), size, percent)
            pairs = saved(_remaining_pairs(rare, percent).join(tested, ["a", "b"], "left_anti"), "remaining-pairs")
            discard(rare)
            # Joined with both sides of the pairs, so all other texts are left out first.
            nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            texts = saved(every_text.join(nodes, "node", "left_semi"), "texts")
        else:
            buckets = saved(_open_buckets(members, parts, turn), "buckets")
            discard(members)
            members = buckets
            pairs = _further_pairs(members, turn).join(tested, ["a", "b"], "left_anti")
        results = saved(_confirmed(pairs, texts, size, percent), "pairs")
        tested = tested.unionByName(results.select("a", "b"))
        links = results.where("linked").select("a", "b")
        if not links.isEmpty():
            parts = _merged(parts, links)
        turn += 1
    return _with_components(sketches, first, parts)


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The parts after new links, which join whole parts."""
    def part_of(side: str) -> DataFrame:
        return parts.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}"))

    between = (links.join(part_of("a"), "a", "left").join(part_of("b"), "b", "left")
               .select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")))
    joined = connected_components(between).select(
        F.col("node").alias("component"), F.col("component").alias("root"))
    moved = parts.join(joined, "component", "left").select(
        "node", F.coalesce("root", "component").alias("component"))
    fresh = joined.select(F.col("component").alias("node"), F.col("root").alias("component")).join(
        parts.select("node"), "node", "left_anti")
    return saved(moved.unionByName(fresh), "parts")


def _with_components(sketches: DataFrame, first: DataFrame, parts: DataFrame) -> DataFrame:
    found = first.join(parts, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id"))
            .join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of two words."""
    found = link_components(read(spark, sf_dir, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
