"""Deal documents into shards of bounded size by extendible hashing.

A shard is a prefix of the key's hash bits. The directory starts with as many
bits as the total size asks for; only shards that are too large take another
bit, until each fits. Adding documents later splits the shards that overflow
and leaves the others as they are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.common import read, row_key, saved

OVERFLOW_LANES = 64


def assign_shards(docs: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, shard, depth, shard_bytes.

    ``shard`` is the prefix as a string of bits, ``depth`` its length, and
    ``n_bytes`` the UTF-8 length of ``text`` (0 if NULL). Every shard holds at
    most ``max_bytes``; the one exception is a document that is larger by
    itself, which gets a shard of its own. Rows with one doc_id (NULL is a
    value too) share all hash bits, so where they alone are too large they are
    dealt to overflow pages ``bits-lane-page``. An empty table gives no rows.
    """
    # Whole documents never travel here, only their keys and sizes.
    pending = saved(docs.select(
        "doc_id", row_key("doc_id").alias("h"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")), "shard-sizes")
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(total / max_bytes, 1))))
    done: list[DataFrame] = []
    while True:
        at = pending.withColumn("prefix", F.shiftrightunsigned("h", 64 - depth))
        sizes = at.groupBy("prefix").agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("h") == F.max("h")).alias("one_key"),
            F.count("*").alias("n"))
        placed = saved(at.join(sizes, "prefix").withColumns({
            "fits": (F.col("shard_bytes") <= max_bytes) | (F.col("one_key") & (F.col("n") == 1)),
            "shard": F.lpad(F.bin("prefix"), depth, "0"), "depth": F.lit(depth)}), "shards")
        done.append(placed.where("fits").select("doc_id", "n_bytes", "shard", "depth", "shard_bytes"))
        done.append(_overflow(placed.where("not fits and one_key"), max_bytes))
        pending = placed.where("not fits and not one_key").select("doc_id", "h", "n_bytes", "row")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, done)
        depth += 1


def _overflow(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Pages for rows of one key. They are dealt to lanes first, so that no task gets them all."""
    lane = F.pmod("row", F.lit(OVERFLOW_LANES))
    before = Window.partitionBy("shard", "lane").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_bytes").over(before), F.lit(0))
    first = F.floor(F.col("start") / max_bytes)
    last = F.floor((F.col("start") + F.greatest(F.col("n_bytes"), F.lit(1)) - 1) / max_bytes)
    # A row across the border of two pages gets a page for itself.
    page = F.when(first == last, first.cast("string")).otherwise(F.concat(first.cast("string"), F.lit("+")))
    paged = (rows.withColumn("lane", lane).withColumn("start", start)
             .withColumn("shard", F.concat_ws("-", "shard", "lane", page)))
    return paged.withColumn("shard_bytes", F.sum("n_bytes").over(Window.partitionBy("shard"))).select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 * 1024 * 1024) -> None:
    """Write ``docs``, whose doc_id must be unique, as one folder ``shard=...`` per shard."""
    shards = assign_shards(docs, max_bytes).select("doc_id", "shard")
    (docs.drop("shard").join(shards, "doc_id").repartition("shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, for shards of 64 MiB of text."""
    return assign_shards(read(spark, sf_dir, "documents"))
