"""Streaming keyed merges of change records and a uniform change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.functions import millis_to_instant
from lamina.operators.changes import delete_first_then_status, record_key, winning_records
from lamina.session import scratch_path
from lamina.sources.tables import MEMBER_ENVELOPE, WAYBILL_ENVELOPE, table_path
from lamina.sources.writers import path_exists
from lamina.streaming import stream_path


def read_change_stream(spark: SparkSession, path: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """Change envelopes as a stream, against a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def merge_stream_into_state(changes: DataFrame, state: str, checkpoint: str, tie_breaks: Sequence[Column]) -> None:
    """Append the winning record per key of each micro-batch to the folder ``state``.

    The winner of a key is chosen among all batches when the state is read. It
    depends only on the records, so a batch that is delivered twice, or a stream that
    starts again without its checkpoint, changes nothing. Tombstones stay in the
    state, so late records cannot revive a deleted key.
    """
    def add(batch: DataFrame, _: int) -> None:
        winning_records(batch, tie_breaks).write.mode("append").parquet(state)

    (changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_state(spark: SparkSession, state: str, schema: T.StructType, tie_breaks: Sequence[Column]) -> DataFrame:
    """The winning record per key among all batches in ``state``.

    Writing the result to a new folder, and going on from there, compacts the state.
    """
    if not path_exists(spark, state):
        return spark.createDataFrame([], schema)
    return winning_records(spark.read.schema(schema).parquet(state), tie_breaks)


def current_waybills_from_stream(spark: SparkSession, path: str, work: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Run the waybill merge stream over ``path`` and return the current state."""
    stream = read_change_stream(spark, path, WAYBILL_ENVELOPE, files_per_batch)
    merge_stream_into_state(stream, f"{work}/state", f"{work}/checkpoint", delete_first_then_status())
    return waybill_state_view(read_state(spark, f"{work}/state", WAYBILL_ENVELOPE, delete_first_then_status()))


def waybill_state_view(state: DataFrame) -> DataFrame:
    return (state.where((F.col("op") != "d") & F.col("after.id").isNotNull())
            .select(record_key().alias("waybill_id"), F.col("after.status").alias("status"),
                    F.col("after.amount").alias("amount"),
                    millis_to_instant(F.col("ts")).alias("last_change_time")))


def waybill_current_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current waybill state kept from the change log read as a stream."""
    return current_waybills_from_stream(spark, table_path(root, "waybill_log"),
                                        scratch_path(spark, "waybill_current_stream"))


FEED_COLUMNS = ["source", "record_key", "op", "change_time", "status"]


def feed_rows(changes: DataFrame, source: str, with_status: bool) -> DataFrame:
    """Normalise change records to feed rows with a fingerprint of the record."""
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in changes.columns])), 256)
    return (changes.where(record_key().isNotNull())
            .select(F.lit(source).alias("source"), record_key().alias("record_key"), "op",
                    millis_to_instant(F.col("ts")).alias("change_time"),
                    (F.col("after.status") if with_status else F.lit(None).cast("string")).alias("status"),
                    fingerprint.alias("fingerprint")))


def run_change_feed(spark: SparkSession, waybill_path: str, member_path: str, work: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream both logs into one feed table (exactly-once file sink) and read it.

    The sink keeps every delivered row; identical records, whether replayed
    upstream or delivered twice, are removed when the feed is read, by the
    record fingerprint.
    """
    w = feed_rows(read_change_stream(spark, waybill_path, WAYBILL_ENVELOPE, files_per_batch), "waybill", True)
    m = feed_rows(read_change_stream(spark, member_path, MEMBER_ENVELOPE, files_per_batch), "member", False)
    (w.unionByName(m).writeStream.format("parquet").option("path", f"{work}/feed")
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return read_feed(spark, f"{work}/feed")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    feed = spark.read.parquet(path)
    return feed.dropDuplicates(["source", "fingerprint"]).select(*FEED_COLUMNS)


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Uniform feed of keyed changes from the waybill and member logs."""
    return run_change_feed(spark, table_path(root, "waybill_log"), table_path(root, "member_log"),
                           scratch_path(spark, "change_feed"))
