"""Streaming page-view counts from the app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.plans.applog import LOG, malformed_from
from lamina.functions import local_day_of_millis
from lamina.session import scratch_path
from lamina.sources.tables import APP_LOG_SCHEMA, table_path
from lamina.streaming import stream_path


def run_page_view_stream(spark: SparkSession, path: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the app log into a view table and return per-day page counts.

    Each micro-batch writes its parsed views to its own ``batch`` partition
    (a replayed batch overwrites the same partition) and its malformed lines
    to a side table. Counting distinct line fingerprints when reading makes
    the result independent of batching, replays and late arrival.
    """
    reader = spark.readStream.schema(APP_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(stream_path(path))

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("j", F.from_json("log", LOG))
        views = (parsed.where(F.col("j.page.page_id").isNotNull())
                 .select(local_day_of_millis(F.col("j.ts")).alias("view_day"),
                         F.col("j.page.page_id").alias("page_id"), F.col("j.common.mid").alias("mid"),
                         F.sha2(F.col("log"), 256).alias("line_fp")))
        views.write.mode("overwrite").parquet(f"{work}/views/batch={batch_id}")
        bad = malformed_from(batch)
        bad.write.mode("overwrite").parquet(f"{work}/malformed/batch={batch_id}")

    (lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return page_view_counts(spark.read.parquet(f"{work}/views"))


def page_view_counts(views: DataFrame) -> DataFrame:
    return (views.groupBy("view_day", "page_id")
            .agg(F.countDistinct("line_fp").alias("view_count"), F.countDistinct("mid").alias("device_count")))


def page_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct devices per day and page from the streamed app log."""
    return run_page_view_stream(spark, table_path(root, "app_log"), scratch_path(spark, "page_views_stream"))
