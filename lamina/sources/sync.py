"""Copy source tables into dated landing tables.

Every table of a source (a relational database read over JDBC, or a folder
of files) lands as ``ods_<table>`` partitioned by ``ds``: the business day of
the row's ``create_time`` where the table has one, else the run date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.config import DEFAULT_RUN_DATE
from lamina.functions import iso_to_instant, local_day_of_instant, utc_wall_clock_to_instant
from lamina.session import scratch_path
from lamina.sources.tables import read_table
from lamina.sources.writers import write_partitions

SOURCE_TABLES = ("cargo_lines", "trips", "depot_scans", "regions", "organs", "code_book", "skus",
                 "trade_orders", "trade_lines")


def landing_day(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Add ``ds``: the local day of create_time when present and parseable, else the run date."""
    if "create_time" not in df.columns:
        return df.withColumn("ds", F.lit(run_date))
    ct = df.schema["create_time"].dataType
    if isinstance(ct, T.StringType):
        ts = iso_to_instant(F.col("create_time"))
    elif isinstance(ct, T.TimestampNTZType):
        ts = utc_wall_clock_to_instant(F.col("create_time"))
    else:
        ts = F.col("create_time").cast("timestamp")
    return df.withColumn("ds", F.coalesce(local_day_of_instant(ts), F.lit(run_date)))


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str],
                partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                partitions: int = 8) -> Callable[[str], DataFrame]:
    """Table reader over JDBC, split on a numeric column when one is given."""
    def read(table: str) -> DataFrame:
        if partition_column and bounds:
            return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                                   upperBound=bounds[1], numPartitions=partitions, properties=properties)
        return spark.read.jdbc(url, table, properties=properties)
    return read


def sync_tables(read: Callable[[str], DataFrame], tables: Sequence[str], target: str,
                run_date: dt.date) -> None:
    """Land each table under ``target/ods_<table>``, replacing only the days present."""
    for name in tables:
        write_partitions(landing_day(read(name), run_date), f"{target}/ods_{name}", "ds")


def landed_summary(spark: SparkSession, target: str, tables: Sequence[str]) -> DataFrame:
    """Rows landed per table and day, read back from the landing tables."""
    parts = [spark.read.parquet(f"{target}/ods_{t}").groupBy("ds").count()
             .select(F.lit(f"ods_{t}").alias("table_name"), F.col("ds").cast("date").alias("ds"),
                     F.col("count").alias("row_count"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_table_sync(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
                      tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Copy the source tables into dated landing tables and summarise what landed."""
    target = scratch_path(spark, "landing")
    sync_tables(lambda name: read_table(spark, root, name), tables, target, run_date)
    return landed_summary(spark, target, tables)
