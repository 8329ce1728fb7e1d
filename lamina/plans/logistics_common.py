"""Shared inputs of the express-delivery models.

These read the raw tables and apply the cleaning every model agrees on:
live flags, latest versions per key, parsed times and business days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions import iso_to_instant, local_day_of_millis
from lamina.operators.changes import first_insert, first_transition, first_transitions
from lamina.operators.picking import latest_version
from lamina.sources.tables import read_dimension, read_table

# Waybill status codes.
ORDERED, PAID, PICKED_UP, AWAITING_DISPATCH, DISPATCHED = "60010", "60020", "60030", "60040", "60050"
TRANSFERRED, DELIVERED, SIGNED, CANCELLED = "60060", "60070", "60080", "60999"
# Trip status "arrived".
TRIP_ARRIVED = "64003"
# Organisation levels: a hub serves a city, a station a district.
HUB_LEVEL, STATION_LEVEL = 1, 2


def version_order(*extra):
    """Ordering of snapshot versions of one key: update time (NULL lowest),
    then ``extra``, then creation time and landing day."""
    return [iso_to_instant(F.col("update_time")), *extra,
            iso_to_instant(F.col("create_time")), F.col("dt")]


def waybill_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "waybill_log")


def with_event_day(df: DataFrame, ts_col: str = "ts", day_col: str = "day") -> DataFrame:
    return df.withColumn(day_col, local_day_of_millis(F.col(ts_col)))


def placed(spark: SparkSession, root: str, fields=None) -> DataFrame:
    """Each waybill's insert record: waybill_id, ts, day and its after image
    (only ``fields`` of it when given)."""
    return with_event_day(first_insert(waybill_changes(spark, root), fields=fields))


def reached(spark: SparkSession, root: str, before: str, after: str, fields=None) -> DataFrame:
    """Each waybill's first record moving ``before`` -> ``after``, with its day."""
    return with_event_day(first_transition(waybill_changes(spark, root), before, after, fields=fields))


def reached_many(spark: SparkSession, root: str, stages: dict[str, tuple[str, str]], fields=None) -> DataFrame:
    """First record of several status moves per waybill, from one scan; adds ``day``."""
    return with_event_day(first_transitions(waybill_changes(spark, root), stages, fields=fields))


def live_cargo_rows(spark: SparkSession, root: str) -> DataFrame:
    """Live cargo rows (every version) with the waybill id as a number."""
    return (read_table(spark, root, "cargo_lines").where(F.col("is_deleted") == "0")
            .withColumn("waybill_id", F.col("order_id").try_cast("bigint")))


def live_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Latest live version per cargo line (greatest update_time, NULL lowest)."""
    return latest_cargo(live_cargo_rows(spark, root))


def latest_cargo(rows: DataFrame) -> DataFrame:
    """The latest version of each cargo line among live ones."""
    return latest_version(rows, "id", version_order())


def order_type_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per placed waybill and cargo type it carries.

    Columns: waybill_id, cargo_type, day, amount, sender district/city text.
    A waybill with several lines of one type counts once for that type.
    """
    types = live_cargo_rows(spark, root).select("waybill_id", "cargo_type").distinct()
    orders = placed(spark, root, ["amount", "sender_district_id", "sender_city_id"]).select(
        "waybill_id", "day", F.col("after.amount").alias("amount"),
        F.col("after.sender_district_id").alias("sender_district_id"),
        F.col("after.sender_city_id").alias("sender_city_id"))
    return orders.join(types, "waybill_id")


def code_names(spark: SparkSession, root: str) -> DataFrame:
    """Code book as (code, name)."""
    return read_dimension(spark, root, "code_book").select(
        F.col("dict_code").alias("code"), F.col("name").alias("code_name"))


def regions(spark: SparkSession, root: str) -> DataFrame:
    return read_dimension(spark, root, "regions")


def live_organs(spark: SparkSession, root: str) -> DataFrame:
    return read_dimension(spark, root, "organs").where(F.col("is_deleted") == "0")


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Live stations keyed by the district they serve."""
    return (live_organs(spark, root).where(F.col("org_level") == STATION_LEVEL)
            .select(F.col("id").alias("org_id"), "org_name",
                    F.col("region_id").alias("district_key")))


def attach_station(df: DataFrame, spark: SparkSession, root: str, district_col: str) -> DataFrame:
    """Inner-join the live station of a district held as text; others drop."""
    return (df.withColumn("district_key", F.col(district_col).try_cast("bigint"))
            .join(stations(spark, root), "district_key").drop("district_key"))


def region_names(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Regions as (<prefix>_id, <prefix>_name, <prefix>_parent)."""
    return regions(spark, root).select(F.col("id").alias(f"{prefix}_id"),
                                       F.col("name").alias(f"{prefix}_name"),
                                       F.col("parent_id").alias(f"{prefix}_parent"))


def finished_trips(spark: SparkSession, root: str) -> DataFrame:
    """Finished trips: latest version of live arrived trips with an end time, with their times."""
    raw = (read_table(spark, root, "trips")
           .where((F.col("is_deleted") == "0") & (F.col("status") == TRIP_ARRIVED)
                  & F.col("actual_end_time").isNotNull()))
    return with_trip_times(latest_trips(raw))


def latest_trips(rows: DataFrame) -> DataFrame:
    return latest_version(rows, "id", version_order())


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add start/end millis, duration_sec, planned end, is_late and finish_day."""
    start = F.col("actual_start_time").try_cast("bigint")
    end = F.col("actual_end_time").try_cast("bigint")
    planned = start + F.col("estimated_time") * F.lit(60_000)
    return (trips.withColumn("start_ms", start).withColumn("end_ms", end)
            .withColumn("duration_sec", ((F.col("end_ms") - F.col("start_ms")) / F.lit(1000)).cast("bigint"))
            .withColumn("planned_end_ms", planned)
            .withColumn("is_late", F.col("end_ms") > F.col("planned_end_ms"))
            .withColumn("finish_day", local_day_of_millis(F.col("end_ms"))))


def kept_scans(spark: SparkSession, root: str) -> DataFrame:
    """Latest live version of each depot scan (update_time, then status code)."""
    return latest_scans(read_table(spark, root, "depot_scans").where(F.col("is_deleted") == "0"))


def latest_scans(rows: DataFrame) -> DataFrame:
    return latest_version(rows, "id", version_order(F.col("status").try_cast("bigint")))


def sorted_scans(spark: SparkSession, root: str) -> DataFrame:
    """Kept scans that were sorted, with sort_day."""
    return (kept_scans(spark, root).where(F.col("sort_time").isNotNull())
            .withColumn("sort_day", local_day_of_millis(F.col("sort_time").try_cast("bigint"))))


def org_city_province(spark: SparkSession, root: str, deleted_too: bool = False) -> DataFrame:
    """Each live (or each) organisation with its city and province by level.

    A hub's city is its region; a station's city is its region's parent. The
    province is the city's parent.
    """
    orgs = read_dimension(spark, root, "organs") if deleted_too else live_organs(spark, root)
    reg = regions(spark, root).select(F.col("id").alias("_rid"), F.col("parent_id").alias("_rpar"))
    city = (orgs.join(reg, F.col("region_id") == F.col("_rid"), "left")
            .withColumn("city_id", F.when(F.col("org_level") == HUB_LEVEL, F.col("region_id"))
                        .otherwise(F.col("_rpar")))
            .drop("_rid", "_rpar"))
    reg2 = regions(spark, root).select(F.col("id").alias("_cid"), F.col("parent_id").alias("province_id"))
    return (city.join(reg2, F.col("city_id") == F.col("_cid"), "left").drop("_cid")
            .select(F.col("id").alias("org_id"), "org_name", "org_level", "region_id",
                    "city_id", "province_id"))


def end_of_local_day_millis(day: dt.date, offset_hours: int = 8) -> int:
    """Epoch millis of the first instant after ``day`` ends at UTC+offset."""
    nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=offset_hours)
    return int(nxt.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

