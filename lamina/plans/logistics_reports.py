"""Express-delivery summaries (daily, trailing, to-date) and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE, DEFAULT_SPAN_START, LONG_WINDOWS, REPORT_WINDOWS
from lamina.operators.joins import drill_across
from lamina.operators.windows import trailing
from lamina.plans import logistics_common as lc
from lamina.sources.tables import read_dimension, read_table

D20 = "decimal(20,2)"


def _dec(c: Column, t: str = D20) -> Column:
    return c.cast(t)


def ratio(num: Column, den: Column, scale: int = 2, out: str = "decimal(16,2)") -> Column:
    """num / den rounded half up, NULL when den is 0 or NULL."""
    return F.round(F.try_divide(num.cast("decimal(30,6)"), den.cast("decimal(30,0)")), scale).cast(out)


# ---------------------------------------------------------------- daily summaries

def cargo_type_orders_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and amount per sender station, sender city and cargo type."""
    pairs = lc.attach_station(lc.order_type_pairs(spark, root), spark, root, "sender_district_id")
    daily = (pairs.groupBy(F.col("day").alias("order_day"), "org_id", "cargo_type")
             .agg(F.max("org_name").alias("org_name"),
                  F.max("sender_city_id").alias("sender_city_id"),
                  F.count(F.lit(1)).alias("order_count"),
                  F.sum("amount").alias("order_amount")))
    cities = lc.regions(spark, root).select(F.col("id").alias("_cid"), F.col("name").alias("city_name"))
    return (daily.join(cities, F.col("sender_city_id").try_cast("bigint") == F.col("_cid"), "left")
            .join(lc.code_names(spark, root), F.col("cargo_type") == F.col("code"), "left")
            .select("order_day", "org_id", "org_name", "sender_city_id", "city_name", "cargo_type",
                    F.col("code_name").alias("cargo_type_name"), "order_count",
                    _dec(F.col("order_amount"), "decimal(16,2)").alias("order_amount")))


def _with_city_province(df: DataFrame, spark: SparkSession, root: str, district_col: str) -> DataFrame:
    """Add city (the district's parent) and province (its parent) with names."""
    d = lc.region_names(spark, root, "_d")
    c = lc.region_names(spark, root, "city")
    p = lc.region_names(spark, root, "province")
    return (df.join(d, F.col(district_col).try_cast("bigint") == F.col("_d_id"), "left")
            .join(c, F.col("_d_parent") == F.col("city_id"), "left")
            .join(p, F.col("city_parent") == F.col("province_id"), "left")
            .drop("_d_id", "_d_name", "_d_parent", "city_parent", "province_parent"))


def org_pickup_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups and amount per sender station with city and province."""
    ev = lc.reached(spark, root, lc.PAID, lc.PICKED_UP, ["amount", "sender_district_id"]).select(
        "waybill_id", "day", F.col("after.amount").alias("amount"),
        F.col("after.sender_district_id").alias("district"))
    ev = lc.attach_station(ev, spark, root, "district")
    daily = (ev.groupBy(F.col("day").alias("pickup_day"), "org_id", "district")
             .agg(F.max("org_name").alias("org_name"), F.count(F.lit(1)).alias("pickup_count"),
                  F.sum("amount").alias("pickup_amount")))
    return (_with_city_province(daily, spark, root, "district")
            .groupBy("pickup_day", "org_id")
            .agg(F.max("org_name").alias("org_name"), F.max("city_id").alias("city_id"),
                 F.max("city_name").alias("city_name"), F.max("province_id").alias("province_id"),
                 F.max("province_name").alias("province_name"),
                 F.sum("pickup_count").alias("pickup_count"),
                 _dec(F.sum("pickup_amount"), "decimal(16,2)").alias("pickup_amount")))


def dispatch_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily dispatched waybills and amount over the whole network."""
    ev = lc.reached(spark, root, lc.AWAITING_DISPATCH, lc.DISPATCHED, ["amount"])
    return (ev.groupBy(F.col("day").alias("dispatch_day"))
            .agg(F.count(F.lit(1)).alias("dispatch_count"),
                 _dec(F.sum("after.amount"), "decimal(16,2)").alias("dispatch_amount")))


def org_delivered_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivered waybills per receiver station with city and province."""
    ev = lc.reached(spark, root, lc.TRANSFERRED, lc.DELIVERED, ["receiver_district_id"]).select(
        "waybill_id", "day", F.col("after.receiver_district_id").alias("district"))
    ev = lc.attach_station(ev, spark, root, "district")
    daily = (ev.groupBy(F.col("day").alias("deliver_day"), "org_id", "district")
             .agg(F.max("org_name").alias("org_name"), F.count(F.lit(1)).alias("deliver_count")))
    return (_with_city_province(daily, spark, root, "district")
            .groupBy("deliver_day", "org_id")
            .agg(F.max("org_name").alias("org_name"), F.max("city_id").alias("city_id"),
                 F.max("city_name").alias("city_name"), F.max("province_id").alias("province_id"),
                 F.max("province_name").alias("province_name"),
                 F.sum("deliver_count").alias("deliver_count")))


def org_sort_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily sorts per organisation with its city and province by level."""
    daily = (lc.sorted_scans(spark, root).groupBy("sort_day", "org_id")
             .agg(F.count(F.lit(1)).alias("sort_count")))
    orgs = lc.org_city_province(spark, root)
    c = lc.region_names(spark, root, "city").drop("city_parent")
    p = lc.region_names(spark, root, "province").drop("province_parent")
    return (daily.join(orgs, "org_id")
            .join(c, "city_id", "left").join(p, "province_id", "left")
            .select("sort_day", "org_id", "org_name", "org_level", "city_id", "city_name",
                    "province_id", "province_name", "sort_count"))


# ---------------------------------------------------------------- trailing summaries

def cargo_type_orders_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day orders and amount per sender station, city and cargo type."""
    pairs = lc.attach_station(lc.order_type_pairs(spark, root), spark, root, "sender_district_id")
    out = trailing(pairs, "day", as_of, LONG_WINDOWS, ["org_id", "cargo_type"],
                   sums={"order_amount": F.col("amount")},
                   counts={"order_count": F.lit(True)},
                   extras={"org_name": F.max("org_name"), "sender_city_id": F.max("sender_city_id")})
    return (out.join(lc.code_names(spark, root), F.col("cargo_type") == F.col("code"), "left")
            .select(F.col("window_days").cast("int"), "org_id", "org_name", "sender_city_id", "cargo_type",
                    F.col("code_name").alias("cargo_type_name"), "order_count",
                    _dec(F.col("order_amount"), "decimal(16,2)").alias("order_amount")))


def org_pickup_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day pickups and amount per sender station."""
    ev = lc.reached(spark, root, lc.PAID, lc.PICKED_UP, ["amount", "sender_district_id"]).select(
        "waybill_id", "day", F.col("after.amount").alias("amount"),
        F.col("after.sender_district_id").alias("district"))
    ev = lc.attach_station(ev, spark, root, "district")
    out = trailing(ev, "day", as_of, LONG_WINDOWS, ["org_id"],
                   sums={"pickup_amount": F.col("amount")}, counts={"pickup_count": F.lit(True)},
                   extras={"org_name": F.max("org_name")})
    return out.select(F.col("window_days").cast("int"), "org_id", "org_name", "pickup_count",
                      _dec(F.col("pickup_amount"), "decimal(16,2)").alias("pickup_amount"))


def _trip_measures() -> tuple[dict[str, Column], dict[str, Column]]:
    sums = {"total_distance": F.col("actual_distance"), "total_seconds": F.col("duration_sec")}
    counts = {"trip_count": F.lit(True)}
    return sums, counts


def shift_trips_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day trips, distance, time, orders and late trips per shift."""
    trips = lc.finished_trips(spark, root)
    sums, counts = _trip_measures()
    sums["order_count"] = F.col("order_num")
    counts["late_count"] = F.col("is_late")
    latest = F.max(F.struct("end_ms", "id", "line_id", "start_org_id", "start_org_name",
                            "driver1_emp_id", "driver2_emp_id", "truck_id"))
    out = trailing(trips, "finish_day", as_of, LONG_WINDOWS, ["shift_id"], sums=sums, counts=counts,
                   extras={"_last": latest})
    return out.select(
        F.col("window_days").cast("int"), "shift_id", "_last.line_id", "_last.start_org_id",
        "_last.start_org_name", "_last.driver1_emp_id", "_last.driver2_emp_id", "_last.truck_id",
        "trip_count", _dec(F.col("total_distance")).alias("total_distance"),
        F.col("total_seconds").cast("bigint"), F.col("order_count").cast("bigint"), "late_count")


def trip_org_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily finished trips, distance and time per origin organisation."""
    trips = lc.finished_trips(spark, root)
    return (trips.groupBy("finish_day", "start_org_id")
            .agg(F.max(F.struct("id", "start_org_name")).getField("start_org_name").alias("start_org_name"),
                 F.count(F.lit(1)).alias("trip_count"),
                 _dec(F.sum("actual_distance")).alias("total_distance"),
                 F.sum("duration_sec").alias("total_seconds")))


def trip_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Network-wide finished trips, distance and time for 1/7/30 days."""
    sums, counts = _trip_measures()
    out = trailing(lc.finished_trips(spark, root), "finish_day", as_of, REPORT_WINDOWS, [],
                   sums=sums, counts=counts, keep_empty=True)
    return out.select(F.col("window_days").cast("int"), "trip_count",
                      _dec(F.coalesce(F.col("total_distance"), F.lit(0))).alias("total_distance"),
                      F.col("total_seconds").cast("bigint"))


# ---------------------------------------------------------------- to-date totals

def dispatch_to_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE,
                     span_start: dt.date = DEFAULT_SPAN_START) -> DataFrame:
    """Running dispatch count and amount for every day of the span.

    The running sum runs over the per-day totals (one row per day), so its
    single window partition is bounded by the number of days, not by data.
    """
    ev = lc.reached(spark, root, lc.AWAITING_DISPATCH, lc.DISPATCHED, ["amount"]).where(F.col("day") <= F.lit(as_of))
    daily = (ev.groupBy(F.greatest(F.col("day"), F.lit(span_start)).alias("as_of_day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("after.amount").alias("amt")))
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(span_start), F.lit(as_of))).alias("as_of_day"))
    from pyspark.sql import Window
    w = Window.orderBy("as_of_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(daily, "as_of_day", "left")
            .select("as_of_day",
                    F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("bigint").alias("dispatch_count_td"),
                    _dec(F.sum(F.coalesce(F.col("amt"), F.lit(0))).over(w)).alias("dispatch_amount_td")))


def add_to_date(previous: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Incremental to-date total: yesterday's totals plus today's delta.

    Both inputs hold ``keys`` and ``measures``; a bag union followed by one
    grouped sum keeps equal rows (a distinct union would lose them).
    """
    return (previous.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
            .groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]))


def in_transit_to_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Waybills dispatched but not yet through transfer, at the run date.

    A signed sum: dispatches count +1 and transfers -1, found in one scan.
    """
    ev = lc.reached_many(spark, root, {"dispatch": (lc.AWAITING_DISPATCH, lc.DISPATCHED),
                                       "transfer": (lc.DISPATCHED, lc.TRANSFERRED)}, ["amount"])
    sign = F.when(F.col("stage") == "dispatch", 1).otherwise(-1)
    both = ev.where(F.col("day") <= F.lit(as_of)).withColumn("sign", sign)
    return both.agg(
        F.lit(as_of).alias("as_of_day"),
        F.coalesce(F.sum("sign"), F.lit(0)).cast("bigint").alias("in_transit_count"),
        _dec(F.coalesce(F.sum(F.col("after.amount") * F.col("sign")), F.lit(0))).alias("in_transit_amount"))


# ---------------------------------------------------------------- reports

def order_cargo_type_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and amount per cargo type for the last 1, 7 and 30 days."""
    pairs = lc.order_type_pairs(spark, root)
    out = trailing(pairs, "day", as_of, REPORT_WINDOWS, ["cargo_type"],
                   sums={"order_amount": F.col("amount")}, counts={"order_count": F.lit(True)})
    return (out.join(lc.code_names(spark, root), F.col("cargo_type") == F.col("code"), "left")
            .select(F.col("window_days").cast("int"), "cargo_type",
                    F.col("code_name").alias("cargo_type_name"), "order_count",
                    _dec(F.col("order_amount"), "decimal(16,2)").alias("order_amount")))


def order_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Placed orders and amount for 1/7/30 days; one row per window."""
    orders = lc.placed(spark, root, ["amount"]).select("day", F.col("after.amount").alias("amount"))
    out = trailing(orders, "day", as_of, REPORT_WINDOWS, [], sums={"order_amount": F.col("amount")},
                   counts={"order_count": F.lit(True)}, keep_empty=True)
    return out.select(F.col("window_days").cast("int"), "order_count",
                      _dec(F.coalesce(F.col("order_amount"), F.lit(0))).alias("order_amount"))


def trans_order_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Pickups and dispatches side by side for 1/7/30 days (one scan of the log).

    A side with nothing in a window gives NULL for both of its columns.
    """
    ev = lc.reached_many(spark, root, {"pickup": (lc.PAID, lc.PICKED_UP),
                                       "dispatch": (lc.AWAITING_DISPATCH, lc.DISPATCHED)}, ["amount"])
    is_p, is_d = F.col("stage") == "pickup", F.col("stage") == "dispatch"
    amt = F.col("after.amount")
    out = trailing(ev, "day", as_of, REPORT_WINDOWS, [],
                   sums={"pickup_amount": F.when(is_p, amt), "dispatch_amount": F.when(is_d, amt)},
                   counts={"pickup_count": is_p, "dispatch_count": is_d}, keep_empty=True)
    cols = []
    for side in ("pickup", "dispatch"):
        some = F.col(f"{side}_count") > 0
        cols += [F.when(some, F.col(f"{side}_count")).alias(f"{side}_count"),
                 F.when(some, _dec(F.col(f"{side}_amount"))).alias(f"{side}_amount")]
    return out.select(F.col("window_days").cast("int"), *cols)


def _with_trip_averages(df: DataFrame) -> DataFrame:
    return (df.withColumn("avg_distance", ratio(F.col("total_distance"), F.col("trip_count")))
            .withColumn("avg_seconds", ratio(F.col("total_seconds"), F.col("trip_count"))))


def _trip_side(spark, root, as_of, key: str, trips: DataFrame) -> DataFrame:
    sums, counts = _trip_measures()
    return (trailing(trips, "finish_day", as_of, REPORT_WINDOWS, [key], sums=sums, counts=counts)
            .select(F.col("window_days").cast("int"), key, "trip_count",
                    _dec(F.col("total_distance")).alias("total_distance"),
                    F.col("total_seconds").cast("bigint")))


def _order_side(orders: DataFrame, as_of, key: str) -> DataFrame:
    return (trailing(orders, "day", as_of, REPORT_WINDOWS, [key],
                     sums={"order_amount": F.col("amount")}, counts={"order_count": F.lit(True)})
            .select(F.col("window_days").cast("int"), key, "order_count",
                    _dec(F.col("order_amount")).alias("order_amount")))


def city_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders, trips and per-trip averages per city for 1/7/30 days."""
    orders = lc.placed(spark, root, ["amount", "sender_city_id"]).select(
        "day", F.col("after.amount").alias("amount"),
        F.col("after.sender_city_id").try_cast("bigint").alias("city_id"))
    hubs = (lc.live_organs(spark, root).where(F.col("org_level") == lc.HUB_LEVEL)
            .select(F.col("id").alias("start_org_id"), F.col("region_id").alias("city_id")))
    trips = lc.finished_trips(spark, root).join(hubs, "start_org_id")
    both = drill_across([_order_side(orders, as_of, "city_id"),
                         _trip_side(spark, root, as_of, "city_id", trips)], ["window_days", "city_id"])
    return _with_trip_averages(both).select(
        "window_days", "city_id", "order_count", "order_amount", "trip_count", "total_distance",
        "total_seconds", "avg_distance", "avg_seconds")


def org_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders, trips and per-trip averages per organisation for 1/7/30 days."""
    orders = lc.placed(spark, root, ["amount", "sender_district_id"]).select(
        "day", F.col("after.amount").alias("amount"), F.col("after.sender_district_id").alias("district"))
    orders = lc.attach_station(orders, spark, root, "district")
    trips = lc.finished_trips(spark, root).withColumnRenamed("start_org_id", "org_id")
    both = drill_across([_order_side(orders, as_of, "org_id"),
                         _trip_side(spark, root, as_of, "org_id", trips)], ["window_days", "org_id"])
    names = read_dimension(spark, root, "organs").select(F.col("id").alias("org_id"), "org_name")
    return _with_trip_averages(both.join(names, "org_id", "left")).select(
        "window_days", "org_id", "org_name", "order_count", "order_amount", "trip_count",
        "total_distance", "total_seconds", "avg_distance", "avg_seconds")


def line_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trips, distance, time and orders carried per line for 7/30 days."""
    sums, counts = _trip_measures()
    sums["order_count"] = F.col("order_num")
    out = trailing(lc.finished_trips(spark, root), "finish_day", as_of, LONG_WINDOWS, ["line_id"],
                   sums=sums, counts=counts)
    return out.select(F.col("window_days").cast("int"), "line_id", "trip_count",
                      _dec(F.col("total_distance")).alias("total_distance"),
                      F.col("total_seconds").cast("bigint"), F.col("order_count").cast("bigint"))


def driver_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per-driver trips, distance, time and late trips for 7/30 days.

    Each trip is fanned out to its one or two drivers; each gets the full
    trip and late counts and an equal share of distance and time, so the
    distance over all drivers equals the trip distance.
    """
    trips = lc.finished_trips(spark, root)
    n = F.when(F.col("driver2_emp_id").isNull(), 1).otherwise(2)
    credited = (trips.withColumn("_n", n)
                .withColumn("driver_emp_id", F.explode(F.array_compact(
                    F.array(F.col("driver1_emp_id"), F.col("driver2_emp_id")))))
                .withColumn("d_share", F.col("actual_distance").cast("decimal(20,3)") / F.col("_n"))
                .withColumn("s_share", F.col("duration_sec").cast("decimal(20,1)") / F.col("_n")))
    out = trailing(credited, "finish_day", as_of, LONG_WINDOWS, ["driver_emp_id"],
                   sums={"total_distance": F.col("d_share"), "total_seconds": F.col("s_share")},
                   counts={"trip_count": F.lit(True), "late_count": F.col("is_late")})
    return out.select(
        F.col("window_days").cast("int"), "driver_emp_id", "trip_count",
        F.col("total_distance").cast("decimal(20,3)").alias("total_distance"),
        F.col("total_seconds").cast("double").alias("total_seconds"), "late_count",
        ratio(F.col("total_distance"), F.col("trip_count")).alias("avg_distance"),
        ratio(F.col("total_seconds"), F.col("trip_count")).alias("avg_seconds"))


def _trips_by_truck_type(spark: SparkSession, root: str) -> DataFrame:
    """Finished trips with their truck's model type; NULL for trucks that aren't registered."""
    trucks = read_table(spark, root, "truck_models").where(~F.col("is_deleted").eqNullSafe("1")).select(
        F.col("truck_id").cast("string").alias("truck_id"), F.col("model_type").alias("truck_model_type"),
        "model_type_name")
    return lc.finished_trips(spark, root).withColumn("truck_id", F.col("truck_id").cast("string")).join(
        trucks, "truck_id", "left")


def truck_type_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Finished trips, distance, time and per-trip averages per truck type for 7/30 days."""
    trips = _trips_by_truck_type(spark, root)
    sums, counts = _trip_measures()
    out = trailing(trips, "finish_day", as_of, LONG_WINDOWS, ["truck_model_type"], sums=sums, counts=counts)
    names = trips.groupBy(F.col("truck_model_type").alias("_type")).agg(
        F.max(F.when(F.col("truck_model_type").isNotNull(), F.col("model_type_name"))).alias("truck_model_type_name"))
    out = out.join(names, F.col("truck_model_type").eqNullSafe(F.col("_type")), "left")
    return _with_trip_averages(out.select(
        F.col("window_days").cast("int"), "truck_model_type", "truck_model_type_name", "trip_count",
        _dec(F.col("total_distance")).alias("total_distance"), F.col("total_seconds").cast("bigint")))


# ---------------------------------------------------------------- express reports

def express_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Network-wide deliveries and sorts for 1/7/30 days."""
    deliv = lc.reached(spark, root, lc.TRANSFERRED, lc.DELIVERED, ["amount"]).select("day")
    d = trailing(deliv, "day", as_of, REPORT_WINDOWS, [], counts={"deliver_count": F.lit(True)},
                 keep_empty=True)
    s = trailing(lc.sorted_scans(spark, root), "sort_day", as_of, REPORT_WINDOWS, [],
                 counts={"sort_count": F.lit(True)}, keep_empty=True)
    return d.join(s, "window_days").select(F.col("window_days").cast("int"), "deliver_count", "sort_count")


def _express(spark: SparkSession, root: str, as_of: dt.date, level: str) -> DataFrame:
    """Pickups (sender side), deliveries (receiver side) and sorts per ``level``.

    Pickups and deliveries come from one scan of the change log; the two
    trailing aggregates are combined per key with one drill-across.
    """
    key = f"{level}_id"
    field = "district" if level == "org" else level
    ev = lc.reached_many(spark, root, {"pickup": (lc.PAID, lc.PICKED_UP),
                                       "deliver": (lc.TRANSFERRED, lc.DELIVERED)},
                         ["amount", f"sender_{field}_id", f"receiver_{field}_id"])
    is_p = F.col("stage") == "pickup"
    ev = ev.select("day", "stage", F.col("after.amount").alias("amount"),
                   F.when(is_p, F.col(f"after.sender_{field}_id"))
                   .otherwise(F.col(f"after.receiver_{field}_id")).alias("_k"))
    sorts = lc.sorted_scans(spark, root).select("sort_day", "org_id")
    if level == "org":
        ev = lc.attach_station(ev, spark, root, "_k").drop("_k", "org_name")
    else:
        ev = ev.withColumn(key, F.col("_k").try_cast("bigint")).drop("_k")
        # Work that an organisation did before it was deleted still counts.
        orgs = lc.org_city_province(spark, root, deleted_too=True).select("org_id", key)
        sorts = sorts.join(orgs, "org_id").drop("org_id")
    w = trailing(ev, "day", as_of, REPORT_WINDOWS, [key], sums={"pickup_amount": F.when(is_p, F.col("amount"))},
                 counts={"pickup_count": is_p, "deliver_count": ~is_p})
    w = w.select("window_days", key,
                 F.when(F.col("pickup_count") > 0, F.col("pickup_count")).alias("pickup_count"), "pickup_amount",
                 F.when(F.col("deliver_count") > 0, F.col("deliver_count")).alias("deliver_count"))
    s = trailing(sorts, "sort_day", as_of, REPORT_WINDOWS, [key], counts={"sort_count": F.lit(True)})
    out = drill_across([w, s], ["window_days", key])
    return out.select(F.col("window_days").cast("int"), key, "pickup_count",
                      _dec(F.col("pickup_amount")).alias("pickup_amount"), "deliver_count", "sort_count")


def express_province_report(spark, root, as_of: dt.date = DEFAULT_RUN_DATE):
    """Pickups, deliveries and sorts per province for 1/7/30 days."""
    return _express(spark, root, as_of, "province")


def express_city_report(spark, root, as_of: dt.date = DEFAULT_RUN_DATE):
    """Pickups, deliveries and sorts per city for 1/7/30 days."""
    return _express(spark, root, as_of, "city")


def express_org_report(spark, root, as_of: dt.date = DEFAULT_RUN_DATE):
    """Pickups, deliveries and sorts per organisation for 1/7/30 days."""
    return _express(spark, root, as_of, "org")


# ---------------------------------------------------------------- further summaries

def org_delivered_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day deliveries per receiver station."""
    ev = lc.reached(spark, root, lc.TRANSFERRED, lc.DELIVERED, ["receiver_district_id"]).select(
        "day", F.col("after.receiver_district_id").alias("district"))
    ev = lc.attach_station(ev, spark, root, "district")
    out = trailing(ev, "day", as_of, LONG_WINDOWS, ["org_id"], counts={"deliver_count": F.lit(True)},
                   extras={"org_name": F.max("org_name")})
    return out.select(F.col("window_days").cast("int"), "org_id", "org_name", "deliver_count")


def org_sort_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day sorts per organisation with its city and province."""
    orgs = lc.org_city_province(spark, root)
    scans = lc.sorted_scans(spark, root).select("sort_day", "org_id").join(orgs, "org_id")
    out = trailing(scans, "sort_day", as_of, LONG_WINDOWS, ["org_id"], counts={"sort_count": F.lit(True)},
                   extras={"org_name": F.max("org_name"), "city_id": F.max("city_id"),
                           "province_id": F.max("province_id")})
    return out.select(F.col("window_days").cast("int"), "org_id", "org_name", "city_id", "province_id", "sort_count")


def transfer_to_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Waybills through transfer and their amount, from the first day up to the run date."""
    ev = lc.reached(spark, root, lc.DISPATCHED, lc.TRANSFERRED, ["amount"]).where(F.col("day") <= F.lit(as_of))
    return ev.agg(F.lit(as_of).alias("as_of_day"), F.count(F.lit(1)).alias("transfer_count_td"),
                  _dec(F.coalesce(F.sum("after.amount"), F.lit(0))).alias("transfer_amount_td"))


def trip_org_truck_type_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily finished trips, distance and time per origin organisation and truck type."""
    return (_trips_by_truck_type(spark, root).groupBy("finish_day", "start_org_id", "truck_model_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), _dec(F.sum("actual_distance")).alias("total_distance"),
                 F.sum("duration_sec").alias("total_seconds")))
