"""Warehouse patterns on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from lamina.operators.aggregates import allocate, numbered_steps, rollup_once, session_bounce, share, with_subtotal
from lamina.operators.cleaning import clamp, classify, date_keys, fill_defaults, reset_outside
from lamina.operators.history import milestone_backfill, scd2_init
from lamina.operators.quality import check, duplicate_keys, orphans


def test_cleaning_expressions(spark):
    df = spark.createDataFrame([(5, 1.7), (None, -0.2), (40, None)], "age int, rate double")
    out = df.select(
        classify([(F.col("age") < 18, "minor"), (F.col("age") < 36, "young")], "other").alias("band"),
        clamp(F.col("rate"), 0.0, 1.0).alias("c"), reset_outside(F.col("rate"), 0.0, 1.0).alias("r")).collect()
    assert [tuple(r) for r in out] == [("minor", 1.0, 0.0), ("other", 0.0, 0.0), ("other", 0.0, 0.0)]
    filled = fill_defaults(df, {"age": 0, "rate": 0.0}).collect()
    assert [tuple(r) for r in filled] == [(5, 1.7), (0, -0.2), (40, 0.0)]
    day, key = date_keys(F.lit(dt.datetime(2024, 3, 5, 23, 0)))
    assert tuple(spark.range(1).select(day, key).first()) == (dt.date(2024, 3, 5), 20240305)


def test_check_counts_each_rule_with_zeros(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c")], "id int, v string")
    got = {r[0]: r[1] for r in check(df, {"id_null": F.col("id").isNull(), "v_null": F.col("v").isNull(),
                                         "id_negative": F.col("id") < 0}).collect()}
    assert got == {"id_null": 1, "v_null": 1, "id_negative": 0}
    assert duplicate_keys(df, ["id"], "dup").first()["violations"] == 1
    parents = spark.createDataFrame([(1,)], "pid int")
    assert orphans(df, F.col("id"), parents, "pid", "orphan").first()["violations"] == 3


def test_rollup_once_takes_header_amount_once(spark):
    lines = spark.createDataFrame([(1, "x", 10.0), (1, "x", 10.0), (1, "y", 10.0), (2, "x", 5.0)],
                                  "order_id int, type string, amount double")
    got = sorted(tuple(r) for r in rollup_once(lines, "order_id", ["type"], "amount").collect())
    assert got == [("x", 2, 15.0), ("y", 1, 10.0)]


def test_with_subtotal_separates_null_device_from_all_devices(spark):
    df = spark.createDataFrame([("p", "ios", 1), ("p", None, 2), ("p", "android", 3)], "page string, device string, n int")
    got = sorted((r["device"] or "-", r["is_subtotal"], r["n"]) for r in
                 with_subtotal(df, ["page"], "device", [F.sum("n").alias("n")]).collect())
    assert got == [("-", False, 2), ("-", True, 6), ("android", False, 3), ("ios", False, 1)]


def test_allocate_conserves_split_measures(spark):
    trips = spark.createDataFrame([(1, 10, None, 100.0, 1), (2, 10, 11, 50.0, 1)], "id int, d1 int, d2 int, km double, trips int")
    out = allocate(trips, ["d1", "d2"], ["km"], "driver")
    assert sorted((r["driver"], r["km"], r["trips"]) for r in out.collect()) == [(10, 25.0, 1), (10, 100.0, 1), (11, 25.0, 1)]
    assert out.agg(F.sum("km")).first()[0] == 150.0


def test_share_of_partition_and_grand_total(spark):
    df = spark.createDataFrame([("m1", "a", 1), ("m1", "b", 3), ("m2", "a", 2)], "month string, ch string, n int")
    per = sorted((r["month"], r["ch"], float(r["s"])) for r in share(df, "n", ["month"], "s").collect())
    assert per == [("m1", "a", 0.25), ("m1", "b", 0.75), ("m2", "a", 1.0)]
    grand = sorted(float(r["s"]) for r in share(df, "n", [], "s").collect())
    assert grand == [0.1667, 0.3333, 0.5]


def test_session_bounce_and_steps(spark):
    s = spark.createDataFrame([("web", 1), ("web", 3), ("app", 1)], "ch string, page_count int")
    got = sorted((r["ch"], r["sessions"], r["bounces"], float(r["bounce_rate"])) for r in session_bounce(s, ["ch"]).collect())
    assert got == [("app", 1, 1, 1.0), ("web", 2, 1, 0.5)]
    v = spark.createDataFrame([("s", 3, "b"), ("s", 1, "a")], "sid string, ts int, page string")
    assert [r["step"] for r in numbered_steps(v, ["sid"], [F.col("ts")]).orderBy("ts").collect()] == [1, 2]


def test_history_init_and_milestone_backfill(spark):
    snap = spark.createDataFrame([(1, "60010", "t1"), (2, "60030", "t2"), (3, "60999", "t3"), (4, "60080", "t4")],
                                 "id int, status string, update_time string")
    init = scd2_init(snap, dt.date(2024, 3, 1)).first()
    assert (init["start_date"], init["end_date"]) == (dt.date(2024, 3, 1), dt.date(9999, 12, 31))
    order = ["60010", "60020", "60030", "60040", "60050", "60060", "60070", "60080"]
    got = milestone_backfill(snap, "status", order, "60020", ["60999"], F.col("update_time"))
    assert sorted((r["id"], r["event_time"]) for r in got.collect()) == [(2, "t2"), (4, "t4")]
