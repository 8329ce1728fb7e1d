"""Who searches, visits and buys: facts that join app views and orders with members and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE
from lamina.functions import epoch_days_to_date, local_day_of_instant
from lamina.operators.changes import delete_then_update_create_read, live_state
from lamina.operators.cleaning import classify
from lamina.operators.ranking import lead_across_days
from lamina.operators.windows import in_window
from lamina.plans import applog
from lamina.plans.members import member_changes
from lamina.plans.retail import AGE_BANDS, OLDEST_BAND, order_headers
from lamina.session import scratch_path
from lamina.sources.tables import read_dimension, read_table
from lamina.sources.writers import load_days


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _members(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Current members: user_id, ``fields``, and the city where each lives now."""
    state = live_state(member_changes(spark, root), delete_then_update_create_read(), key_name="user_id", fields=fields)
    cities = (read_table(spark, root, "retail_log").where("kind = 'city'").groupBy("user_id")
              .agg(F.max(F.struct("create_time", "city_id", "city_tier")).alias("home")))
    return (state.select("user_id", *[F.col(f"after.{f}").alias(f) for f in fields]).join(cities, "user_id", "left")
            .select("user_id", *fields, "home.city_id", "home.city_tier"))


def search_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per search, with the product that the session opened right after it.

    Rows are written to day partitions. Views without a session follow nothing;
    each is a session of its own here, so that they don't meet in one task.
    """
    views = applog.page_views(spark, root).withColumn(
        "visit", F.coalesce("session_id", F.xxhash64("line").cast("string")))
    after = lead_across_days(views, ["visit"], "view_day", ["ts", "line"], ["page_id", "item_type", "item"])
    clicked = F.when(F.col("session_id").isNotNull() & (F.col("next_page_id") == "good_detail")
                     & (F.col("next_item_type") == "sku_id"), F.col("next_item").try_cast("bigint"))
    searches = (after.where(F.col("item_type") == "keyword").withColumn("keyword", F.lower(_trimmed(F.col("item"))))
                .where("keyword != ''").withColumn("clicked_sku_id", clicked))
    skus = read_dimension(spark, root, "skus").select(
        F.col("id").alias("clicked_sku_id"), "category3_id", "category3_name", "tm_id", "tm_name")
    rows = searches.join(skus, "clicked_sku_id", "left").select(
        "session_id", "mid", F.col("user_id").try_cast("bigint").alias("user_id"), "keyword",
        F.col("view_time").alias("search_time"), F.col("view_day").alias("search_day"), "clicked_sku_id",
        "category3_id", "category3_name", "tm_id", "tm_name")
    return load_days(rows, scratch_path(spark, "search_facts"), "search_day")


def order_line_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its order, the buyer's profile and city, and the product; written to day partitions.

    Lines whose order, buyer or product is unknown are left out.
    """
    lines = read_table(spark, root, "trade_lines").distinct().select(
        F.col("id").alias("line_id"), "order_id", "sku_id", "sku_num", "order_price",
        F.col("split_total_amount").alias("pay_amount"))
    orders = order_headers(spark, root).select(
        F.col("id").alias("order_id"), "user_id", "order_time", local_day_of_instant(F.col("order_time")).alias("order_day"),
        "pay_time", "payment_status")
    skus = read_dimension(spark, root, "skus").select(
        F.col("id").alias("sku_id"), "sku_name", "category3_id", "category3_name", "tm_id", "tm_name")
    buyers = _members(spark, root, ["gender", "user_level"])
    rows = lines.join(orders, "order_id").join(buyers, "user_id").join(skus, "sku_id").select(
        "line_id", "order_id", "user_id", "order_time", "order_day", "pay_time", "payment_status", "gender", "user_level",
        "city_id", "sku_id", "sku_name", "category3_id", "category3_name", "tm_id", "tm_name", "sku_num", "order_price",
        "pay_amount")
    return load_days(rows, scratch_path(spark, "order_line_wide"), "order_day")


def user_crowd_visit_ratio(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE, days: int = 30) -> DataFrame:
    """Members' page views by age group, gender and city tier, with visitors and the share of all these views."""
    age = F.floor(F.months_between(F.lit(as_of), epoch_days_to_date(F.col("birthday"))) / 12)
    gender = F.when(_trimmed(F.col("gender")) != "", F.col("gender"))
    members = _members(spark, root, ["birthday", "gender"]).select(
        F.col("user_id").cast("string").alias("user_id"),
        classify([(age.isNull(), "unknown"), *[(age <= top, band) for top, band in AGE_BANDS]], OLDEST_BAND).alias("age_group"),
        F.coalesce(gender, F.lit("unknown")).alias("gender"), F.coalesce("city_tier", F.lit("other")).alias("city_level"))
    visits = (applog.page_views(spark, root).where(in_window(F.col("view_day"), as_of, days) & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count("*").alias("n")))
    groups = visits.join(members, "user_id").groupBy("age_group", "gender", "city_level").agg(
        F.sum("n").alias("visit_count"), F.count("*").alias("visitor_count"))
    # One row per group of people, so a window over all of them is small.
    return groups.withColumn("visit_ratio", F.col("visit_count") / F.sum("visit_count").over(Window.partitionBy()))


def merge_visitors(known: DataFrame, seen: DataFrame) -> DataFrame:
    """``known`` visitors with their keys, and those only in ``seen`` with unused ones.

    New keys lie above all known ones and have gaps, so that every task can
    give keys without asking another. The earlier first_seen_time stays. Write
    the result before using it: computing it again can deal other new keys.
    """
    top = known.agg(F.max("visitor_key")).first()[0] or 0
    both = known.unionByName(seen.withColumn("visitor_key", F.lit(None).cast("bigint"))).groupBy("visitor_id").agg(
        F.max("visitor_key").alias("visitor_key"), F.min("first_seen_time").alias("first_seen_time"))
    return both.withColumn("visitor_key", F.coalesce("visitor_key", F.lit(top + 1) + F.monotonically_increasing_id()))


def visitor_dim(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """All visitors of the app with a stable key and the time first seen.

    ``stored`` is the folder of the last load, whose keys stay. The result is
    written to a new folder; its files name it for the next load.
    """
    seen = (applog.page_views(spark, root, distinct_lines=False).where("mid is not null")
            .groupBy(F.col("mid").alias("visitor_id")).agg(F.min("view_time").alias("first_seen_time")))
    schema = "visitor_id string, visitor_key bigint, first_seen_time timestamp"
    known = spark.read.schema(schema).parquet(stored) if stored else spark.createDataFrame([], schema)
    path = scratch_path(spark, "visitor_dim")
    merge_visitors(known, seen).write.parquet(path)
    return spark.read.parquet(path)
