"""What members do apart from orders, and how products do in stores.

Reads ``retail_log`` (carts, favourites, coupons) and ``store_log`` (figures
per store, product and day). Both hold several kinds of rows and repeat some.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE
from lamina.functions.timecols import local_day_of_instant, utc_wall_clock_to_instant
from lamina.operators.ranking import top_k
from lamina.operators.windows import in_window
from lamina.plans import applog
from lamina.session import scratch_path
from lamina.sources.tables import read_dimension, read_table
from lamina.sources.writers import load_days

PERIODS = {"day": 1, "7d": 7, "30d": 30}


def _local_day(column: str) -> Column:
    return local_day_of_instant(utc_wall_clock_to_instant(F.col(column)))


def _latest_carts(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed version of each cart row: by change time, then ordered ones, then quantity."""
    version = F.struct("operate_time", "is_ordered", "sku_num", "user_id", "sku_id", "create_time")
    return (read_table(spark, root, "retail_log").where("kind = 'cart'")
            .groupBy("id").agg(F.max(version).alias("v")).select("id", "v.*"))


def user_cart_add_1d(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions and units per user and day, written to day partitions."""
    added = (_latest_carts(spark, root).groupBy(_local_day("create_time").alias("add_day"), "user_id")
             .agg(F.count("*").alias("add_count"), F.sum(F.coalesce("sku_num", F.lit(0))).alias("unit_count")))
    return load_days(added, scratch_path(spark, "user_cart_add_1d"), "add_day")


def sku_cart_top3_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The three skus of each category with the most units in open carts, ties kept."""
    units = (_latest_carts(spark, root).where("is_ordered = '0'").groupBy("sku_id")
             .agg(F.sum(F.coalesce("sku_num", F.lit(0))).alias("cart_units")))
    skus = read_dimension(spark, root, "skus").withColumnRenamed("id", "sku_id")
    return top_k(units.join(skus, "sku_id"), ["category3_id"], [F.desc("cart_units")], 3, name="sku_rank").select(
        "category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name",
        "sku_id", "sku_name", "cart_units", "sku_rank")


def sku_favor_top3_by_brand(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The three skus of each brand that most members marked as favourites on a day, ties kept."""
    counts = (read_table(spark, root, "retail_log")
              .where((F.col("kind") == "favourite") & (_local_day("create_time") == F.lit(as_of)))
              .select("sku_id", "id").distinct().groupBy("sku_id").agg(F.count("*").alias("favor_count")))
    skus = read_dimension(spark, root, "skus").withColumnRenamed("id", "sku_id")
    return top_k(counts.join(skus, "sku_id"), ["tm_id"], [F.desc("favor_count")], 3, name="sku_rank").select(
        "tm_id", "tm_name", "sku_id", "sku_name", "favor_count", "sku_rank")


def coupon_use_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Uses and users of each coupon on a day, with its benefit in words."""
    used = read_table(spark, root, "retail_log").where(
        (F.col("kind") == "coupon") & F.col("coupon_id").isNotNull() & (_local_day("used_time") == F.lit(as_of)))
    benefit = (F.when(F.col("coupon_type") == "3201", F.concat(
        F.lit("满"), F.col("condition_amount").cast("string"), F.lit("元减"), F.col("benefit_amount").cast("string"), F.lit("元")))
        .when(F.col("coupon_type") == "3202", F.concat(
            F.lit("满"), F.col("condition_num").cast("string"), F.lit("件打"), F.col("benefit_discount").cast("string"), F.lit(" 折")))
        .when(F.col("coupon_type") == "3203", F.concat(F.lit("减"), F.col("benefit_amount").cast("string"), F.lit("元"))))
    return (used.groupBy("coupon_id")
            .agg(F.max(F.struct("id", "coupon_name", "coupon_type", benefit.alias("benefit_rule"))).alias("last"),
                 F.countDistinct("id").alias("use_count"), F.countDistinct("user_id").alias("user_count"))
            .select("coupon_id", "last.coupon_name", "last.coupon_type", "last.benefit_rule", "use_count", "user_count"))


def _product_days(spark: SparkSession, root: str, kind: str, as_of: dt.date) -> DataFrame:
    """The distinct rows of a kind over the longest period, for known skus."""
    first = as_of - dt.timedelta(days=max(PERIODS.values()) - 1)
    skus = read_dimension(spark, root, "skus").select(F.col("id").alias("sku_id"), "sku_name")
    return (read_table(spark, root, "store_log")
            .where((F.col("kind") == kind) & F.col("stat_day").between(first.isoformat(), as_of.isoformat()))
            .distinct().drop("sku_name").join(skus, "sku_id"))


def _in_periods(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily rows once for each period that holds their day."""
    age = F.datediff(F.lit(as_of), F.col("stat_day").cast("date"))
    periods = F.array(*[F.when(age < n, F.lit(name)) for name, n in PERIODS.items()])
    return daily.withColumn("period", F.explode(F.array_compact(periods)))


def _from_zero(column: str) -> Column:
    return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0))


def product_terminal_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Visitors, views, cart additions, stay and bounce rate per product and terminal for 1, 7 and 30 days."""
    counts = {"visitor_count": "visitor_count", "detail_visitor_count": "detail_visitor_count", "view_count": "pv",
              "cart_add_count": "add_cart_count"}
    group = ["sku_id", "terminal_type", "sku_name"]
    daily = _product_days(spark, root, "traffic", as_of).groupBy(*group, "stat_day").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(name) for name, c in counts.items()],
        F.avg(_from_zero("avg_stay_time").cast("double")).alias("stay"),
        F.avg(F.least(_from_zero("bounce_rate"), F.lit(1)).cast("double")).alias("bounce"))
    return (_in_periods(daily, as_of).groupBy("period", *group)
            .agg(*[F.sum(name).alias(name) for name in counts], F.avg("stay").alias("avg_stay_seconds"),
                 F.avg("bounce").alias("avg_bounce_rate")))


def product_color_trade_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Amount, units and buyers per product and colour for 1, 7 and 30 days, with their share of the product."""
    group = ["sku_id", "color", "sku_name"]
    daily = _product_days(spark, root, "color", as_of).groupBy(*group, "stat_day").agg(
        F.sum(_from_zero("pay_amount")).alias("pay_amount"),
        F.sum(F.coalesce("pay_quantity", F.lit(0))).alias("pay_quantity"),
        F.sum(F.coalesce("pay_buyer_count", F.lit(0))).alias("buyer_count"))
    colors = _in_periods(daily, as_of).groupBy("period", *group).agg(
        *[F.sum(c).alias(c) for c in ("pay_amount", "pay_quantity", "buyer_count")])
    products = colors.groupBy("period", "sku_id").agg(
        F.sum("pay_amount").alias("all_amount"), F.sum("buyer_count").alias("all_buyers"))

    def percent(part: str, whole: str) -> Column:
        share = F.try_divide(F.col(part).cast("decimal(24,2)") * 100, F.col(whole).cast("decimal(24,2)"))
        return F.round(share, 2).cast("decimal(16,2)")

    return colors.join(products, ["period", "sku_id"]).select(
        "period", "sku_id", "color", "sku_name", F.col("pay_amount").cast("decimal(20,2)").alias("pay_amount"),
        percent("pay_amount", "all_amount").alias("amount_percent"), "pay_quantity", "buyer_count",
        percent("buyer_count", "all_buyers").alias("buyer_percent"))


def product_content_top50(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE, k: int = 50) -> DataFrame:
    """The ``k`` most clicked products of each content type for 1, 7 and 30 days, with saves and cart additions."""
    counts = {"click_count": "click_count", "collect_count": "collect_count", "cart_add_count": "add_cart_count"}
    group = ["content_type", "sku_id", "sku_name"]
    daily = _product_days(spark, root, "content", as_of).groupBy(*group, "stat_day").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(name) for name, c in counts.items()])
    summed = _in_periods(daily, as_of).groupBy("period", *group).agg(*[F.sum(name).alias(name) for name in counts])
    order = Window.partitionBy("period", "content_type").orderBy(F.desc("click_count"), "sku_id")
    return summed.withColumn("top_rank", F.row_number().over(order)).where(F.col("top_rank") <= k).select(
        "period", "content_type", "top_rank", "sku_id", "sku_name", *counts)


def product_channel_ratio(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Mean daily percent of a product's visitors that came through each channel, for 1, 7 and 30 days.

    A visitor who used two channels on a day counts in both, but once in the
    product's visitors: the day's first channel carries that count.
    """
    skus = read_dimension(spark, root, "skus").select(F.col("id").alias("sku_id"))
    seen = (applog.page_views(spark, root, distinct_lines=False)
            .where(in_window(F.col("view_day"), as_of, max(PERIODS.values()))
                   & (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")
                   & F.col("mid").isNotNull() & F.col("channel").isNotNull())
            .select(F.col("view_day").alias("stat_day"), F.col("item").try_cast("bigint").alias("sku_id"), "mid", "channel")
            .distinct().join(skus, "sku_id"))
    first = F.row_number().over(Window.partitionBy("stat_day", "sku_id", "mid").orderBy("channel")) == 1
    daily = seen.withColumn("first", first).groupBy("stat_day", "sku_id", "channel").agg(
        F.count("*").alias("visitors"), F.count_if("first").alias("firsts"))
    share = F.col("visitors") / F.sum("firsts").over(Window.partitionBy("stat_day", "sku_id"))
    return (_in_periods(daily.withColumn("share", share), as_of).groupBy("period", "sku_id", "channel")
            .agg((F.avg("share") * 100).alias("visitor_ratio")))
