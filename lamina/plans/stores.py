"""Behaviour in stores: clicks, visits and attributed amounts per store and per item.

Each measure is summed per day first. Users count once per day, so the totals
of users are visitor-days. A user's day is one row before anything is summed
per store, so a busy store is combined before its rows are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE
from lamina.functions import local_day_of_instant, utc_wall_clock_to_instant
from lamina.operators.windows import in_window
from lamina.sources.tables import read_table

MEASURES = ("click_cnt", "click_uv", "visit_cnt", "visit_uv", "guide_pay_amt")
SPANS = {"day1": 1, "day7": 7, "day30": 30}
STORE_PAGES = ("home", "custom")
ITEM_PAGES = ("item",)


def store_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events whose item is known to the store, or that name no item; adds ``day`` and ``amount``.

    An item is known if one of the store's item pages carries it with a name.
    """
    events = (read_table(spark, root, "store_log").where("kind = 'event' and behavior_time is not null").distinct()
              .withColumn("day", local_day_of_instant(utc_wall_clock_to_instant(F.col("behavior_time"))))
              .withColumn("amount", F.greatest(F.coalesce("guide_pay_amount", F.lit(0)), F.lit(0))))
    known = (events.where("page_type = 'item' and item_id is not null and item_name is not null")
             .select("store_id", "item_id", F.lit(True).alias("known")).distinct())
    return (events.join(known, ["store_id", "item_id"], "left")
            .where("known or (item_id is null and item_name is null)").drop("known"))


def _user_days(events: DataFrame, keys: Sequence[str], visit_pages: Sequence[str]) -> DataFrame:
    """The measures of each user's day; visits count on ``visit_pages`` only."""
    visited = (F.col("behavior_type") == "visit") & F.col("page_type").isin(*visit_pages)
    name = F.when(F.col("store_name").isNotNull(), F.struct("behavior_time", "store_name"))
    known_user = F.col("user_id").isNotNull()
    return (events.groupBy(*keys, "day", "user_id")
            .agg(F.count_if(F.col("behavior_type") == "click").alias("click_cnt"),
                 F.count_if(visited).alias("visit_cnt"), F.sum("amount").alias("guide_pay_amt"), F.max(name).alias("name"))
            .withColumn("click_uv", (known_user & (F.col("click_cnt") > 0)).cast("long"))
            .withColumn("visit_uv", (known_user & (F.col("visit_cnt") > 0)).cast("long")))


def _totals(as_of: dt.date) -> list[Column]:
    """Sums of every measure over all days and over each span that ends on ``as_of``."""
    spans = {"total": F.lit(True), **{name: in_window(F.col("day"), as_of, n) for name, n in SPANS.items()}}
    return [F.sum(F.when(inside, F.col(m)).otherwise(0)).cast("decimal(20,2)" if m == "guide_pay_amt" else "long")
            .alias(f"{span}_{m}") for span, inside in spans.items() for m in MEASURES]


def store_indicators(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Clicks, clickers, visits, visitors and amount per store, in total and for 1, 7 and 30 days."""
    return _user_days(store_events(spark, root), ["store_id"], STORE_PAGES).groupBy("store_id").agg(
        F.max("name").getField("store_name").alias("store_name"), *_totals(as_of))


def item_indicators(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The same measures per store item, from item pages, with the item's percent of its store.

    The store's side of a percent covers the days on which the item has events.
    """
    events = store_events(spark, root)
    items = (_user_days(events.where("page_type = 'item' and item_id is not null"), ["store_id", "item_id"], ITEM_PAGES)
             .groupBy("store_id", "item_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    shared = {"click": "click_cnt", "visit": "visit_cnt", "pay": "guide_pay_amt"}
    stores = (_user_days(events, ["store_id"], STORE_PAGES).groupBy("store_id", "day")
              .agg(*[F.sum(m).alias(f"store_{name}") for name, m in shared.items()]))
    summed = items.join(stores, ["store_id", "day"]).groupBy("store_id", "item_id").agg(
        *_totals(as_of), *[F.sum(f"store_{name}").alias(f"store_{name}") for name in shared])
    for name, m in shared.items():
        part = F.try_divide(F.col(f"total_{m}").cast("decimal(24,2)") * 100, F.col(f"store_{name}").cast("decimal(24,2)"))
        summed = summed.withColumn(f"{name}_ratio", F.round(part, 2).cast("decimal(16,2)")).drop(f"store_{name}")
    return summed
