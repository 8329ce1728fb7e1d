"""Daily loads of the retail facts.

Order lines are facts only once their order's header is known, and a header can
change later. They wait in a journal, and a load works out anew the lines of the
orders that it says something about. Carts, favourites, coupon uses and page views
stand for themselves: each landing day has its own folder below every event day it
brings rows for, so that a load never reads or rewrites earlier ones.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions import local_day_of_instant, utc_wall_clock_to_instant
from lamina.plans.applog import VIEW_COLUMNS, malformed_from, page_views_from
from lamina.plans.logistics_loads import fact_counts, landing_days, tables_by_day
from lamina.plans.retail import PAYMENT_OK, lines_of_orders, order_headers_from
from lamina.session import scratch_path
from lamina.sources.keyed import Journal, replace_keys, run_together
from lamina.sources.tables import read_table
from lamina.sources.writers import write_partition, write_partitions

SOURCES = {"trade_orders": "ds", "trade_lines": "ds", "retail_log": "ds", "app_log": "dt"}
#: Facts of the member log, by the kind of row and the column that holds their time.
ACTION_FACTS = {"cart_add": ("cart", "create_time"), "favourite": ("favourite", "create_time"),
                "coupon_use": ("coupon", "used_time")}


def _local_day(column: str) -> Column:
    return local_day_of_instant(utc_wall_clock_to_instant(F.col(column)))


def _load_orders(spark: SparkSession, store: str, day: str, headers: DataFrame, lines: DataFrame) -> None:
    """Bring the order lines and paid lines of the orders with landed headers or lines up to date."""
    journal = Journal(spark, f"{store}/journal", day, {"headers": headers, "lines": lines})
    orders = journal.landed("headers").select(F.col("id").alias("order_id")).unionByName(
        journal.landed("lines").select("order_id"))
    versions = journal.read("headers").withColumnRenamed("id", "order_id").join(orders, "order_id", "left_semi")
    # Any day on which a version of the header was paid can hold paid lines.
    paid_days = versions.groupBy("order_id").agg(F.collect_set(_local_day("callback_time")).alias("paid_days"))
    waiting = journal.read("lines").drop("ds").distinct().join(paid_days, "order_id")
    lines = lines_of_orders(waiting, order_headers_from(versions.withColumnRenamed("order_id", "id")))
    paid = F.when((F.col("payment_status") == PAYMENT_OK), local_day_of_instant(F.col("header_pay_time")))
    events = F.array(*[F.struct(F.lit(fact).alias("fact"), day.alias("event_day"), days.alias("days")) for fact, day, days in (
        ("order_line", F.col("order_day"), F.array("order_day")), ("paid_line", paid, F.col("paid_days")))])
    facts = lines.select(
        F.inline(events), "order_id", "id", "user_id", "province_id", "sku_id", "activity_id", "coupon_id", "payment_type",
        "order_time", F.col("header_pay_time").alias("pay_time"), "sku_num", "original_amount", "activity_amount", "coupon_amount",
        "final_amount")
    replace_keys(f"{store}/orders", facts, ["order_id"], "event_day", scratch_path(spark, "retail-fact-staging"))


def _load_actions(store: str, day: str, log: DataFrame) -> None:
    """Write the landed carts, favourites and coupon uses below their event days."""
    times = F.coalesce(*[F.when(F.col("kind") == kind, F.struct(F.lit(fact).alias("fact"), F.col(time).alias("time")))
                         for fact, (kind, time) in ACTION_FACTS.items()])
    rows = (log.withColumn("event", times).where("event.time is not null").select(
        "event.fact", _local_day("event.time").alias("event_day"), F.lit(day).alias("landing_day"), "id", "user_id", "sku_id",
        "sku_num", "coupon_id", "order_id", "create_time", "operate_time", "used_time").distinct())
    write_partitions(rows, f"{store}/actions", "event_day", "landing_day")


def _load_views(store: str, day: str, lines: DataFrame) -> None:
    """Write the landed page views below their event days, and set lines aside that aren't JSON."""
    views = page_views_from(lines, distinct_lines=False).withColumn("id", F.sha2("line", 256)).dropDuplicates(["id"])
    write_partitions(views.select("id", *VIEW_COLUMNS, F.lit(day).alias("landing_day")), f"{store}/page_views",
                     "view_day", "landing_day")
    write_partition(malformed_from(lines), f"{store}/rejected_lines", "landing_day", day)


def load_landing_day(spark: SparkSession, root: str, store: str, day: str, tables: dict[str, DataFrame] | None = None) -> None:
    """Load what landed on ``day`` (yyyy-MM-dd) into the tables below the folder ``store``.

    Days can be loaded in any order and again: the tables always hold what all days
    loaded so far say. Lines whose order has no header yet stay in the journal. The
    landed rows come from ``tables`` if given, else from the tables below ``root``.
    """
    tables = tables or {name: read_table(spark, root, name) for name in SOURCES}
    landed = {name: tables[name].where(F.col(column) == day) for name, column in SOURCES.items()}
    run_together(partial(_load_orders, spark, store, day, landed["trade_orders"], landed["trade_lines"]),
                 partial(_load_actions, store, day, landed["retail_log"]), partial(_load_views, store, day, landed["app_log"]))


def landed_page_views(spark: SparkSession, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """The loaded page views from ``first`` to ``last``, each once; other days aren't read."""
    days = F.col("view_day").between(first, last)
    return spark.read.parquet(f"{store}/page_views").where(days).dropDuplicates(["view_day", "id"])


def retail_facts(spark: SparkSession, store: str) -> DataFrame:
    """(fact, event_day, id) of all loaded facts; an id that landed on several days is there for each."""
    orders, actions = (spark.read.parquet(f"{store}/{name}").select("fact", "event_day", F.col("id").cast("string").alias("id"))
                       for name in ("orders", "actions"))
    views = spark.read.parquet(f"{store}/page_views").select(
        F.lit("page_view").alias("fact"), F.col("view_day").alias("event_day"), "id")
    return orders.unionByName(actions).unionByName(views)


#: What ``retail_fact_load`` returns, stated over the whole landed tables.
FACT_COUNTS_SQL = """with h as (select * from trade_orders qualify row_number() over (partition by id order by operate_time desc nulls last, ds desc)=1),
l as (select l.id, l.create_time, h.payment_status, h.callback_time from trade_lines l join h on h.id=l.order_id),
p as (select log, try_cast(json_extract_string(log,'$.ts') as bigint) ts from app_log where json_valid(log) and json_extract_string(log,'$.page.page_id') is not null),
u as (select 'order_line' fact, create_time t, cast(id as varchar) id from l
 union all select 'paid_line', callback_time, cast(id as varchar) from l where payment_status='1602' and callback_time is not null
 union all select 'cart_add', create_time, cast(id as varchar) from retail_log where kind='cart'
 union all select 'favourite', create_time, cast(id as varchar) from retail_log where kind='favourite'
 union all select 'coupon_use', used_time, cast(id as varchar) from retail_log where kind='coupon' and used_time is not null
 union all select 'page_view', cast(epoch_ms(ts) as timestamp), log from p)
select fact, cast(t + interval 8 hour as date) event_day, count(distinct id) row_count from u group by all
"""


def retail_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the facts from nothing, one landing day after another, and count what each event day finally holds."""
    store = scratch_path(spark, "retail_fact_load")
    tables = tables_by_day(spark, root, f"{store}/landed", SOURCES)
    for day in landing_days(spark, root, SOURCES):
        load_landing_day(spark, root, store, day, tables)
    return fact_counts(retail_facts(spark, store))
