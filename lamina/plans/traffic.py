"""In-app navigation and page engagement reports over the app log.

A visitor is a device (``common.mid``); a device type is the first word of
the operating system. Report periods end on the run date: the day, 7 and 30
days, and the month to date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE
from lamina.operators.windows import assign_periods, in_window, periods
from lamina.plans import applog

D16 = "decimal(16,2)"


def pct(num, den, scale: int = 2, out: str = D16):
    """num × 100 / den rounded half up; NULL when den is 0."""
    return F.round(F.try_divide((num * 100).cast("decimal(30,6)"), den.cast("decimal(30,0)")), scale).cast(out)


def mean_seconds(ms_sum, n):
    """Mean of millisecond values in seconds, rounded half up to 2 places."""
    return F.round(F.try_divide(ms_sum.cast("decimal(30,3)") / 1000, n.cast("decimal(30,0)")), 2).cast(D16)


def _device_scopes(views: DataFrame) -> DataFrame:
    """Each view twice: once for its device and once for all devices.

    ``scope`` is a non-null join key: the device type, or ``*`` for the
    all-devices copy, whose ``device`` is NULL.
    """
    return (views.withColumn("all_devices", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("scope", F.when(F.col("all_devices"), F.lit("*"))
                        .otherwise(F.concat(F.lit("d:"), F.coalesce(F.col("device"), F.lit("")))))
            .withColumn("device", F.when(~F.col("all_devices"), F.col("device"))))


def page_report_by_device(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per period, page and device (and all devices): views, visitors, stay, entries and bounce.

    A visitor bounces on a page when all their views in the period (within
    the device for split rows) are of one page. Views are first reduced to
    one row per (day, device, visitor, page); only that reduced table is fanned
    out to the periods and device scopes, so no view is copied before the
    first aggregation and a hot device is combined map-side.
    """
    lo = min(p[1] for p in periods(as_of))
    daily = (applog.page_views(spark, root).where(in_window_range(F.col("view_day"), lo, as_of))
             .groupBy("view_day", "device", "mid", "page_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("during_time").alias("ms"),
                  F.count("during_time").alias("n_ms"),
                  F.count_if(F.col("last_page_id").isNull()).alias("entries")))
    v = _device_scopes(assign_periods(daily, "view_day", as_of))
    keys = ["period", "scope", "mid"]
    per_visitor = (v.groupBy(*keys, "page_id", "period_start", "period_end", "device")
                   .agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"), F.sum("n_ms").alias("n_ms"),
                        F.sum("entries").alias("entries")))
    single = per_visitor.groupBy(*keys).agg((F.count(F.lit(1)) == 1).alias("single"))
    out = (per_visitor.join(single, keys)
           .groupBy("period", "scope", "page_id", "period_start", "period_end", "device")
           .agg(F.sum("n").alias("view_count"), F.count(F.lit(1)).alias("visitor_count"),
                F.sum("ms").alias("ms"), F.sum("n_ms").alias("n_ms"), F.sum("entries").alias("entry_count"),
                F.count_if("single").alias("bouncers")))
    return out.select(
        "period", "page_id", "device", "period_start", "period_end", "view_count", "visitor_count",
        mean_seconds(F.col("ms"), F.col("n_ms")).alias("avg_stay_seconds"),
        "entry_count", pct(F.col("entry_count"), F.col("view_count")).alias("entry_rate"),
        pct(F.col("bouncers"), F.col("visitor_count")).alias("bounce_rate"))


def in_window_range(day, lo: dt.date, hi: dt.date):
    return (day >= F.lit(lo)) & (day <= F.lit(hi))


def next_view_times(views: DataFrame) -> DataFrame:
    """Per (visitor, view time): the visitor's next strictly later view time.

    The ordering window is split by day, so a device with a large share of
    all views (a shared kiosk) is spread over many tasks; the last time of a
    day is linked to the first time of the visitor's next active day through
    a per-day table with one row per visitor and day.
    """
    times = views.select("mid", "view_day", "ts").distinct()
    w_day = Window.partitionBy("mid", "view_day").orderBy("ts")
    within = times.withColumn("next_ts", F.lead("ts").over(w_day))
    days = times.groupBy("mid", "view_day").agg(F.min("ts").alias("day_first"))
    w_mid = Window.partitionBy("mid").orderBy("view_day")
    days = days.withColumn("next_day_first", F.lead("day_first").over(w_mid)).drop("day_first")
    return (within.join(days, ["mid", "view_day"])
            .select("mid", "ts", F.coalesce("next_ts", "next_day_first").alias("next_ts")))


def page_transitions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per period, page-to-next-page transitions with counts, percent and mean gap.

    Every period ends on the run date, so a view's next view within a period
    is its next view among all views up to the run date: transitions are
    found once over the widest period, summed per day, and only the per-day
    totals are assigned to periods. The percent divides by the number of
    (visitor, page) pairs of the period that have a later view in it.
    """
    lo = min(p[1] for p in periods(as_of))
    v = (applog.page_views(spark, root).where(in_window_range(F.col("view_day"), lo, as_of))
         .select("mid", "view_day", "ts", "page_id"))
    nxt = next_view_times(v).where(F.col("next_ts").isNotNull())
    dst = v.select("mid", F.col("ts").alias("next_ts"), F.col("page_id").alias("to_page"))
    daily = (v.join(nxt, ["mid", "ts"]).join(dst, ["mid", "next_ts"])
             .groupBy("view_day", F.col("page_id").alias("from_page"), "to_page")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("next_ts") - F.col("ts")).alias("gap_ms")))
    per = (assign_periods(daily, "view_day", as_of)
           .groupBy("period", "from_page", "to_page")
           .agg(F.sum("n").alias("transition_count"), F.sum("gap_ms").alias("gap_ms")))
    last = v.groupBy("mid").agg(F.max("ts").alias("last_ts"))
    pair_day = (v.join(last, "mid").where(F.col("ts") < F.col("last_ts"))
                .groupBy("mid", "page_id").agg(F.max("view_day").alias("d")))
    p = (assign_periods(pair_day, "d", as_of).groupBy("period").agg(F.count(F.lit(1)).alias("P")))
    return (per.join(p, "period")
            .select("period", "from_page", "to_page", "transition_count",
                    mean_seconds(F.col("gap_ms"), F.col("transition_count")).alias("avg_gap_seconds"),
                    pct(F.col("transition_count"), F.col("P")).alias("transition_pct")))


def referrer_top20(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE,
                   device: str | None = None, k: int = 20) -> DataFrame:
    """Per period and page, the top ``k`` referring pages with counts and share.

    Referred views are counted per day first; only the daily counts are
    assigned to the overlapping periods.
    """
    v = applog.page_views(spark, root).where(F.col("last_page_id").isNotNull())
    if device is not None:
        v = v.where(F.col("device") == device)
    daily = (v.groupBy("view_day", "page_id", F.col("last_page_id").alias("referrer"))
             .agg(F.count(F.lit(1)).alias("n")))
    per = (assign_periods(daily, "view_day", as_of)
           .groupBy("period", "page_id", "referrer").agg(F.sum("n").alias("refer_count")))
    page_w = Window.partitionBy("period", "page_id")
    ranked = (per.withColumn("total", F.sum("refer_count").over(page_w))
              .withColumn("refer_rank", F.row_number().over(
                  page_w.orderBy(F.col("refer_count").desc(), F.col("referrer").asc())).cast("int"))
              .where(F.col("refer_rank") <= k))
    return ranked.select("period", "page_id", "referrer", "refer_count", "refer_rank",
                         pct(F.col("refer_count"), F.col("total")).alias("refer_pct"))


def user_path_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per visitor and device: views, first and last page by time, total stay."""
    v = applog.page_views(spark, root)
    return (v.groupBy("view_day", "mid", "device")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.min(F.struct("ts", "line", "page_id")).getField("page_id").alias("first_page"),
                 F.max(F.struct("ts", "line", "page_id")).getField("page_id").alias("last_page"),
                 (F.sum(F.coalesce(F.col("during_time"), F.lit(0))).cast("decimal(24,0)") / 1000)
                 .cast("decimal(20,3)").alias("total_stay_seconds")))


def daily_page_summary(views: DataFrame) -> DataFrame:
    """Per (view_day, page, device) and per (view_day, page) for all devices.

    Views are first reduced to one row per (day, page, device, visitor); only
    those rows are copied into the device and all-devices scopes.
    """
    per_visitor = (views.groupBy("view_day", "page_id", "device", "mid")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("during_time").alias("ms"),
                        F.count("during_time").alias("n_ms"),
                        F.count_if(F.col("last_page_id").isNull()).alias("entries")))
    v = _device_scopes(per_visitor)
    return (v.groupBy("view_day", "page_id", "scope", "device", "mid")
            .agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"), F.sum("n_ms").alias("n_ms"),
                 F.sum("entries").alias("entries"))
            .groupBy("view_day", "page_id", "scope", "device")
            .agg(F.sum("n").alias("view_count"), F.count("mid").alias("visitor_count"),
                 mean_seconds(F.sum("ms"), F.sum("n_ms")).alias("avg_stay_seconds"),
                 F.sum("entries").alias("entry_count"))
            .drop("scope"))


def visitor_bounce(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per page over the last seven days: share of its visitors who saw no other page."""
    v = applog.page_views(spark, root, distinct_lines=False).where(in_window(F.col("view_day"), as_of, 7))
    per_mid = v.groupBy("mid").agg((F.min("page_id") == F.max("page_id")).alias("single"))
    pages = v.select("page_id", "mid").distinct().join(per_mid, "mid")
    return (pages.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("visitor_count"), F.count_if("single").alias("single_page_visitors"))
            .withColumn("bounce_pct", pct(F.col("single_page_visitors"), F.col("visitor_count"))))


def calendar_dim(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    """Calendar dimension over ``years`` whole years from the earliest landing year of trips."""
    from lamina.sources.tables import read_table
    first = read_table(spark, root, "trips").agg(
        F.min(F.col("dt").try_cast("date")).alias("d"))
    y = F.year("d")
    days = first.select(F.explode(F.sequence(F.make_date(y, F.lit(1), F.lit(1)),
                                             F.make_date(y + years - 1, F.lit(12), F.lit(31)))).alias("day"))
    return days.select(
        "day", F.date_format("day", "yyyyMMdd").cast("int").alias("day_id"),
        F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"), F.weekofyear("day").alias("iso_week"),
        F.extract(F.lit("YEAROFWEEK"), F.col("day")).cast("int").alias("iso_week_year"),
        F.dayofweek("day").alias("day_of_week"),
        F.dayofweek("day").isin(1, 7).alias("is_weekend"))


def page_members(spark: SparkSession, root: str) -> DataFrame:
    """Each page seen in the app log with its first-seen time and view count."""
    return (applog.page_views(spark, root).groupBy("page_id")
            .agg(F.min("view_time").alias("first_seen_time"), F.count(F.lit(1)).alias("view_count")))


def assign_surrogate_keys(existing: DataFrame, members: DataFrame, natural: str, key: str) -> DataFrame:
    """Stable surrogate keys: existing keys stay; new members get keys above the maximum.

    New members are numbered in ascending binary order of the natural key.
    The numbering window runs over new members only (one row per member),
    offset by the current maximum read from the existing table.
    """
    fresh = members.join(existing.select(natural), natural, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = (fresh.join(F.broadcast(top), how="left")
                .withColumn(key, (F.col("_top") + F.row_number().over(Window.orderBy(natural))).cast("bigint"))
                .drop("_top"))
    return existing.unionByName(numbered.select(existing.columns))


def page_dim_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every page with a stable surrogate key and first-seen time."""
    members = page_members(spark, root)
    empty = spark.createDataFrame([], "page_id string, page_key bigint, first_seen_time timestamp, view_count bigint")
    return assign_surrogate_keys(empty, members, "page_id", "page_key")


def approx_page_visitors(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Approximate distinct devices per day and page.

    One sketch of 2^``precision`` registers serves every group. It counts small
    groups almost exactly; large ones have a standard error below 1%.
    """
    visitors = F.hll_sketch_estimate(F.hll_sketch_agg("mid", precision))
    return (applog.page_views(spark, root).groupBy("view_day", "page_id")
            .agg(F.count(F.lit(1)).alias("view_count"), visitors.cast("double").alias("approx_visitor_count")))


def approx_stay_quantiles(spark: SparkSession, root: str, accuracy: int = 1_000_000) -> DataFrame:
    """Approximate median and 90th percentile of dwell time per page."""
    v = applog.page_views(spark, root).where(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9], accuracy)
    return (v.groupBy("page_id").agg(F.count(F.lit(1)).alias("view_count"), q.alias("q"))
            .select("page_id", "view_count", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms")))


SUMMARY_SCHEMA = ("view_day date, page_id string, device string, view_count bigint, "
                  "visitor_count bigint, avg_stay_seconds decimal(16,2), entry_count bigint")
DEFAULT_SUMMARY_BATCHES = ((dt.date(2024, 3, 1), dt.date(2024, 4, 1)), (dt.date(2024, 3, 25), None))


def upsert_page_summary(spark: SparkSession, path: str, views: DataFrame, landed_from: dt.date,
                        landed_to: dt.date | None, staging: str) -> None:
    """Recompute the summary for every view day touched by one landing batch and upsert it.

    The batch is the views landed on days [landed_from, landed_to] (open
    ended when ``landed_to`` is None, so late landings are included); the
    days they touch are recomputed from all views, so overlapping or
    repeated batches converge on the same table. Keys match null-safely and
    only the touched day partitions are rewritten.
    """
    from lamina.sources.writers import upsert_partitions
    lo, hi = landed_from.isoformat(), landed_to.isoformat() if landed_to else None
    landed = F.exists("landing_days", lambda d: (d >= F.lit(lo)) & (d <= F.lit(hi)) if hi else d >= F.lit(lo))
    touched = views.where(landed).select("view_day").distinct()
    rows = daily_page_summary(views.join(touched, "view_day", "left_semi"))
    upsert_partitions(spark, path, rows, ["view_day", "page_id", "device"], "view_day", staging)


def read_page_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*[f.split()[0] for f in SUMMARY_SCHEMA.split(", ")])


def page_summary_upsert(spark: SparkSession, root: str,
                        batches=DEFAULT_SUMMARY_BATCHES) -> DataFrame:
    """Daily page summary maintained by null-safe upserts of overlapping landing batches."""
    from lamina.session import scratch_path
    from lamina.sources.tables import read_table
    from lamina.sources.writers import load_days
    work = scratch_path(spark, "page_summary")
    # Every batch reads the views several times, but the log is parsed only once.
    views = applog.page_views_from(read_table(spark, root, "app_log"), landing_days=True).select(
        "view_day", "page_id", "device", "mid", "during_time", "last_page_id", "landing_days")
    views = load_days(views, f"{work}/views", "view_day")
    for i, (lo, hi) in enumerate(batches):
        upsert_page_summary(spark, f"{work}/summary", views, lo, hi, f"{work}/staging-{i}")
    return read_page_summary(spark, f"{work}/summary")
