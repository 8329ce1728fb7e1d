"""Keyed merges, history, incremental totals and sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lamina.plans import logistics_reports, members, retail, traffic
from lamina.plans.members import member_changes, merge_landed_changes
from lamina.sources import html, sync
from lamina.sources.tables import MEMBER_ROW
from tests.compare import _key, _norm
from tests.conftest import data_dir


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def test_daily_history_merges_equal_closed_form(spark, workdir):
    """Merging one landing day after another, late records included, gives the
    closed-form history; merging a day again changes nothing."""
    root = data_dir("sf0.001")
    log = member_changes(spark, root)
    want = members.member_history(spark, root)
    path = f"{workdir}/history"
    days = sorted(r[0] for r in log.select("dt").distinct().collect())
    first = log.where(F.col("dt") <= days[-8])
    merge_landed_changes(path, first, first, f"{workdir}/first")
    for day in days[-7:]:
        merge_landed_changes(path, log.where(F.col("dt") <= day), log.where(F.col("dt") == day), f"{workdir}/{day}")
    assert merge_landed_changes(path, log, log.where(F.col("dt") == days[-1]), f"{workdir}/again") == []
    assert rows(spark.read.parquet(path), want.columns) == rows(want)


def test_late_record_takes_its_place_in_the_history(spark, workdir):
    def record(day, name):
        return ("u", None, (1, name), day * 86_400_000, "d")

    image = "struct<id: bigint, login_name: string>"
    made = spark.createDataFrame([record(19800, "a"), record(19810, "c"), record(19805, "b")],
                                 f"op string, before {image}, after {image}, ts bigint, dt string")
    log = made.withColumns({side: F.from_json(F.to_json(side), MEMBER_ROW) for side in ("before", "after")})
    on_time = log.where("after.login_name != 'b'")
    merge_landed_changes(f"{workdir}/h", on_time, on_time, f"{workdir}/1")
    merge_landed_changes(f"{workdir}/h", log, log.where("after.login_name = 'b'"), f"{workdir}/2")
    merged = spark.read.parquet(f"{workdir}/h")
    spans = [(r["login_name"], (r["end_date"] - r["start_date"]).days) for r in merged.orderBy("start_date").collect()]
    assert [name for name, _ in spans] == ["a", "b", "c"] and [days for _, days in spans[:2]] == [4, 4]


def test_to_date_increments_equal_full_recompute(spark, workdir):
    root = data_dir("sf0.01")
    full = logistics_reports.dispatch_to_date(spark, root)
    daily_path = os.path.join(workdir, "daily")
    logistics_reports.dispatch_1d(spark, root).write.parquet(daily_path)
    daily = spark.read.parquet(daily_path)
    start = dt.date(2024, 3, 1)
    total = spark.createDataFrame([(0, 0)], "k int, dispatch_count bigint").withColumn(
        "dispatch_amount", F.lit(0).cast("decimal(20,2)"))
    got = []
    for i in range(45):
        day = start + dt.timedelta(days=i)
        cond = (F.col("dispatch_day") == F.lit(day)) if i else (F.col("dispatch_day") <= F.lit(day))
        delta = daily.where(cond).select(F.lit(0).alias("k"), "dispatch_count", "dispatch_amount")
        total = logistics_reports.add_to_date(total, delta, ["k"], ["dispatch_count", "dispatch_amount"])
        r = total.first()
        got.append((day.isoformat(), float(r["dispatch_count"]), float(r["dispatch_amount"])))
        total = spark.createDataFrame([r], total.schema)
    want = [(r[0].isoformat(), float(r[1]), float(r[2])) for r in full.orderBy("as_of_day").collect()]
    assert got == want


def test_user_order_to_date_increment_equals_full(spark):
    root = data_dir("sf0.01")
    lines = retail.order_lines(spark, root)
    upto = dt.date(2024, 4, 13)
    previous = retail.user_order_to_date(spark, root, as_of=upto)
    merged = retail.merge_user_order_to_date(previous, lines.where(F.col("order_day") == F.lit(dt.date(2024, 4, 14))))
    assert rows(merged) == rows(retail.user_order_to_date(spark, root).select(merged.columns))


def test_surrogate_keys_stay_stable(spark):
    existing = spark.createDataFrame([("home", 1), ("cart", 2)], "page_id string, page_key bigint")
    members_ = spark.createDataFrame([("home",), ("search",), ("about",)], "page_id string")
    got = traffic.assign_surrogate_keys(existing, members_, "page_id", "page_key")
    assert rows(got) == sorted([("home", 1.0), ("cart", 2.0), ("about", 3.0), ("search", 4.0)], key=_key)


def test_source_sync_lands_every_row(spark):
    root = data_dir("sf0.001")
    summary = sync.source_table_sync(spark, root, tables=("cargo_lines", "regions"))
    per_table = {r[0]: r[1] for r in summary.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert per_table == {"ods_cargo_lines": spark.read.parquet(f"{root}/cargo_lines.parquet").count(),
                         "ods_regions": spark.read.parquet(f"{root}/regions.parquet").count()}


# Made-up weather page markup for the test, in the layout the extractor reads.
WEATHER_PAGE = """<html><body><div id="cityPosition"><div><button>Country</button></div><div>/</div>
<div><button><span>North &amp; East</span><span class="caret"></span></button></div><div>/</div>
<div><button>Harbor City</button></div></div>
<div class="forecast"><p>Week<div class="pull-left day"><div class="day-item">Monday<br>04/15</div>
<div class="day-item"><img src="x.png"></div><div class="day-item"><b>Light rain</div>
<div class="day-item"><div class="high">21°C </div><div class="low">14°C</div></div></div>
<div class="pull-left day actived"><div class="day-item">Tuesday</div><div class="day-item"></div></div></div>
</body></html>"""


def test_forecast_cards_are_extracted(spark):
    pages = spark.createDataFrame([(1, WEATHER_PAGE, "d1"), (2, "<p>no cards <b>here", "d1"), (3, None, "d2"), (4, "", "d2")],
                                  "id long, html string, ds string")
    got = html.parse_forecast_pages(pages).orderBy("page_id", "weekday").collect()
    assert [tuple(r) for r in got] == [
        (1, "North & East", "Harbor City", "Monday", "04/15", "Light rain", "21°C", "14°C", "d1", True),
        (1, "North & East", "Harbor City", "Tuesday", None, None, None, None, "d1", True),
        (3, *[None] * 7, "d2", False),
    ]


def test_stored_weather_pages_give_seven_cards_each(spark):
    cards = html.forecast_extract(spark, data_dir("sf0.01"))
    assert cards.count() > 0 and cards.where("province is null or city is null or weather is null").isEmpty()
    assert cards.groupBy("page_id").count().where("count != 7").isEmpty()


def test_page_view_landing_sets_malformed_lines_aside(spark, workdir):
    from lamina.plans.applog import land_page_views
    # Made-up app-log lines for the test: one good view, a truncated line, a
    # non-object, a document without a page, and a repeat of the good line.
    good = '{"common":{"mid":"m1","sid":"s1"},"page":{"page_id":"home"},"ts":1712966400000}'
    lines = spark.createDataFrame(
        [(good, "2024-04-13"), ('{"common":{"mid":"m1"},"page":{"pa', "2024-04-13"), ("[1,2]", "2024-04-14"),
         ('{"common":{"mid":"m2"},"start":{"entry":"icon"},"ts":1}', "2024-04-14"), (good, "2024-04-14")],
        "log string, dt string")
    target, quarantine = os.path.join(workdir, "views"), os.path.join(workdir, "bad")
    land_page_views(lines, target, quarantine)
    land_page_views(lines, target, quarantine)  # re-landing replaces, never appends
    views = spark.read.parquet(target)
    assert views.count() == 1 and views.first()["page_id"] == "home"
    bad = sorted((r["log"], str(r["landing_day"])) for r in spark.read.parquet(quarantine).collect())
    assert bad == [('[1,2]', "2024-04-14"), ('{"common":{"mid":"m1"},"page":{"pa', "2024-04-13")]


def test_change_landing_is_repeatable_and_quarantines(spark, workdir):
    from lamina.plans.logistics_facts import land_changes, waybill_change_landing
    landed = waybill_change_landing(spark, data_dir("odd"))
    target, quarantine = os.path.join(workdir, "changes"), os.path.join(workdir, "bad")
    land_changes(landed, target, quarantine)
    land_changes(landed, target, quarantine)
    assert spark.read.parquet(target).count() == landed.where("valid").count()
    bad = landed.where("not valid").count()
    if bad:
        assert spark.read.parquet(quarantine).count() == bad


def test_accumulating_snapshot_daily_merge_equals_full(spark, workdir):
    """Replaying the daily merge of the order-flow snapshot over every landing
    day, then reading all partitions, gives the snapshot computed at once."""
    from lamina.operators.history import merge_accumulating
    root = data_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(root, "trade_orders.parquet"))
    days = sorted(r[0] for r in raw.select("ds").distinct().collect())
    path = os.path.join(workdir, "flow")
    for i, day in enumerate(days):
        landed = raw.where(F.col("ds") <= day)
        touched = raw.where(F.col("ds") == day).select("id").distinct()
        changed = retail.trade_flow_rows(retail.order_headers_from(landed.join(touched, "id", "left_semi")))
        merge_accumulating(path, changed, "order_id", "partition_day", os.path.join(workdir, f"stage{i}"))
        if i == len(days) // 2:  # a re-run of the same day changes nothing
            merge_accumulating(path, changed, "order_id", "partition_day", os.path.join(workdir, f"again{i}"))
    got = spark.read.parquet(path)
    want = retail.trade_flow_snapshot(spark, root)
    assert rows(got, want.columns) == rows(want)


def test_first_seen_loads_keep_existing_rows(spark, workdir):
    from lamina.plans.members import load_first_seen, member_first_seen
    root = data_dir("sf0.001")
    log = spark.read.parquet(os.path.join(root, "member_log.parquet"))
    want = member_first_seen(spark, root)
    table = os.path.join(workdir, "first")
    cut = log.agg(F.percentile_approx("ts", 0.5)).first()[0]
    load_first_seen(table, log.where(F.col("ts") <= cut))
    load_first_seen(table, log.where(F.col("ts") > cut))
    load_first_seen(table, log.where(F.col("ts") > cut))
    assert rows(spark.read.parquet(table), want.columns) == rows(want)


def test_text_readers_handle_bom_quotes_newlines_and_empty_fields(spark, workdir):
    from pyspark.sql import types as T

    from lamina.sources.tables import read_csv, read_tsv
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("note", T.StringType())])
    csv_path = os.path.join(workdir, "a.csv")
    # Made-up rows for the test: a UTF-8 BOM, a doubled quote and a quoted line break.
    with open(csv_path, "w", encoding="utf-8") as f:
        f.write('﻿id,name,note\n1,"Ann ""A"" Lee","two\nlines"\n2,Bo,\n')
    got = sorted(tuple(r) for r in read_csv(spark, csv_path, schema).collect())
    assert got == [(1, 'Ann "A" Lee', "two\nlines"), (2, "Bo", None)]
    tsv_path = os.path.join(workdir, "b.tsv")
    with open(tsv_path, "w", encoding="utf-8") as f:
        f.write("1\tAnn\t\n2\t\tx y\n")
    got = sorted(tuple(r) for r in read_tsv(spark, tsv_path, schema).collect())
    assert got == [(1, "Ann", None), (2, None, "x y")]


def test_page_summary_reload_changes_nothing(spark, workdir):
    from lamina.plans.applog import page_views_from
    from lamina.plans.traffic import daily_page_summary, read_page_summary, upsert_page_summary
    root = data_dir("odd")
    views = page_views_from(spark.read.parquet(os.path.join(root, "app_log.parquet")), landing_days=True)
    path = os.path.join(workdir, "summary")
    upsert_page_summary(spark, path, views, dt.date(2024, 3, 25), None, os.path.join(workdir, "s1"))
    first = rows(read_page_summary(spark, path))
    upsert_page_summary(spark, path, views, dt.date(2024, 3, 25), None, os.path.join(workdir, "s2"))
    assert rows(read_page_summary(spark, path)) == first
    upsert_page_summary(spark, path, views, dt.date(2024, 3, 1), dt.date(2024, 4, 1), os.path.join(workdir, "s3"))
    got = read_page_summary(spark, path)
    assert rows(got) == rows(daily_page_summary(views).select(got.columns))
