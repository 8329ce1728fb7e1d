"""Operator properties on small hand-built rows and on the sample tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from lamina.operators.changes import delete_first_then_status, latest_state
from lamina.operators.joins import ancestors, drill_across
from lamina.operators.windows import trailing
from lamina.plans import logistics_reports, traffic
from lamina.plans.applog import page_views
from lamina.sources.tables import WAYBILL_ENVELOPE
from tests.compare import _key, _norm
from tests.conftest import data_dir


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def _record(op, wid, status, ts):
    image = {f.name: None for f in WAYBILL_ENVELOPE["after"].dataType.fields}
    image.update(id=wid, status=status)
    after = None if op == "d" else image
    before = image if op in ("u", "d") else None
    return (op, before, after, ts, "2024-03-01")


def test_latest_state_ignores_order_and_replays(spark):
    recs = [_record("c", 1, "60010", 10), _record("u", 1, "60020", 20), _record("d", 1, "60020", 30),
            _record("u", 1, "60030", 25),  # late update older than the delete
            _record("c", 2, "60010", 10), _record("u", 2, "60020", 20), _record("u", 2, "60030", 20),
            _record("c", 3, "60010", 5)]
    random.seed(7)
    shuffled = recs * 2
    random.shuffle(shuffled)
    a = latest_state(spark.createDataFrame(recs, WAYBILL_ENVELOPE), delete_first_then_status(), key_name="k")
    b = latest_state(spark.createDataFrame(shuffled, WAYBILL_ENVELOPE), delete_first_then_status(), key_name="k")
    cols = ["k", "op", "ts", "deleted"]
    assert rows(a, cols) == rows(b, cols)
    state = {r["k"]: (r["deleted"], r["after"]["status"] if r["after"] else None) for r in a.collect()}
    assert state == {1: (True, None), 2: (False, "60030"), 3: (False, "60010")}


def test_trailing_windows_nest(spark):
    out = logistics_reports.order_cargo_type_report(spark, data_dir("sf0.01"))
    by = {(r["cargo_type"], r["window_days"]): r["order_count"] for r in out.collect()}
    for (ctype, n), count in by.items():
        if n == 1:
            assert count <= by.get((ctype, 7), 0) <= by.get((ctype, 30), 0)


def test_trailing_keeps_empty_windows_when_asked(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 1), 5)], "d date, x int")
    got = trailing(df, "d", dt.date(2024, 4, 14), (1, 7, 30), [], sums={"s": F.col("x")},
                   counts={"n": F.lit(True)}, keep_empty=True)
    assert sorted((r[0], r[1], r[2]) for r in got.collect()) == [(1, None, 0), (7, None, 0), (30, 5, 1)]


def test_driver_shares_conserve_distance(spark):
    root = data_dir("sf0.01")
    drivers = logistics_reports.driver_report(spark, root)
    lines = logistics_reports.line_report(spark, root)
    d = {r[0]: float(r[1]) for r in drivers.groupBy("window_days").agg(F.sum("total_distance")).collect()}
    t = {r[0]: float(r[1]) for r in lines.groupBy("window_days").agg(F.sum("total_distance")).collect()}
    assert d == pytest.approx(t)


def test_drill_across_gives_one_row_per_key(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k int, x int")
    b = spark.createDataFrame([(2, 5), (3, 6)], "k int, y int")
    c = spark.createDataFrame([(3, 1)], "k int, z int")
    got = drill_across([a, b, c], ["k"])
    assert rows(got, ["k", "x", "y", "z"]) == [(1.0, 10.0, None, None), (2.0, 20.0, 5.0, None), (3.0, None, 6.0, 1.0)]


def test_ancestors_reach_the_root_of_a_deep_tree(spark):
    schema = "id long, parent_id long, dict_code string"
    tree = spark.createDataFrame([(i, i - 1, f"c{i}") for i in range(1, 11)] + [(50, 49, "x"), (60, None, None)], schema)
    got = sorted(tuple(r) for r in ancestors(tree).collect())
    assert got == sorted([(i, i - j, j, f"c{j}") for i in range(1, 11) for j in range(1, i + 1)]
                         + [(50, 0, 50, "x"), (60, 0, 60, None)])
    cycle = spark.createDataFrame([(1, 2, "a"), (2, 1, "b")], schema)
    with pytest.raises(Exception, match="RECURSION_LEVEL_LIMIT"):
        ancestors(cycle).collect()


def test_approximate_visitors_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = traffic.approx_page_visitors(spark, root)
    exact = page_views(spark, root).groupBy("view_day", "page_id").agg(F.countDistinct("mid").alias("exact"))
    for r in approx.join(exact, ["view_day", "page_id"]).collect():
        assert abs(r["approx_visitor_count"] - r["exact"]) <= 0.05 * r["exact"]


def test_approximate_quantiles_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["page_id"]: r for r in traffic.approx_stay_quantiles(spark, root).collect()}
    values = {}
    for r in page_views(spark, root).where("during_time is not null").select("page_id", "during_time").collect():
        values.setdefault(r[0], []).append(r[1])
    for page, vs in values.items():
        vs.sort()
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            exact = vs[max(0, -(-int(q * len(vs) * 1000) // 1000) - 1)]
            assert abs(got[page][col] - exact) <= 0.05 * exact
        assert got[page]["view_count"] == len(vs)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [logistics_reports.order_cargo_type_report, logistics_reports.city_report,
                                   traffic.page_transitions])
def test_plans_have_no_cartesian_product_or_python_workers(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_scan_pushes_filters_and_prunes_columns(spark):
    text = plan_text(logistics_reports.dispatch_1d(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(before.status), IsNotNull(after.status)" in text
    assert "ReadSchema: struct<before:struct<status:string>" in text


def test_rank_desc_matches_sql_rank_with_ties(spark):
    from lamina.operators.ranking import rank_desc
    df = spark.createDataFrame([("a", "x", 5), ("a", "y", 9), ("a", "z", 5), ("a", "w", 1), ("b", "x", 3)],
                               "g string, k string, v int")
    got = rank_desc(df, ["g"], "v", "r").select("g", "k", "r")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "w", 4), ("a", "x", 2), ("a", "y", 1), ("a", "z", 2), ("b", "x", 1)]


def test_lead_across_days_links_the_next_active_day(spark):
    from lamina.operators.ranking import lead_across_days
    d1, d3 = dt.date(2024, 4, 1), dt.date(2024, 4, 3)
    df = spark.createDataFrame([("s", d1, 1, "a"), ("s", d1, 2, "b"), ("s", d3, 9, "c"), ("t", d1, 5, "q")],
                               "sid string, day date, ts int, page string")
    got = lead_across_days(df, ["sid"], "day", ["ts"], ["page"]).select("sid", "ts", "next_page")
    assert sorted(tuple(r) for r in got.collect()) == [("s", 1, "b"), ("s", 2, "c"), ("s", 9, None), ("t", 5, None)]


def test_number_rows_across_buckets_matches_one_window(spark):
    from pyspark.sql import Window

    from lamina.operators.ranking import number_rows
    random.seed(3)
    data = [("s%d" % (i % 3), random.randint(0, 500), "x%d" % i) for i in range(200)]
    df = spark.createDataFrame(data, "k string, ts int, line string").withColumn("b", F.floor(F.col("ts") / 60))
    got = number_rows(df, ["k"], "b", ["ts", "line"]).select("k", "line", "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("ts", "line"))).select("k", "line", "n")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
