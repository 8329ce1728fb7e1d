"""The visitor dimension over several loads."""

import datetime as dt

from lamina.plans.shoppers import merge_visitors, visitor_dim
from tests.conftest import data_dir


def test_later_loads_keep_visitor_keys(spark):
    def at(hour):
        return dt.datetime(2024, 4, 1, hour)

    known = spark.createDataFrame([("a", 7, at(5)), ("b", 2, at(6))], "visitor_id string, visitor_key bigint, first_seen_time timestamp")
    seen = spark.createDataFrame([("b", at(4)), ("a", at(9)), ("c", at(1)), ("d", at(2))], "visitor_id string, first_seen_time timestamp")
    rows = {r["visitor_id"]: (r["visitor_key"], r["first_seen_time"]) for r in merge_visitors(known, seen).collect()}
    assert rows["a"] == (7, at(5)) and rows["b"] == (2, at(4))
    assert rows["c"][1] == at(1) and len({key for key, _ in rows.values()}) == 4
    assert min(rows["c"][0], rows["d"][0]) > 7


def test_loading_again_changes_nothing(spark):
    first = visitor_dim(spark, data_dir("sf0.001"))
    folder = first.inputFiles()[0].rsplit("/", 1)[0]
    again = visitor_dim(spark, data_dir("sf0.001"), stored=folder)
    assert first.count() == first.select("visitor_key").distinct().count() > 0
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
