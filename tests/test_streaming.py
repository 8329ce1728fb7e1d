"""Streams equal the batch result under batching, replay and restart."""

import os
import shutil

import pyarrow.parquet as pq

from lamina.plans import logistics_facts
from lamina.plans.applog import page_views
from lamina.streaming.changes import current_waybills_from_stream, run_change_feed
from lamina.streaming.views import run_page_view_stream
from tests.compare import _key, _norm
from tests.conftest import data_dir

from pyspark.sql import functions as F


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in reverse arrival order (later rows first)."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src)
    n = t.num_rows
    step = -(-n // parts)
    paths = []
    for i in range(parts):
        chunk = t.slice(n - (i + 1) * step if n - (i + 1) * step > 0 else 0,
                        step if n - (i + 1) * step > 0 else n - i * step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_waybill_stream_matches_batch_after_restart_and_replay(spark, workdir):
    root = data_dir("sf0.001")
    landing = os.path.join(workdir, "landing")
    staged = os.path.join(workdir, "staged")
    paths = split_table(os.path.join(root, "waybill_log.parquet"), staged, 4)
    os.makedirs(landing)
    for p in paths[:2]:
        shutil.copy(p, landing)
    work = os.path.join(workdir, "job")
    current_waybills_from_stream(spark, landing + "/", work, files_per_batch=1)
    # restart: more files arrive, and an already-consumed file is delivered again
    for p in paths[2:]:
        shutil.copy(p, landing)
    shutil.copy(paths[0], os.path.join(landing, "replayed.parquet"))
    got = current_waybills_from_stream(spark, landing + "/", work, files_per_batch=1)
    want = logistics_facts.waybill_current(spark, root).select(
        "waybill_id", "status", "amount", "last_change_time")
    assert rows(got) == rows(want)


def test_change_feed_has_no_duplicates_after_replay(spark, workdir):
    root = data_dir("sf0.001")
    w_dir, m_dir = os.path.join(workdir, "w"), os.path.join(workdir, "m")
    w_parts = split_table(os.path.join(root, "waybill_log.parquet"), w_dir, 3)
    split_table(os.path.join(root, "member_log.parquet"), m_dir, 2)
    work = os.path.join(workdir, "feed")
    run_change_feed(spark, w_dir + "/", m_dir + "/", work, files_per_batch=1)
    shutil.copy(w_parts[1], os.path.join(w_dir, "again.parquet"))
    feed = run_change_feed(spark, w_dir + "/", m_dir + "/", work, files_per_batch=1)
    w = spark.read.parquet(os.path.join(root, "waybill_log.parquet")).distinct()
    m = spark.read.parquet(os.path.join(root, "member_log.parquet")).distinct()
    expected = (w.where(F.coalesce("after.id", "before.id").isNotNull()).count()
                + m.where(F.coalesce("after.id", "before.id").isNotNull()).count())
    assert feed.count() == expected


def test_page_view_stream_matches_batch(spark, workdir):
    root = data_dir("odd")
    folder = os.path.join(workdir, "app")
    parts = split_table(os.path.join(root, "app_log.parquet"), folder, 3)
    work = os.path.join(workdir, "views")
    run_page_view_stream(spark, folder + "/", work, files_per_batch=1)
    shutil.copy(parts[2], os.path.join(folder, "late-copy.parquet"))
    got = run_page_view_stream(spark, folder + "/", work, files_per_batch=1)
    want = (page_views(spark, root).groupBy("view_day", "page_id")
            .agg(F.count(F.lit(1)).alias("view_count"), F.countDistinct("mid").alias("device_count")))
    assert rows(got, want.columns) == rows(want)
