"""Trailing-window and period summaries.

A trailing window of n days ending on the run date D is the closed range
[D-n+1, D]. All windows are computed in one pass: rows are filtered once to
the widest window (a literal bound that reaches the scan), measures are
aggregated with per-window conditions, and the wide result is unpivoted to one
row per window. Rows are never multiplied before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(as_of: dt.date, n: int) -> dt.date:
    return as_of - dt.timedelta(days=n - 1)


def in_window(day: Column, as_of: dt.date, n: int) -> Column:
    return (day >= F.lit(window_start(as_of, n))) & (day <= F.lit(as_of))


def trailing(df: DataFrame, day_col: str, as_of: dt.date, windows: Sequence[int],
             keys: Sequence[str], sums: dict[str, Column] | None = None,
             counts: dict[str, Column] | None = None, keep_empty: bool = False,
             extras: dict[str, Column] | None = None) -> DataFrame:
    """One row per (window_days, keys) with per-window sums and counts.

    ``sums`` maps output names to expressions summed over rows in the window;
    ``counts`` maps names to conditions counted over rows in the window (use
    ``F.lit(True)`` for a row count). Windows with no rows for a key are
    dropped unless ``keep_empty`` is set. Distinct counts are expressed by
    de-duplicating the input to one row per counted member first.
    ``extras`` maps names to aggregate expressions evaluated once over the
    widest window and repeated on each window's row.
    """
    extras = extras or {}
    sums = sums or {}
    counts = counts or {}
    widest = max(windows)
    day = F.col(day_col)
    base = df.where(in_window(day, as_of, widest))
    aggs = []
    for n in windows:
        inside = day >= F.lit(window_start(as_of, n))
        aggs.append(F.count_if(inside).alias(f"_rows_{n}"))
        for name, expr in sums.items():
            aggs.append(F.sum(F.when(inside, expr)).alias(f"{name}_{n}"))
        for name, cond in counts.items():
            aggs.append(F.count_if(inside & cond).alias(f"{name}_{n}"))
    aggs += [e.alias(name) for name, e in extras.items()]
    wide = base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)
    names = list(sums) + list(counts)
    per_window = [
        F.struct(F.lit(n).alias("window_days"), F.col(f"_rows_{n}").alias("_rows"),
                 *[F.col(f"{m}_{n}").alias(m) for m in names])
        for n in windows
    ]
    long = wide.select(*keys, *extras, F.inline(F.array(*per_window)))
    if not keep_empty:
        long = long.where("_rows > 0")
    return long.select("window_days", *keys, *names, *extras)


def trailing_members(df: DataFrame, day_col: str, as_of: dt.date, windows: Sequence[int],
                     keys: Sequence[str], member_col: str, sums: dict[str, Column] | None = None,
                     keep_empty: bool = False) -> DataFrame:
    """Per window and key: row count, distinct members and member-level sums.

    Two grouped stages: first per (keys, member) with per-window row counts
    and sums, then per keys counting members active in each window. A hot
    member (a bulk buyer, a kiosk device) is combined map-side in stage one.
    Output columns: window_days, keys, rows, members, and each sum.
    """
    sums = sums or {}
    widest = max(windows)
    day = F.col(day_col)
    base = df.where(in_window(day, as_of, widest))
    first = []
    for n in windows:
        inside = day >= F.lit(window_start(as_of, n))
        first.append(F.count_if(inside).alias(f"_rows_{n}"))
        for name, expr in sums.items():
            first.append(F.sum(F.when(inside, expr)).alias(f"{name}_{n}"))
    per_member = base.groupBy(*keys, member_col).agg(*first)
    second = []
    for n in windows:
        second.append(F.sum(f"_rows_{n}").alias(f"rows_{n}"))
        second.append(F.count_if(F.col(f"_rows_{n}") > 0).alias(f"members_{n}"))
        for name in sums:
            second.append(F.sum(f"{name}_{n}").alias(f"{name}_{n}"))
    wide = per_member.groupBy(*keys).agg(*second) if keys else per_member.agg(*second)
    per_window = [
        F.struct(F.lit(n).alias("window_days"), F.col(f"rows_{n}").alias("rows"),
                 F.col(f"members_{n}").alias("members"),
                 *[F.col(f"{m}_{n}").alias(m) for m in sums])
        for n in windows
    ]
    long = wide.select(*keys, F.inline(F.array(*per_window)))
    if not keep_empty:
        long = long.where("rows > 0")
    return long.select("window_days", *keys, "rows", "members", *sums)


def periods(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Report periods ending on the run date: day, 7 and 30 days, month to date."""
    return [
        ("day", as_of, as_of),
        ("7day", window_start(as_of, 7), as_of),
        ("30day", window_start(as_of, 30), as_of),
        ("month", as_of.replace(day=1), as_of),
    ]


def assign_periods(df: DataFrame, day_col: str, as_of: dt.date) -> DataFrame:
    """Fan each row out to the report periods that contain its day.

    Adds ``period``, ``period_start`` and ``period_end``. A row lands in at
    most four periods; rows outside all periods are filtered before the
    fan-out with a literal bound on the widest period.
    """
    ps = periods(as_of)
    lo = min(p[1] for p in ps)
    day = F.col(day_col)
    table = F.array(*[F.struct(F.lit(n).alias("period"), F.lit(s).alias("period_start"),
                               F.lit(e).alias("period_end")) for n, s, e in ps])
    return (df.where((day >= F.lit(lo)) & (day <= F.lit(as_of)))
            .withColumn("_p", F.explode(table))
            .where((day >= F.col("_p.period_start")) & (day <= F.col("_p.period_end")))
            .select("*", "_p.*").drop("_p"))
