"""Dimension history and milestone loads from snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamina.config import OPEN_END
from lamina.sources.keyed import replace_keys, with_stored_days


def scd2_init(snapshot: DataFrame, start: dt.date) -> DataFrame:
    """First load of a type-2 table: every row opens a version at ``start``."""
    return snapshot.withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(OPEN_END))


def milestone_backfill(snapshot: DataFrame, status_col: str, ordered: Sequence[str], stage: str,
                       excluded: Sequence[str], time_col: Column) -> DataFrame:
    """Rows of a state snapshot that have reached ``stage`` (first load of a stage fact).

    ``ordered`` lists the statuses in process order; a row at ``stage`` or any
    later status counts, except ``excluded`` ones (a cancellation). A
    snapshot keeps only its last update time, so ``event_time`` is
    ``time_col`` of that row, which can be later than the stage itself.
    """
    reached = list(ordered[list(ordered).index(stage):])
    return (snapshot.where(F.col(status_col).isin(reached) & ~F.col(status_col).isin(list(excluded)))
            .withColumn("event_time", time_col))


def merge_accumulating(path: str, changed: DataFrame, key: str, end_col: str, staging: str) -> None:
    """Daily merge of an accumulating snapshot stored by ``end_col``, with an open partition for unfinished rows.

    ``changed`` holds the recomputed rows of every key touched today. Each one leaves
    the partition it was in, also when that becomes empty, and joins the one of its
    end day. Running a day again changes nothing. ``staging`` is a folder that doesn't
    exist yet.
    """
    replace_keys(path, with_stored_days(path, changed, [key], end_col), [key], end_col, staging)
