"""Pick one row per key (latest version, first event) with unique tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``.

    Every column is appended to the ordering as a final tie-break, so the
    result never depends on arrival order.
    """
    tail = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *tail)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_version(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Latest version per key: greatest ``order`` values (NULL lowest), then the row.

    Implemented as a grouped max over a struct, which combines map-side
    before the shuffle, so exact repeats and old versions shrink early.
    """
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in rest])
    won = df.groupBy(key).agg(F.max(packed).alias("_w"))
    return won.select(key, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(df.columns)
