"""Ranking and ordered-neighbour operators that stay distributed under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + rows of the same partition with a strictly larger ``value``.

    Equal values share a rank and gaps follow, as SQL ``rank()``. The rank is
    computed from a histogram of values: the ordering window runs over one
    row per distinct value, not over every row, so a partition with millions
    of members (every keyword of a month, every sku) is never sorted in one
    task. The histogram is joined back on (partition, value).
    """
    hist = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return df.join(hist, [*partition, value], "left") if partition else df.join(hist, value, "left")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          keep_ties: bool = True, name: str = "rank") -> DataFrame:
    """Rows ranking at most ``k`` per partition.

    With ``keep_ties`` the rank is SQL ``rank()`` over ``order`` (ties can
    give more than k rows); otherwise ``row_number()`` (exactly at most k).
    Spark plans the filter on the rank as a per-partition group limit.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn(name, fn.over(w).cast("int")).where(F.col(name) <= k)


def lead_across_days(df: DataFrame, keys: Sequence[str], day_col: str, order: Sequence[str],
                     values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add the ``values`` of the next row of the same ``keys`` under ``order``.

    The ordering window runs per (keys, day), so one key holding a large
    share of all rows (a shared device, a bulk account) is spread over its
    days. The last row of a day takes the first row of the key's next active
    day, found through a table with one row per key and day.
    """
    w_day = Window.partitionBy(*keys, day_col).orderBy(*order)
    within = df
    for v in values:
        within = within.withColumn(f"_{prefix}{v}", F.lead(v).over(w_day))
    within = within.withColumn("_has_next", F.lead(F.lit(1)).over(w_day).isNotNull())
    first = (df.groupBy(*keys, day_col)
             .agg(F.min(F.struct(*order, *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_first")))
    w_key = Window.partitionBy(*keys).orderBy(day_col)
    first = first.withColumn("_next_first", F.lead("_first").over(w_key)).drop("_first")
    out = within.join(first, [*keys, day_col], "left")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_has_next"), F.col(f"_{prefix}{v}"))
                             .otherwise(F.col(f"_next_first._v_{v}")))
    return out.drop("_has_next", "_next_first", *[f"_{prefix}{v}" for v in values])


def number_rows(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                name: str = "n") -> DataFrame:
    """Position (1, 2, ...) of each row within ``keys`` under ``order``, computed per bucket.

    ``bucket`` must be a coarse, order-preserving function of the ordering
    (a minute or a day of the timestamp). Rows are numbered within (keys,
    bucket) and shifted by the number of rows in earlier buckets of the same
    key, taken from a running sum over a table with one row per (keys,
    bucket). A key with a large share of all rows is thus numbered by many
    tasks instead of one.
    """
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_c"))
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w_before), F.lit(0))).drop("_c")
    return (df.withColumn("_r", F.row_number().over(w_in)).join(offsets, [*keys, bucket])
            .withColumn(name, F.col("_r") + F.col("_off")).drop("_r", "_off"))
