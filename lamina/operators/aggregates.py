"""Aggregation patterns of a layered warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_once(df: DataFrame, entity: str, keys: Sequence[str], amount: str,
                count_name: str = "count", amount_name: str = "amount") -> DataFrame:
    """Count entities and sum a header amount repeated on each of their lines.

    The amount is taken once per (keys, entity) before summing, so an order
    with three lines contributes its amount once.
    """
    per = df.groupBy(*keys, entity).agg(F.max(amount).alias("_a"))
    return per.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum("_a").alias(amount_name))


def with_subtotal(df: DataFrame, keys: Sequence[str], optional: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per (keys, optional) and per keys alone, where ``optional`` is NULL.

    A grouping-sets aggregate: one pass, with ``is_subtotal`` telling a
    subtotal row from a group whose ``optional`` value is itself NULL.
    """
    all_keys = [*keys, optional]
    gid = F.grouping_id(*all_keys)
    return (df.groupingSets([all_keys, list(keys)], *all_keys)
            .agg(*aggs, (gid > 0).alias("is_subtotal")))


def allocate(df: DataFrame, members: Sequence[str], split: Sequence[str], member_name: str) -> DataFrame:
    """Fan each row out to its non-null ``members``, dividing ``split`` measures equally.

    Other columns are repeated on every member's row. The split columns sum
    back to the original over the members of a row.
    """
    arr = F.array_compact(F.array(*[F.col(m) for m in members]))
    out = df.withColumn("_members", arr).withColumn("_n", F.size("_members"))
    out = out.withColumn(member_name, F.explode("_members"))
    for c in split:
        out = out.withColumn(c, F.col(c) / F.col("_n"))
    return out.drop("_members", "_n")


def share(df: DataFrame, value: str, partition: Sequence[str], name: str, scale: int = 4) -> DataFrame:
    """``value`` as a fraction of its partition's total (grand total without a partition).

    The total is an aggregate joined back on the partition keys, so no
    window holds a whole partition's rows.
    """
    totals = (df.groupBy(*partition) if partition else df.groupBy()).agg(F.sum(value).alias("_total"))
    if partition:
        joined = df.join(totals, list(partition), "left")
    else:
        # A global aggregate has exactly one row, so broadcasting it is bounded.
        joined = (df.withColumn("_one", F.lit(1))
                  .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    return joined.withColumn(name, F.round(F.try_divide(F.col(value).cast("decimal(30,6)"),
                                                        F.col("_total").cast("decimal(30,6)")), scale)).drop("_total")


def session_bounce(sessions: DataFrame, keys: Sequence[str], pages_col: str = "page_count") -> DataFrame:
    """Per ``keys``: sessions, one-page sessions and their ratio."""
    return (sessions.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col(pages_col) == 1).alias("bounces"))
            .withColumn("bounce_rate", F.round(F.try_divide(F.col("bounces").cast("decimal(20,0)"),
                                                            F.col("sessions").cast("decimal(20,0)")), 2)))


def numbered_steps(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "step") -> DataFrame:
    """Position (1, 2, ...) of each row within its ``keys`` under ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
