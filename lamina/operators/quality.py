"""Rule-based data checks: one violation count per rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count rows breaking each rule in one aggregation.

    ``rules`` maps a rule name to a condition that is true for a violating
    row (NULL counts as no violation; write ``isNull()`` rules explicitly).
    Returns one (rule, violations) row per rule, zeros included.
    """
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules])))


def duplicate_keys(df: DataFrame, keys: Sequence[str], rule: str) -> DataFrame:
    """Keys occurring on more than one distinct row, as one rule count."""
    n = df.distinct().groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("v"))
    return n.select(F.lit(rule).alias("rule"), F.col("v").alias("violations"))


def orphans(df: DataFrame, key: Column, parents: DataFrame, parent_key: str, rule: str) -> DataFrame:
    """Rows whose ``key`` matches no ``parent_key`` (NULL keys count as orphans)."""
    p = parents.select(F.col(parent_key).alias("_pk")).distinct()
    n = df.select(key.alias("_k")).join(p, F.col("_k") == F.col("_pk"), "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("v"))
    return n.select(F.lit(rule).alias("rule"), F.col("v").alias("violations"))
