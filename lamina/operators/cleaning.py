"""Cleaning and labelling expressions applied at the fact boundary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First-match label: the value of the first rule whose condition holds."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in the named columns with their defaults (0, 'N/A', ...)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clamp(c: Column, lo, hi) -> Column:
    """Clip to the nearest bound; NULL becomes 0 before clipping."""
    return F.least(F.greatest(F.coalesce(c, F.lit(0)), F.lit(lo)), F.lit(hi))


def reset_outside(c: Column, lo, hi) -> Column:
    """Keep values in [lo, hi]; anything else (NULL included) becomes 0."""
    return F.when(c.between(lo, hi), c).otherwise(F.lit(0))


def date_keys(ts: Column) -> tuple[Column, Column]:
    """Calendar date and its ``yyyyMMdd`` integer key of a timestamp."""
    day = F.to_date(ts)
    return day, F.date_format(day, "yyyyMMdd").cast("int")
