"""Join patterns: drill-across, paths in a tree, code decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drill_across(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer combination of aggregates sharing ``keys``, one row per key.

    Implemented as a union of the frames (each padded with NULL measures)
    followed by one grouped ``max``, so three inputs cost one
    shuffle rather than a chain of full joins, and every key appears once. A
    measure missing for a key stays NULL.
    """
    measures: list[str] = []
    for f in frames:
        measures += [c for c in f.columns if c not in keys and c not in measures]
    unioned = frames[0]
    for f in frames[1:]:
        unioned = unioned.unionByName(f, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def decode(df: DataFrame, code_book: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Add the dictionary name of a code column (NULL when the code is unknown)."""
    names = code_book.select(F.col("dict_code").alias("_code"), F.col("name").alias(name_col))
    return df.join(names, F.col(code_col) == F.col("_code"), "left").drop("_code")


def ancestors(tree: DataFrame) -> DataFrame:
    """(id, level, ancestor_id, code): the path from each node of (id, parent_id, dict_code) up to its root.

    Level 0 is the node itself. A path ends where a parent is not a node, however
    many levels that takes. Ids must be unique. A cycle is an error, as are more than
    ``spark.sql.cteRecursionLevelLimit`` levels or ``spark.sql.cteRecursionRowLimit`` rows.
    """
    return tree.sparkSession.sql("""
        WITH RECURSIVE paths(id, level, ancestor_id, code, parent_id) AS (
            SELECT id, 0, id, dict_code, parent_id FROM {tree}
            UNION ALL
            SELECT p.id, p.level + 1, t.id, t.dict_code, t.parent_id FROM paths p JOIN {tree} t ON t.id = p.parent_id)
        SELECT id, level, ancestor_id, code FROM paths""", tree=tree.select("id", "parent_id", "dict_code"))
