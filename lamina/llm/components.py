"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamina.llm.common import discard, saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b).

    The component is its smallest node. Loops and NULLs count as no link, so a
    node that has nothing else is missing from the result.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then every node's smaller neighbours
    are. The number of rounds grows with the logarithm of the graph, and the
    links never exceed those given. Each round is written to the shared folder.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "links")
    state = _state(links)
    while True:
        both = links.select(F.col("high").alias("low"), F.col("low").alias("near")).unionByName(
            links.select("low", F.col("high").alias("near")))
        smallest = both.groupBy("low").agg(F.min("near").alias("near")).select(
            "low", F.least("low", "near").alias("root"))
        large = links.join(smallest, "low").select("high", F.col("root").alias("low")).distinct()
        rooted = large.withColumn("root", F.min("low").over(Window.partitionBy("high")))
        small = rooted.select(F.explode(F.array(F.struct("high", F.col("root").alias("low")),
                                                F.struct(F.col("low").alias("high"), F.col("root").alias("low"))))
                              .alias("e")).select("e.*").where("high != low").distinct()
        earlier, links = links, saved(small, "links")
        discard(earlier)
        before, state = state, _state(links)
        if state == before:
            roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
