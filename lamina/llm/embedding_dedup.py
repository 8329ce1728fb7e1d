"""Link near-identical embeddings through small-world graphs, one per shard.

Vectors are compared only within their label. Each shard of a label gets a
graph, and the vectors of every shard query every graph of the label. Before
that, some queries are audited against all vectors of the shard, and the beam
is widened until they miss no link.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, saved, with_computed
from lamina.llm.components import connected_components
from lamina.llm.small_world import SmallWorld

SPACE = ["label", "size"]  # what vectors must have in common


def _usable(values: list | None) -> np.ndarray | None:
    if not values or None in values:
        return None
    v = np.array(values, np.float64) + 0.0  # -0 becomes 0
    return v if np.isfinite(v).all() and v.any() else None


def _codes() -> object:
    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        vectors = [_usable(v) for v in batch.column("embedding").to_pylist()]
        return {"code": [None if v is None else xxhash.xxh3_128_digest(v.tobytes()) for v in vectors]}
    return compute


def _graph(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard as one row: its vectors, and their graph."""
    rows = rows.sort_values("node")
    vectors = np.array(rows["embedding"].tolist(), np.float64)
    # Scaling first keeps very large and very small values from leaving the range of a double.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return pd.DataFrame([{
        **{c: rows[c].iloc[0] for c in [*SPACE, "shard"]}, "nodes": rows["node"].to_numpy(np.int64).tobytes(),
        "copies": rows["copies"].to_numpy(np.int64).tobytes(), "vectors": vectors.tobytes(),
        "graph": pickle.dumps(SmallWorld(vectors))}])


def _search_shard(row: dict, least: float, audited: int) -> pd.DataFrame:
    """Query one shard's graph with the vectors of another: links per vector, and a forest of the links."""
    nodes, others = (np.frombuffer(row[c], np.int64) for c in ("nodes", "q_nodes"))
    vectors = np.frombuffer(row["vectors"]).reshape(len(nodes), -1)
    queries = np.frombuffer(row["q_vectors"]).reshape(len(others), -1)
    copies, graph = np.frombuffer(row["copies"], np.int64), pickle.loads(row["graph"])
    rough, small = least - 1e-4, queries.astype(np.float32)

    sample = np.random.default_rng(3).permutation(len(queries))[:audited]
    truth = (queries[sample] @ vectors.T >= least).sum(axis=1)
    width = 16
    while width < len(nodes):
        found = [np.array(graph.near(small[i], rough, width), int) for i in sample]
        if all((vectors[f] @ queries[i] >= least).sum() == n for f, i, n in zip(found, sample, truth)):
            break
        width *= 2

    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    links: dict[int, int] = {}
    for i, node in enumerate(others.tolist()):
        found = np.array(graph.near(small[i], rough, width), int)
        found = found[(vectors[found] @ queries[i] >= least) & (nodes[found] != node)]
        if len(found):
            links[node] = int(copies[found].sum())
            for other in nodes[found].tolist():
                a, b = top(node), top(other)
                root[max(a, b)] = min(a, b)
    return pd.DataFrame({"node": list(root), "links": [links.get(x, 0) for x in root], "root": [top(x) for x in root]})


def link_embeddings(embeddings: DataFrame, least: float = 0.98, shard_rows: int = 8192,
                    audited: int = 1024) -> DataFrame:
    """Return (vec_id, n_links, component_id), one row per row of ``embeddings``.

    Vectors of one label link if their cosine, in double precision, is at least
    ``least``. ``n_links`` counts the rows linked directly, ``component_id`` is
    the smallest vec_id that links lead to. Vectors that are NULL, empty, zero
    or hold a NULL or non-finite component, and rows without label or vec_id,
    have no links. Vectors of different length never link. An empty table gives
    no rows.

    Equal vectors are folded into one before the search, so any number of
    copies costs one query. A shard has about ``shard_rows`` vectors; in each,
    ``audited`` queries are compared with a full scan.
    """
    coded = with_computed(embeddings.select("vec_id", "label", "embedding"),
                          {"code": ("binary", pa.binary())}, _codes)
    coded = saved(coded.withColumn("size", F.size("embedding")), "vectors")
    usable = coded.where("code is not null and label is not null and vec_id is not null")
    folded = usable.groupBy(*SPACE, "code").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    shards = folded.groupBy(*SPACE).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = folded.join(shards, SPACE).withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    kinds = {f.name: f.dataType.simpleString() for f in embeddings.schema}
    graphs = saved(dealt.drop("code", "shards").groupBy(*SPACE, "shard").applyInPandas(
        _graph, f"label {kinds['label']}, size int, shard long, nodes binary, copies binary, vectors binary, "
                "graph binary"), "graphs")
    asking = graphs.select(*SPACE, F.col("shard").alias("q_shard"), F.col("nodes").alias("q_nodes"),
                           F.col("vectors").alias("q_vectors"))

    def search(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for i in range(len(frame)):
                yield pa.RecordBatch.from_pandas(
                    _search_shard(frame.slice(i, 1).to_pylist()[0], least, audited).astype("int64"),
                    preserve_index=False)

    found = saved(graphs.join(asking, SPACE).repartition(*SPACE, "shard", "q_shard")
                  .mapInArrow(search, "node long, links long, root long"), "vector-links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (folded.select(*SPACE, "code", "node", "copies").join(counts, "node", "left").join(parts, "node", "left")
               .select(*SPACE, "code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    keyed = coded.select("vec_id", *SPACE, F.when(F.col("vec_id").isNotNull(), F.col("code")).alias("code"))
    return keyed.join(classes, [*SPACE, "code"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and the group of every embedding, at a cosine of 0.98."""
    found = link_embeddings(read(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
