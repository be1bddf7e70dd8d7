"""Distributed connected components, supporting components of any size or diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from brewline.operators.joins import lookup_join
from brewline.sources.scratch import Store

EDGE_SCHEMA = "node bigint, leader bigint"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to the component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"node": nodes[is_non_root], "leader": nodes[parent[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        build_star_edges(batch["node"].to_numpy(), batch["leader"].to_numpy())
        for batch in batches
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every component is a star, meaning that each node with a leader has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("leader", "node")).alias("follows", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.max("follows").alias("follows")
    )
    return degrees_df.filter((col("degree") > 1) & (col("follows") == 1)).count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to its minimum leader."""
    min_leaders_df = edges_df.groupBy(col("node").alias("via")).agg(
        F.min("leader").alias("lowest")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("leader", "via"), min_leaders_df, "via"
    )
    return joined_df.select("node", coalesce("lowest", "via").alias("leader"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other leaders to its minimum leader."""
    joined_df = lookup_join(
        edges_df, edges_df.groupBy("node").agg(F.min("leader").alias("lowest")), "node"
    )
    src_node = when(col("leader") == col("lowest"), col("node")).otherwise(
        col("leader")
    )
    return joined_df.select(
        src_node.alias("node"), col("lowest").alias("leader")
    ).distinct()


def connected_components(edges_df: DataFrame, materialize: Store) -> DataFrame:
    """Given ``(node, leader)`` edges, return every non-root node with its component's minimum node as ``leader``.

    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), so the iteration count grows logarithmically with component size. Each step is a partial
    min aggregation and a join that Spark can split. Between iterations, each edge batch is contracted locally.
    """
    while True:
        edges_df = materialize(edges_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))
