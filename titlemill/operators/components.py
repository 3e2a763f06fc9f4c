"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from titlemill.operators.joins import lookup
from titlemill.runtime import materialize

EDGES_PER_TASK = 1_000_000


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the edges and return the smallest index in each node's component."""
    roots = roots.copy()
    while len(src):
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_local_components(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the edges evenly and contract each partition's components into star graphs."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            endpoints = np.array(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(partition).columns
                ]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            parents = nodes[
                union_find(np.arange(len(nodes)), *indices.reshape(endpoints.shape))
            ]
            is_leaf = parents != nodes
            yield pa.record_batch(
                [nodes[is_leaf], parents[is_leaf]], ["node", "parent"]
            )

    partition_keys = ("node", "parent") if n_partitions > 1 else ()
    partitioned = edges.toDF("node", "parent").repartition(
        n_partitions, *partition_keys
    )
    return materialize(partitioned.mapInArrow(contract_partition, partitioned.schema))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = stack(lit(2), "node", lit(1), "parent", lit(0)).alias("id", "is_child")
    node_stats = edges.select(endpoints).groupBy("id")
    node_stats = node_stats.agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("n_links") > 1)).isEmpty()


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and hook its other parents to its smallest parent."""
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )
    joined = lookup(
        edges, min_parents.toDF("parent", "grandparent"), "parent", row_id="node"
    )
    is_min_parent = col("parent") == col("smallest")
    return joined.join(min_parents, "node").select(
        when(is_min_parent, col("node")).otherwise(col("smallest")).alias("one"),
        coalesce("grandparent", "parent").alias("other"),
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node id.

    ``edges`` must be materialized and have two integer columns. The smallest node of each component
    is omitted from the result. Each iteration halves the tree depth, so a chain converges in a
    logarithmic number of iterations.
    """
    current_edges, n_edges = edges, edges.count()
    while True:
        n_partitions = n_edges // links_per_task + 1
        star_edges = _contract_local_components(current_edges, n_partitions)
        if n_partitions == 1 or _is_star_forest(star_edges):
            return star_edges.toDF("node", "component")
        current_edges = _hook_and_jump(star_edges).distinct()
        n_edges = star_edges.count()
