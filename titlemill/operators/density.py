"""Exact DBSCAN using cosine similarity, without enumerating the pairs in dense regions.

Identical vectors are deduplicated into one weighted point. Each tile emits per-point neighbour
counts and reduces the edges between known core points to a spanning forest. Every other edge has
a low-degree endpoint, so a tile's output is linear in its row count. Comparisons are skipped
entirely within dense regions larger than a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from titlemill.operators.centroids import OUTLIER
from titlemill.operators.components import connected_components, union_find
from titlemill.operators.crowds import mark_dense_regions
from titlemill.operators.joins import lookup
from titlemill.operators.neighbours import (
    BLOCK_ROWS,
    build_exact_tiles,
    find_tile_pairs,
    build_tiles_excluding_dense_pairs,
)
from titlemill.operators.ordering import with_rank
from titlemill.runtime import materialize

MIN_COSINE = 0.9
MIN_NEIGHBOURS = 10
MIN_TOPIC_SIZE = 10


def _scan_tiles(
    points: DataFrame, min_cosine: float, min_neighbours: int, block_rows: int
) -> DataFrame:
    """Return rows of ``id`` with either a ``neighbours`` count or an edge to point ``other``."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids = tile["id"].to_numpy()
        weights = tile["weight"].to_numpy()
        indices = np.arange(len(ids))
        n_neighbours = np.zeros(len(ids), np.int64)
        roots = indices
        edges = []
        for src, dst in find_tile_pairs(tile, min_cosine):
            np.add.at(n_neighbours, src, weights[dst])
            np.add.at(n_neighbours, dst, weights[src])
            is_core = n_neighbours + weights >= min_neighbours
            both_core = is_core[src] & is_core[dst]
            roots = union_find(roots, src[both_core], dst[both_core])
            edges.append((src[~both_core], dst[~both_core]))
        edges.append((indices[roots != indices], roots[roots != indices]))
        src, dst = map(np.concatenate, zip(*edges))
        count_table = pa.table({"id": ids, "neighbours": n_neighbours}).filter(
            n_neighbours > 0
        )
        edge_table = pa.table({"id": ids[src], "other": ids[dst]})
        return pa.concat_tables([count_table, edge_table], promote_options="default")

    schema = "id bigint, neighbours bigint, other bigint"
    marked = mark_dense_regions(points, min_cosine, min_neighbours, min_size=block_rows)
    if marked is None:
        return build_exact_tiles(points, min_cosine, block_rows).applyInArrow(
            summarise_tile, schema
        )
    tile_results = build_tiles_excluding_dense_pairs(
        marked, min_cosine, block_rows
    ).applyInArrow(summarise_tile, schema)
    # Replace the skipped pairs: dense-region points get enough neighbours and an edge to their root.
    dense_results = marked.filter(col("crowd").isNotNull()).select(
        "id", lit(min_neighbours), "crowd"
    )
    return tile_results.union(dense_results)


def _cluster_points(
    points: DataFrame, scan_results: DataFrame, min_neighbours: int
) -> DataFrame:
    """Return ``id``, ``weight``, ``is_core`` and cluster id ``group`` for each non-noise point."""
    combined = points.select("id", "weight").unionByName(
        scan_results, allowMissingColumns=True
    )
    classified = combined.groupBy("id").agg(
        F.sum("weight").alias("weight"),
        (F.sum(coalesce("weight", "neighbours")) >= min_neighbours).alias("is_core"),
    )
    classified = materialize(classified)
    core_flags = classified.select("id", "is_core")
    edges = scan_results.filter(col("other").isNotNull()).select("id", "other")
    edges = lookup(
        edges, core_flags.toDF("other", "other_is_core"), "other", row_id="id"
    )
    edges = materialize(lookup(edges, core_flags, "id", row_id="other"))

    is_core = col("is_core")
    other_is_core = col("other_is_core")
    components = connected_components(
        edges.filter(is_core & other_is_core).select("id", "other")
    )
    border_id = when(is_core, col("other")).otherwise(col("id")).alias("id")
    core_id = when(is_core, col("id")).otherwise(col("other"))
    border_to_core = (
        edges.filter(is_core != other_is_core)
        .groupBy(border_id)
        .agg(F.min(core_id).alias("node"))
    )
    assigned = classified.join(border_to_core, "id", "left").withColumn(
        "node", when(is_core, col("id")).otherwise(col("node"))
    )
    clustered = assigned.filter(col("node").isNotNull()).join(
        components, "node", "left"
    )
    return materialize(
        clustered.select(
            "id", "weight", "is_core", coalesce("component", "node").alias("group")
        )
    )


def _map_rows_to_points(df: DataFrame, points: DataFrame) -> DataFrame:
    """Map each row ``id`` to its deduplicated ``point``, joining only on duplicated vectors."""
    duplicates = points.filter(col("weight") > 1).select(
        "vector", col("id").alias("point")
    )
    joined = lookup(df, duplicates, "vector", row_id="id")
    return joined.select("id", coalesce("point", "id").alias("point"))


def cluster_by_density(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_neighbours: int = MIN_NEIGHBOURS,
    min_topic_size: int = MIN_TOPIC_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run DBSCAN and return each row's ``id``, ``is_core`` and ``topic``.

    ``vector`` must be non-zero or null. A row with at least ``min_neighbours`` neighbours,
    including itself, is a core point. Connected core points form a cluster, and each border point
    joins the cluster of its lowest-id core neighbour. Clusters with at least ``min_topic_size``
    rows become topics, numbered by descending size with ties broken by smallest id.
    """
    points = df.filter(col("vector").isNotNull()).groupBy("vector")
    points = materialize(
        points.agg(F.min("id").alias("id"), count("*").alias("weight"))
    )
    scan_results = materialize(
        _scan_tiles(points, min_cosine, min_neighbours, block_rows)
    )
    members = _cluster_points(points, scan_results, min_neighbours)

    clusters = members.groupBy("group").agg(
        F.sum("weight").alias("size"), F.min("id").alias("first")
    )
    large_clusters = clusters.filter(col("size") >= min_topic_size)
    topics = with_rank(large_clusters, [], [desc("size"), "first"], "rank").select(
        "group", "rank"
    )
    point_topics = lookup(members, topics, "group", row_id="id").withColumnRenamed(
        "id", "point"
    )
    return lookup(
        _map_rows_to_points(df, points), materialize(point_topics), "point", row_id="id"
    ).select(
        "id",
        coalesce("is_core", lit(False)).alias("is_core"),
        coalesce(col("rank") - 1, lit(OUTLIER)).cast("int").alias("topic"),
    )
