"""Near-duplicate detection by embedding cosine similarity, with one HNSW graph per shard.

Identical vectors are deduplicated into nodes, which are hash-partitioned into shards of bounded
size. Every node queries every shard's graph, with a beam width validated against brute force, and
candidates are verified in double precision. Each task counts the links between two shards and runs
union-find locally, so the pairs of a large group are never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
    zeroifnull,
)

from titlemill.functions.matrices import to_matrix, normalise_rows
from titlemill.llm.groups import assign_components
from titlemill.llm.hnsw import HnswGraph
from titlemill.llm.shard_search import SearchSettings, Shard, find_shard_links
from titlemill.operators.components import union_find
from titlemill.operators.joins import broadcast_if_small, lookup
from titlemill.runtime import materialize

MIN_COSINE = 0.9

# Each shard, and each pair of shards, gets its own task, up to this limit.
_MAX_TASKS = 100_000


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = to_matrix(table["vector"])
    # Scale by a power of two so squaring cannot overflow or underflow, without losing precision.
    exponents = np.frexp(abs(vectors).max(axis=1, keepdims=True))[1]
    return normalise_rows(np.ldexp(vectors, -exponents))


def _build_nodes(df: DataFrame) -> DataFrame:
    """Return one node per distinct valid vector, with a node id, row count and smallest row id."""
    grouped = df.dropna(subset="digest").groupBy("digest", "vector")
    grouped = grouped.agg(F.min("id").alias("first_id"), count("*").alias("n_rows"))
    return materialize(grouped.withColumn("node", monotonically_increasing_id()))


def _plan_shards(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Compute the number of shards for each vector dimension (``width``)."""
    width_counts = nodes.groupBy(array_size("vector").alias("width")).count()
    n_required = ceil(col("count") * col("width") / settings.shard_cells)
    n_shards = greatest(n_required, least(lit(settings.min_shards), "count")).cast(
        "int"
    )
    return broadcast_if_small(width_counts.select("width", n_shards.alias("n_shards")))


def _build_index(
    nodes: DataFrame, shard_plan: DataFrame, n_tasks: int, settings: SearchSettings
) -> DataFrame:
    """Materialize the HNSW graphs: each node's ``shard``, position (``place``) and neighbours."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("digest").drop_columns("digest")
        layers = HnswGraph.build(
            _unit_vectors(members), settings.degree, settings.build_beam
        ).layers
        positions = np.arange(len(members))
        neighbours = [
            [layer[pos] for layer in layers if pos < len(layer)] for pos in positions
        ]
        neighbours = pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        return members.append_column("place", [positions]).append_column(
            "neighbours", neighbours
        )

    sharded = nodes.withColumn("width", array_size("vector")).join(shard_plan, "width")
    sharded = sharded.withColumn("shard", pmod(F.hash("digest"), "n_shards")).drop(
        "first_id"
    )
    schema = f"{sharded.drop('digest').schema.toDDL()}, place bigint, neighbours array<array<int>>"
    shards = sharded.repartitionById(n_tasks, "shard").groupBy("width", "shard")
    return materialize(shards.applyInArrow(build_shard_graph, schema))


def _load_shard(members: pa.Table) -> Shard:
    neighbours = members["neighbours"].combine_chunks()
    layer_counts = pc.list_value_length(neighbours).to_numpy()
    layers = [
        to_matrix(
            pc.list_element(neighbours[: (layer_counts > level).sum()], level), np.int32
        )
        for level in range(layer_counts[0])
    ]
    vectors = _unit_vectors(members)
    return Shard(vectors, HnswGraph(vectors, layers))


def _search_shard_pairs(
    index: DataFrame, n_tasks: int, min_cosine: float, settings: SearchSettings
) -> DataFrame:
    """Return each linked node's ``n_linked`` row count and union-find ``root``, per shard pair."""

    def search_pair(members: pa.Table) -> pa.Table:
        members = members.sort_by([("shard", "ascending"), ("place", "ascending")])
        shard_ids = sorted({members["shard"][0].as_py(), members["partner"][0].as_py()})
        shard_tables = [
            members.filter(pc.field("shard") == shard_id) for shard_id in shard_ids
        ]
        weights = members["n_rows"].to_numpy()
        roots = np.arange(len(members))
        n_linked = np.zeros(len(members))
        if all(map(len, shard_tables)):
            for src, dst in find_shard_links(
                list(map(_load_shard, shard_tables)), min_cosine, settings
            ):
                n_linked += np.bincount(src, weights[dst], len(members))
                n_linked += np.bincount(dst, weights[src], len(members))
                roots = union_find(roots, src, dst)
        nodes = members["node"]
        columns = {
            "node": nodes,
            "root": nodes.take(roots),
            "n_linked": n_linked.astype(np.int64),
        }
        return pa.table(columns).filter(n_linked > 0)

    replicated = index.withColumn(
        "partner", explode(sequence(lit(0), col("n_shards") - 1))
    )
    low = least("shard", "partner")
    high = greatest("shard", "partner").cast("bigint")
    pair_id = shiftright(high * (high + 1), 1) + low
    replicated = replicated.withColumns(
        {"meeting": pair_id, "task": (pair_id % n_tasks).cast("int")}
    )
    shard_pairs = replicated.repartitionById(n_tasks, "task").groupBy(
        "task", "width", "meeting"
    )
    return materialize(
        shard_pairs.applyInArrow(
            search_pair, "node bigint, root bigint, n_linked bigint"
        )
    )


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: SearchSettings = SearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity is at least ``min_cosine``, including duplicate rows.
    ``component_id`` is the smallest id in a row's connected component, and rows with that id are
    kept. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. A null id is kept only if all ids in its
    component are null. Empty input returns an empty result.
    """
    vector = vectors[vector_col]
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    digest = when(is_valid, unhex(sha2(vector.cast("string"), 256)))
    hashed = vectors.select(vectors[id_col], vector, digest).toDF(
        "id", "vector", "digest"
    )
    hashed = materialize(hashed)
    nodes = _build_nodes(hashed)
    shard_plan = _plan_shards(nodes, settings)
    n_shards = shard_plan.agg(F.max("n_shards")).first()[0] or 1
    index = _build_index(nodes, shard_plan, min(n_shards, _MAX_TASKS), settings)
    n_shard_pairs = n_shards * (n_shards + 1) // 2
    matches = _search_shard_pairs(
        index, min(n_shard_pairs, _MAX_TASKS), min_cosine, settings
    )

    groups = assign_components(nodes.drop("vector"), matches.select("node", "root"))
    link_counts = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    n_links = (zeroifnull("n_linked") + col("n_rows") - 1).alias("n_links")
    groups = groups.join(link_counts, "node", "left").select(
        "digest", n_links, "component_id"
    )
    component_id = coalesce("component_id", "id")
    return lookup(
        hashed.drop("vector"), materialize(groups), "digest", row_id="id"
    ).select(
        col("id").alias(id_col),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
