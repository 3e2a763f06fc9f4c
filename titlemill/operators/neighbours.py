"""Cosine similarity self-join that avoids comparing all pairs of vectors.

Points are partitioned into overlapping cells so that neighbours share at least one cell:

* The exact search uses the Voronoi cells of a few pivots. Neighbours in different cells lie on
  opposite sides of the hyperplane between the two pivots, so one of them is within half the search
  radius of it. Each point is therefore assigned to its home cell (as a *resident*) and replicated
  to every cell whose boundary is within that margin (as a *visitor*).
* The approximate search uses the same cells with less replication. Few pairs are perpendicular to
  a boundary, so a much smaller margin finds nearly all of them. The margin is estimated from the
  true pairs of a sample.

Each cell is split into blocks, and a task compares one pair of blocks (a *tile*) by matrix
multiplication. This spreads dense regions across many tasks and emits rows only for matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    when,
)

from titlemill.functions.matrices import (
    centroid_scores,
    nearest,
    row_batch_slices,
    squared_norms,
    to_matrix,
    normalise_rows,
)
from titlemill.operators.joins import broadcast_if_small
from titlemill.operators.kmeans import sample_for_seeding, seed_centres
from titlemill.operators.points import (
    SEED,
    random_draw,
    sample_points,
    sum_over_batches,
)
from titlemill.runtime import materialize, get_shuffle_partitions

BLOCK_ROWS = 20_000
MAX_PIVOTS = 4096
MISS_PROBABILITY = 0.01
# Number of sampled points compared with all others to estimate the approximate search's margin.
N_PROBES = 2048

_REACH_STEPS = 64
_ROUNDING_TOLERANCE = 1e-6
_STRIP_ROWS, _STRIP_COLUMNS = 256, 512

# Kinds of point within a cell, in block numbering order. A "crowd" is a dense group of points.
_KINDS = _CROWD_RESIDENT, _RESIDENT, _VISITOR, _CROWD_VISITOR = range(4)
# Inclusive range of kinds that each kind is compared with. Visitor-visitor pairs are skipped, as
# are pairs within the cell's dense group.
_FIRST_PARTNER_KIND = [_RESIDENT, _CROWD_RESIDENT, _CROWD_RESIDENT, _RESIDENT]
_LAST_PARTNER_KIND = [_VISITOR, _CROWD_VISITOR, _RESIDENT, _RESIDENT]

# Batches of pairs from a tile, each as two arrays of row indices.
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _with_sampling_columns(points: DataFrame, seed: int) -> DataFrame:
    return points.withColumns({"weight": lit(1), "draw": random_draw(seed, "id")})


def _half_radius(min_cosine: float) -> float:
    return math.sqrt(max(2 - 2 * min_cosine, 0)) / 2


def _choose_pivots(points: DataFrame) -> np.ndarray:
    n_pivots = min(math.isqrt(points.count()) // 4 + 2, MAX_PIVOTS)
    sample, weights = sample_for_seeding(_with_sampling_columns(points, SEED), n_pivots)
    return seed_centres(
        normalise_rows(sample), weights, n_pivots, np.random.default_rng(SEED)
    )


def _assign_voronoi_cells(
    points: DataFrame, pivots: np.ndarray, margin: float
) -> DataFrame:
    """Emit each point for its home cell and for every cell whose boundary is within ``margin``."""

    def assign_batch(unit_vectors: np.ndarray) -> pa.Array:
        scores = centroid_scores(unit_vectors, pivots)
        home_cells = scores.argmax(axis=1)
        home_pivots = pivots[home_cells]
        pivot_distances = np.sqrt(
            np.abs(
                squared_norms(home_pivots)[:, None]
                - 2 * centroid_scores(home_pivots, pivots)
            )
        )
        score_gaps = scores.max(axis=1, keepdims=True) - scores
        within_margin = score_gaps <= margin * pivot_distances + _ROUNDING_TOLERANCE
        offsets = np.append(0, within_margin.sum(axis=1).cumsum()).astype(np.int32)
        cells = pa.ListArray.from_arrays(
            offsets, np.flatnonzero(within_margin) % len(pivots)
        )
        return pa.StructArray.from_arrays([home_cells, cells], ["home", "cells"])

    @arrow_udf("home bigint, cells array<bigint>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(to_matrix(vectors))
        return pa.concat_arrays(
            [
                assign_batch(unit_vectors[rows])
                for rows in row_batch_slices(len(unit_vectors), len(pivots))
            ]
        )

    assigned = points.withColumn("_found", find_cells("vector")).select(
        *points.columns, "_found.*"
    )
    members = materialize(assigned).withColumn("cell", explode("cells"))
    # Only the row in a point's home cell needs the list of cells it is replicated to.
    return members.withColumn("cells", when(col("cell") == col("home"), col("cells")))


def _estimate_overlap_margin(
    points: DataFrame, pivots: np.ndarray, min_cosine: float, miss_probability: float
) -> float:
    """Estimate the smallest margin that misses at most ``miss_probability`` of the probes' pairs.

    The bound must hold both over all pairs and averaged per probe, so dense regions cannot mask
    missed pairs in sparse ones. Falls back to the exact search's margin if there are too few pairs.
    """
    probes = normalise_rows(
        sample_points(_with_sampling_columns(points, SEED + 1), N_PROBES)[0]
    )
    margins = np.linspace(0, _half_radius(min_cosine), _REACH_STEPS + 1)
    probe_cells = nearest(probes, pivots)

    def count_pairs_by_margin(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalise_rows(to_matrix(batch["vector"]))
        counts = np.zeros((len(probes), len(margins)))
        cells = nearest(unit_vectors, pivots)
        for rows in row_batch_slices(len(unit_vectors), len(probes)):
            cosines = probes @ unit_vectors[rows].T
            probe_idx, match_idx = np.nonzero(
                (cosines >= min_cosine) & (cosines < 1 - _ROUNDING_TOLERANCE)
            )
            probe_pivots = pivots[probe_cells[probe_idx]]
            match_pivots = pivots[cells[rows][match_idx]]
            midpoints = (probe_pivots + match_pivots) / 2
            normals = normalise_rows(probe_pivots - match_pivots)
            endpoints = np.stack([probes[probe_idx], unit_vectors[rows][match_idx]])
            required_margins = np.abs(
                ((endpoints - midpoints) * normals).sum(axis=2)
            ).min(axis=0)
            np.add.at(
                counts,
                (
                    probe_idx,
                    margins.searchsorted(required_margins).clip(max=_REACH_STEPS),
                ),
                1,
            )
        return counts

    counts = sum_over_batches(
        points, count_pairs_by_margin, (len(probes), len(margins))
    )
    counts = counts[counts.any(axis=1)]
    n_pairs = counts.sum(axis=1, keepdims=True)
    n_missed = n_pairs - counts.cumsum(axis=1)
    # Add-one smoothing keeps the estimate conservative for small samples.
    pair_miss_rate = (n_missed.sum(axis=0) + 1) / (n_pairs.sum() + 1)
    probe_miss_rate = ((n_missed / n_pairs).sum(axis=0) + 1) / (len(counts) + 1)
    return margins[np.maximum(pair_miss_rate, probe_miss_rate) <= miss_probability].min(
        initial=margins[-1]
    )


def _with_block_starts(members: DataFrame, block_rows: int) -> DataFrame:
    """Add ``starts``: the cell's first block index for each kind, then its total block count."""
    min_blocks = [int(kind in (_RESIDENT, _VISITOR)) for kind in _KINDS]
    n_blocks = (
        greatest(
            ceil(count_if(col("kind") == kind) / block_rows), lit(min_blocks[kind])
        )
        for kind in _KINDS
    )
    starts = array(*accumulate(n_blocks, initial=lit(0))).cast("array<int>")
    default_starts = lit(list(accumulate(min_blocks, initial=0)))
    overrides = (
        members.groupBy("cell")
        .agg(starts.alias("starts"))
        .filter(col("starts") != default_starts)
    )
    joined = members.join(broadcast_if_small(overrides), "cell", "left")
    return joined.withColumn("starts", coalesce("starts", default_starts))


def _group_into_tiles(
    members: DataFrame, block_rows: int, in_crowd: Column | bool = False
) -> GroupedData:
    """Split each cell into blocks and group the rows by the block pairs to compare."""
    is_visitor = col("cell") != col("home")
    in_crowd = lit(in_crowd)
    kind = (
        when(is_visitor & in_crowd, _CROWD_VISITOR)
        .when(is_visitor, _VISITOR)
        .when(in_crowd, _CROWD_RESIDENT)
        .otherwise(_RESIDENT)
    )
    with_starts = _with_block_starts(members.withColumn("kind", kind), block_rows)
    starts, kind = col("starts"), col("kind")
    block = starts[kind] + pmod(F.hash("id", "cell"), starts[kind + 1] - starts[kind])
    first_kind = lit(_FIRST_PARTNER_KIND)[kind]
    last_kind = lit(_LAST_PARTNER_KIND)[kind]
    partner_block = explode(sequence(starts[first_kind], starts[last_kind + 1] - 1))
    tile_keys = ("cell", "first_block", "second_block")
    return (
        with_starts.select(
            *members.columns, block.alias("block"), partner_block.alias("partner")
        )
        .withColumn("first_block", least("block", "partner"))
        .withColumn("second_block", greatest("block", "partner"))
        .drop("partner")
        # Tiles are compute-heavy for their byte size, so their partitions must not be coalesced.
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def build_exact_tiles(
    points: DataFrame, min_cosine: float, block_rows: int = BLOCK_ROWS
) -> GroupedData:
    """Group points into tiles so that ``find_tile_pairs`` finds each pair in exactly one tile.

    ``points`` must be materialized and have an ``id`` and a non-zero ``vector``.
    """
    members = _assign_voronoi_cells(
        points, _choose_pivots(points), _half_radius(min_cosine)
    )
    return _group_into_tiles(members, block_rows)


def build_tiles_excluding_dense_pairs(
    points: DataFrame, min_cosine: float, block_rows: int
) -> GroupedData:
    """Like ``build_exact_tiles``, but skip pairs within each cell's largest ``crowd`` group."""
    dense_group = col("crowd")
    # Multiple pivots in one dense group would only replicate its points across their cells.
    pivots = _choose_pivots(
        points.filter(dense_group.isNull() | (dense_group == col("id")))
    )
    members = _assign_voronoi_cells(points, pivots, _half_radius(min_cosine))
    largest_groups = members.groupBy("cell").agg(
        mode(dense_group, deterministic=True).alias("largest")
    )
    members = members.join(broadcast_if_small(largest_groups), "cell")
    return _group_into_tiles(
        members, block_rows, in_crowd=dense_group == col("largest")
    )


def _duplicate_pair_mask(
    tile: pa.Table, resident_idx: np.ndarray, visitor_idx: np.ndarray
) -> np.ndarray:
    """Flag the pairs that another cell already emits.

    Two points replicated to each other's cells are compared twice; the lower cell ID keeps the pair.
    """
    visitor_home_cells = tile["home"].to_numpy()[visitor_idx]
    resident_cells = tile["cells"].take(resident_idx).combine_chunks()
    pair_idx = pc.list_parent_indices(resident_cells).to_numpy()
    is_mutual = np.zeros(len(resident_idx), bool)
    is_mutual[
        pair_idx[resident_cells.flatten().to_numpy() == visitor_home_cells[pair_idx]]
    ] = True
    return is_mutual & (visitor_home_cells < tile["cell"][0].as_py())


def _cosines(
    unit_vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left_idx))
    for batch in row_batch_slices(len(left_idx), unit_vectors.shape[1]):
        cosines[batch] = np.einsum(
            "ij,ij->i", unit_vectors[left_idx[batch]], unit_vectors[right_idx[batch]]
        )
    return cosines


def find_tile_pairs(tile: pa.Table, min_cosine: float) -> Pairs:
    """Yield the row indices of a tile's pairs with cosine similarity of at least ``min_cosine``.

    Similarities are computed in float32, which is twice as fast and accurate enough for nearly all
    pairs. Pairs within rounding error of the threshold are rechecked in float64.
    """
    blocks = tile["block"].to_numpy()
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    left_rows = np.flatnonzero(blocks == first_block)
    right_rows = np.flatnonzero(blocks == second_block)
    if not len(left_rows) or not len(right_rows):
        return
    unit_vectors = normalise_rows(to_matrix(tile["vector"]))
    left_f32 = unit_vectors[left_rows].astype(np.float32)
    right_f32 = unit_vectors[right_rows].astype(np.float32)
    error_bound = (unit_vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    has_visitors = tile["home"][right_rows[0]] != tile["cell"][0]
    for row_start in range(0, len(left_rows), _STRIP_ROWS):
        strip = left_f32[row_start : row_start + _STRIP_ROWS]
        candidates = []
        for col_start in range(
            row_start if first_block == second_block else 0,
            len(right_rows),
            _STRIP_COLUMNS,
        ):
            cosines_f32 = strip @ right_f32[col_start : col_start + _STRIP_COLUMNS].T
            row, column = np.divmod(
                np.flatnonzero(cosines_f32 >= min_cosine - error_bound),
                cosines_f32.shape[1],
            )
            candidates.append(
                (
                    left_rows[row_start + row],
                    right_rows[col_start + column],
                    cosines_f32[row, column],
                )
            )
        left_idx, right_idx, cosines_f32 = map(np.concatenate, zip(*candidates))
        is_match = cosines_f32 >= min_cosine + error_bound
        is_match[~is_match] = (
            _cosines(unit_vectors, left_idx[~is_match], right_idx[~is_match])
            >= min_cosine
        )
        if first_block == second_block:
            is_match &= left_idx < right_idx
        elif has_visitors and len(left_idx):
            is_match &= ~_duplicate_pair_mask(tile, left_idx, right_idx)
        if is_match.any():
            yield left_idx[is_match], right_idx[is_match]


def _tiles_to_pairs(tiles: GroupedData, min_cosine: float) -> DataFrame:
    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        ids = tile["id"].to_numpy()
        unit_vectors = normalise_rows(to_matrix(tile["vector"]))
        for left_idx, right_idx in find_tile_pairs(tile, min_cosine):
            columns = [
                *np.sort([ids[left_idx], ids[right_idx]], axis=0),
                _cosines(unit_vectors, left_idx, right_idx),
            ]
            yield pa.record_batch(columns, ["id_a", "id_b", "cosine"])

    return tiles.applyInArrow(emit_pairs, "id_a bigint, id_b bigint, cosine double")


def similar_pairs(
    points: DataFrame, min_cosine: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return every pair ``id_a < id_b`` with ``cosine >= min_cosine`` exactly once."""
    return _tiles_to_pairs(
        build_exact_tiles(materialize(points), min_cosine, block_rows), min_cosine
    )


def find_approximate_pairs(
    points: DataFrame,
    min_cosine: float,
    miss_probability: float = MISS_PROBABILITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximate ``similar_pairs`` with a recall of about ``1 - miss_probability``."""
    materialized = materialize(points)
    pivots = _choose_pivots(materialized)
    margin = _estimate_overlap_margin(
        materialized, pivots, min_cosine, miss_probability
    )
    return _tiles_to_pairs(
        _group_into_tiles(
            _assign_voronoi_cells(materialized, pivots, margin), block_rows
        ),
        min_cosine,
    )
