"""Detect dense regions that are too large for all-pairs comparison.

These regions are dense enough that even a small sample contains a connected set of their core
points, which serve as landmarks. A point with enough landmark neighbours is also a core point and
is connected to them, so density clustering can skip the pairs within a region. The sample affects
only performance, never the clustering result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from titlemill.functions.matrices import row_batch_slices, to_matrix, normalise_rows
from titlemill.operators.components import union_find
from titlemill.operators.points import SEED, random_draw
from titlemill.runtime import collect_bounded, materialize

SAMPLE_POINTS = 2048

# Margin above the cosine threshold, so rounding errors cannot produce false neighbours.
_COSINE_TOLERANCE = 1e-9


def _select_landmarks(
    sample: pa.Table, min_cosine: float, min_neighbours: int, min_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each landmark's unit vector and region id (the id of the region's root landmark)."""
    unit_vectors = normalise_rows(to_matrix(sample["vector"]))
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine + _COSINE_TOLERANCE
    is_core = adjacency.sum(axis=1) >= min_neighbours
    roots = union_find(
        np.arange(len(unit_vectors)),
        *np.nonzero(adjacency & is_core & is_core[:, None]),
    )
    is_landmark = is_core & (
        np.bincount(roots)[roots] > min_fraction * len(unit_vectors)
    )
    return unit_vectors[is_landmark], sample["id"].to_numpy()[roots[is_landmark]]


def mark_dense_regions(
    points: DataFrame, min_cosine: float, min_neighbours: int, min_size: int
) -> DataFrame | None:
    """Add each point's dense region id as ``crowd`` and materialize the result.

    Return ``None`` if no region's estimated size exceeds ``min_size``. ``crowd`` is null outside
    dense regions. Otherwise the point is a core point, connected through other core points to the
    point whose ``id`` equals ``crowd``.
    """
    n_points = points.count()
    if n_points <= min_size:
        return None
    sample_df = points.filter(random_draw(SEED, "id") <= SAMPLE_POINTS / n_points)
    sample = collect_bounded(sample_df, 2 * SAMPLE_POINTS, "sampled points").sort_by(
        "id"
    )
    landmarks, region_ids = _select_landmarks(
        sample, min_cosine, min_neighbours, min_size / n_points
    )
    if not len(landmarks):
        return None

    def match_landmarks(unit_vectors: np.ndarray) -> pa.Array:
        cosines = unit_vectors @ landmarks.T
        n_neighbours = (cosines >= min_cosine + _COSINE_TOLERANCE).sum(axis=1)
        return pa.array(
            region_ids[cosines.argmax(axis=1)],
            mask=n_neighbours < max(min_neighbours, 1),
        )

    @arrow_udf("bigint")
    def assign_region(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(to_matrix(vectors))
        return pa.concat_arrays(
            [
                match_landmarks(unit_vectors[batch])
                for batch in row_batch_slices(len(unit_vectors), len(landmarks))
            ]
        )

    return materialize(points.withColumn("crowd", assign_region("vector")))
