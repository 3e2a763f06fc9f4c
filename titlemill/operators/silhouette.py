"""Compute silhouette scores for all points in linear time, without a pairwise join.

A point's mean squared distance to a cluster follows exactly from the cluster's mean and variance.
Its mean Euclidean distance is estimated by multiplying the exact root mean square (RMS) distance by
the mean-to-RMS ratio over the cluster's landmarks. Landmarks are an importance sample that includes
every high-weight point and outlier. Small clusters are sampled in full, so their results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.functions.matrices import (
    weighted_moments,
    nearest,
    row_batch_slices,
    squared_norms,
    sum_by_group,
    to_matrix,
    to_vectors,
)
from titlemill.operators.kmeans import Clustering
from titlemill.operators.points import sum_over_batches
from titlemill.runtime import collect_bounded, materialize, create_small_dataframe

# Clusters of up to this many rows are sampled in full; larger ones get about twice this many landmarks.
N_LANDMARKS = 256
# Capped because every task holds the moments of all labels in memory.
MAX_LABELS = 100_000
# Clusters are grouped into scans of about this many landmarks each.
LANDMARKS_PER_SCAN = 500_000

_CLUSTERS_PER_BLOCK = 64
_DISTANCES_PER_BATCH = 4_000_000
_ROUNDING_TOLERANCE = 1e-13

# Returns the cluster assignment of each point in a batch, with one column per clustering.
Assigner = Callable[[pa.RecordBatch], np.ndarray]


def _mean_squared_distances(points: np.ndarray, moment_sums: np.ndarray) -> np.ndarray:
    """Compute each point's mean squared distance to each cluster from the summed moments."""
    mean_moments = moment_sums / np.maximum(moment_sums[:, :1], 1)
    scale = squared_norms(points)[:, None] + mean_moments[:, 1]
    sq_distances = scale - 2 * points @ mean_moments[:, 2:].T
    return np.where(sq_distances > _ROUNDING_TOLERANCE * scale, sq_distances, 0)


@dataclass(frozen=True)
class _Landmarks:
    """Sampled points, with their cluster assignment and sample weight for each clustering."""

    points: np.ndarray
    clusters: np.ndarray
    weights: np.ndarray

    def mean_to_rms(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the ratio of mean to RMS distance from each point to each cluster."""
        starts = range(0, len(clusters), _CLUSTERS_PER_BLOCK)
        blocks = (clusters[start : start + _CLUSTERS_PER_BLOCK] for start in starts)
        return np.hstack([self._ratios(points, block) for block in blocks])

    def _ratios(self, points: np.ndarray, block: np.ndarray) -> np.ndarray:
        in_block = np.isin(self.clusters, block).any(axis=1)
        landmarks = self.points[in_block]
        weights = (
            (self.clusters[in_block, :, None] == block)
            * self.weights[in_block, :, None]
        ).sum(axis=1)
        weights /= np.maximum(weights.sum(axis=0), 1)
        # Append two columns so that a single matrix product gives all squared distances.
        left = np.column_stack([points, squared_norms(points), np.ones(len(points))])
        right = np.column_stack(
            [-2 * landmarks, np.ones(len(landmarks)), squared_norms(landmarks)]
        ).T
        means = np.empty((len(points), len(block)))
        for rows in row_batch_slices(len(points), len(landmarks)):
            sq_distances = left[rows] @ right
            means[rows] = (
                np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)
                @ weights
            )
        rms = np.sqrt(np.abs(left @ (right @ weights)))
        return np.minimum(
            np.divide(means, rms, out=np.zeros_like(means), where=rms > 0), 1
        )


def _sample_landmarks(
    points: DataFrame,
    assign: Assigner,
    moment_sums: np.ndarray,
    target_clusters: np.ndarray,
    n_landmarks: int,
) -> _Landmarks:
    sizes = np.maximum(moment_sums[:, 0], 1)
    centroids = moment_sums[:, 2:] / sizes[:, None]
    inertia = np.maximum(
        moment_sums[:, 1] - sizes * squared_norms(centroids), _ROUNDING_TOLERANCE
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, clusters = to_matrix(batch["vector"]), assign(batch)
            weights = batch["weight"].to_numpy()[:, None]
            sq_distances = np.column_stack(
                [squared_norms(matrix - centroids[labels]) for labels in clusters.T]
            )
            importance = weights * (
                1 / sizes[clusters] + sq_distances / inertia[clusters]
            )
            probability = np.minimum(n_landmarks * importance, 1)
            sample_weights = np.where(
                batch["draw"].to_numpy()[:, None] <= probability,
                weights / probability,
                0,
            )
            is_sampled = (sample_weights * np.isin(clusters, target_clusters)).any(
                axis=1
            )
            columns = [
                to_vectors(values[is_sampled].astype(float))
                for values in (matrix, clusters, sample_weights)
            ]
            yield pa.record_batch(columns, ["point", "clusters", "weights"])

    schema = "point array<double>, clusters array<double>, weights array<double>"
    table = collect_bounded(
        points.mapInArrow(sample_partition, schema), 4 * LANDMARKS_PER_SCAN, "landmarks"
    )
    return _Landmarks(*map(to_matrix, table.columns))


def _silhouette_sums(
    points: DataFrame,
    assign: Assigner,
    ks: Sequence[int],
    dimension: int,
    n_landmarks: int | None,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the cluster sizes and per-cluster silhouette sums for each clustering.

    Uses squared Euclidean distance when ``n_landmarks`` is ``None`` or 0.
    """
    ends = np.cumsum(ks)
    starts, n_clusters = ends - ks, int(ends[-1])

    def assign_global_ids(batch: pa.RecordBatch) -> np.ndarray:
        return assign(batch) + starts

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        moments = weighted_moments(
            to_matrix(batch["vector"]), batch["weight"].to_numpy()
        )
        return sum(
            sum_by_group(moments, labels, n_clusters)
            for labels in assign_global_ids(batch).T
        )

    moment_sums = sum_over_batches(points, sum_moments, (n_clusters, dimension + 2))
    sizes = moment_sums[:, 0]

    def compute_min_distances(
        batch: pa.RecordBatch, clusters: np.ndarray, sample: _Landmarks | None
    ) -> np.ndarray:
        """Return each point's distances to its own and the nearest other cluster, per clustering.

        Values are running minimums over the clusters scanned so far.
        """
        matrix = to_matrix(batch["vector"])
        min_distances = []
        distances = _mean_squared_distances(matrix, moment_sums[clusters])
        if sample:
            distances = np.sqrt(distances) * sample.mean_to_rms(matrix, clusters)
        for labels, start, end in zip(assign_global_ids(batch).T, starts, ends):
            cluster_slice = slice(*clusters.searchsorted([start, end]))
            is_member = clusters[cluster_slice] == labels[:, None]
            min_distances += [
                distances[:, cluster_slice].min(1, initial=np.inf, where=mask)
                for mask in (is_member, ~is_member)
            ]
        previous_min = (
            to_matrix(batch["so_far"]) if "so_far" in batch.column_names else np.inf
        )
        return np.minimum(np.column_stack(min_distances), previous_min)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunk_size = _DISTANCES_PER_BATCH // n_clusters
        return (
            batch.slice(start, chunk_size)
            for start in range(0, batch.num_rows, chunk_size)
        )

    def append_min_distances(
        distance_fn: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            yield chunk.select(columns).append_column(
                "so_far", to_vectors(distance_fn(chunk))
            )

    def score_batch(distance_fn: Callable, batch: pa.RecordBatch) -> np.ndarray:
        distances = np.vstack([*map(distance_fn, split_batch(batch))]).T
        sums = np.zeros(n_clusters)
        for labels, own_distance, inter_distance in zip(
            assign_global_ids(batch).T, distances[::2], distances[1::2]
        ):
            intra_distance = (
                own_distance * sizes[labels] / np.maximum(sizes[labels] - 1, 1)
            )
            max_distance = np.maximum(intra_distance, inter_distance)
            is_defined = (max_distance > 0) & (sizes[labels] > 1)
            scores = np.divide(
                inter_distance - intra_distance,
                max_distance,
                out=np.zeros(len(labels)),
                where=is_defined,
            )
            sums += np.bincount(labels, scores * batch["weight"].to_numpy(), n_clusters)
        return sums

    def make_distance_fn(
        clusters: np.ndarray,
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        sample = (
            _sample_landmarks(
                points, assign_global_ids, moment_sums, clusters, n_landmarks
            )
            if n_landmarks
            else None
        )
        return partial(compute_min_distances, clusters=clusters, sample=sample)

    scan_ids = np.minimum(sizes, 2 * (n_landmarks or 0)).cumsum() // LANDMARKS_PER_SCAN
    *earlier_scans, last_scan = np.split(
        np.arange(n_clusters), np.flatnonzero(np.diff(scan_ids)) + 1
    )
    columns = points.columns
    schema = f"{points.schema.toDDL()}, so_far array<double>"
    for clusters in earlier_scans:
        points = materialize(
            points.mapInArrow(
                partial(append_min_distances, make_distance_fn(clusters)), schema
            )
        )
    sums = sum_over_batches(
        points, partial(score_batch, make_distance_fn(last_scan)), (n_clusters,)
    )
    return [(sizes[start:end], sums[start:end]) for start, end in zip(starts, ends)]


def score_clusterings(
    points: DataFrame, clusterings: Sequence[Clustering], n_landmarks: int = N_LANDMARKS
) -> dict[int, float]:
    """Return the mean Euclidean silhouette by k, skipping clusterings with an empty cluster."""
    valid_clusterings = [clustering for clustering in clusterings if clustering.is_full]
    if not valid_clusterings:
        return {}

    def assign(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"])
        return np.column_stack(
            [nearest(matrix, clustering.centres) for clustering in valid_clusterings]
        )

    ks = [clustering.k for clustering in valid_clusterings]
    results = _silhouette_sums(
        points, assign, ks, valid_clusterings[0].centres.shape[1], n_landmarks
    )
    return {k: float(sums.sum() / sizes.sum()) for k, (sizes, sums) in zip(ks, results)}


def score_labels(
    points: DataFrame,
    dimension: int,
    *,
    squared: bool = False,
    n_landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Return the mean silhouette per ``label`` and overall; both are null with only one label."""
    label_sizes = points.groupBy("label").sum("weight").toDF("label", "size")
    label_table = collect_bounded(label_sizes, MAX_LABELS, "labels").sort_by("label")
    labels = label_table["label"].to_numpy()
    sizes = label_table["size"].to_numpy()
    means, overall = [None] * len(labels), None
    if len(labels) > 1:

        def assign(batch: pa.RecordBatch) -> np.ndarray:
            return np.searchsorted(labels, batch["label"].to_numpy())[:, None]

        sample_size = None if squared else n_landmarks
        [(_, sums)] = _silhouette_sums(
            points, assign, [len(labels)], dimension, sample_size
        )
        means, overall = (sums / sizes).tolist(), float(sums.sum() / sizes.sum())
    return create_small_dataframe(
        points.sparkSession,
        [(*row, overall) for row in zip(labels.tolist(), sizes.tolist(), means)],
        "label int, n_points bigint, silhouette double, overall double",
    )
