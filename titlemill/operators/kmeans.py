"""K-means for multiple cluster counts and initialisations at once.

A sweep over nine values of k with ten initialisations each is ninety fits. Spark ML would scan the
data for every iteration of every fit; here each scan updates all fits that have not converged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from titlemill.functions.matrices import (
    centroid_scores,
    weighted_moments,
    nearest,
    squared_norms,
    sum_by_group,
    to_matrix,
)
from titlemill.operators.points import SEED, sample_points, sum_over_batches
from titlemill.runtime import create_small_dataframe

N_INIT = 10
MAX_ITERATIONS = 300
# A fit has converged when at most this fraction of the rows is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005

_SEEDING_POINTS = 2048
_SEEDING_POINTS_PER_CENTRE = 8
_SEEDING_STEPS = 12
# Initialisations that converged on a large sample need few scans to converge on the full dataset.
_START_POINTS, _START_STEPS = 8192, 60

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clustering:
    """A k-means fit, with statistics from assigning each point to the nearest of ``centres``."""

    k: int
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    is_settled: bool = True

    @classmethod
    def from_totals(cls, k: int, centres: np.ndarray, totals: np.ndarray) -> Clustering:
        """Build a clustering from summed ``weighted_moments``. An empty cluster keeps its centre."""
        sizes = totals[:, 0]
        squares = totals[:, 1]
        sums = totals[:, 2:]
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        cost = max(float(squares.sum() - sizes @ squared_norms(means)), 0.0)
        return cls(k, centres, means, sizes, cost)

    @property
    def is_full(self) -> bool:
        """Whether all ``k`` clusters are non-empty."""
        return np.count_nonzero(self.sizes) == self.k

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each ``vector``'s ``cluster`` and its ``sq_distance`` to that cluster's mean."""
        centres, means = self.centres, self.means

        @arrow_udf("cluster int, sq_distance double")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            clusters = nearest(points, centres)
            fields = [clusters, squared_norms(points - means[clusters])]
            return pa.StructArray.from_arrays(fields, ["cluster", "sq_distance"])

        return rows.withColumn("_placed", assign_clusters("vector")).select(
            *rows.columns, "_placed.*"
        )

    def shares(self) -> list[tuple[int, int, float]]:
        """Return the ID, size and percentage of each cluster."""
        percentages = 100 * self.sizes / max(self.sizes.sum(), 1)
        return list(zip(range(self.k), map(int, self.sizes), percentages.tolist()))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the size, percentage and centre of each cluster."""
        return create_small_dataframe(
            spark,
            [(*stats, mean) for stats, mean in zip(self.shares(), self.means.tolist())],
            "cluster int, size bigint, percentage double, centre array<double>",
        )


def seed_centres(
    sample: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iterations: int = _SEEDING_STEPS,
) -> np.ndarray:
    """Pick up to ``k`` distinct centres from a sample by greedy k-means++ and Lloyd iterations."""
    sq_norms = squared_norms(sample)
    centre_indices = []
    min_sq_distances = np.full(len(sample), np.inf)
    sampling_weights = weights
    while len(centre_indices) < k and sampling_weights.any():
        candidates = rng.choice(
            len(sample),
            3 if centre_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        sq_distances = np.minimum(
            min_sq_distances,
            sq_norms - 2 * centroid_scores(sample, sample[candidates]).T,
        )
        best = (sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = np.where(
            sq_distances[best] > 1e-12 * sq_norms, sq_distances[best], 0
        )
        sampling_weights = min_sq_distances * weights
    centres = sample[centre_indices]
    moments = weighted_moments(sample, weights)
    for _ in range(max_iterations):
        totals = sum_by_group(moments, nearest(sample, centres), len(centres))
        centres, previous_centres = (
            Clustering.from_totals(k, centres, totals).means,
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres


def sample_for_seeding(
    points: DataFrame, k: int, min_points: int = _SEEDING_POINTS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample large enough to seed ``k`` centres."""
    return sample_points(points, max(min_points, _SEEDING_POINTS_PER_CENTRE * k))


def _init_clusterings(
    spark: SparkSession,
    sample: np.ndarray,
    weights: np.ndarray,
    starts: Sequence[tuple[int, int]],
    seed: int,
) -> list[Clustering]:
    """Fit each ``(k, start)`` on the sample and deduplicate. Sizes and costs are not yet computed."""

    @arrow_udf("binary")
    def fit_on_sample(run_ids: pa.Array) -> pa.Array:
        centre_sets = (
            seed_centres(
                sample,
                weights,
                k,
                np.random.default_rng([seed, k, start]),
                _START_STEPS,
            )
            for k, start in (starts[run_id] for run_id in run_ids.to_pylist())
        )
        return pa.array(
            [centres[np.lexsort(centres.T)].tobytes() for centres in centre_sets]
        )

    n_tasks = min(len(starts), spark.sparkContext.defaultParallelism)
    centres_df = spark.range(0, len(starts), 1, n_tasks).withColumn(
        "centres", fit_on_sample("id")
    )
    distinct_centres = {
        (starts[run_id][0], bytes(packed)): np.frombuffer(packed).reshape(
            -1, sample.shape[1]
        )
        for run_id, packed in sorted(centres_df.collect())
    }
    return [
        Clustering(k, centres, centres, np.zeros(0), np.inf)
        for (k, _), centres in distinct_centres.items()
    ]


def _step(
    points: DataFrame, fits: Sequence[Clustering]
) -> list[tuple[Clustering, float]]:
    """Run one Lloyd iteration and return each updated fit with its fraction of reassigned rows."""

    def compute_cluster_totals(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        values = np.asfortranarray(
            np.column_stack([weighted_moments(matrix, weights), weights])
        )
        totals = []
        for fit in fits:
            clusters = nearest(matrix, fit.means)
            previous_clusters = (
                nearest(matrix, fit.centres) if len(fit.sizes) else clusters
            )
            values[:, -1] = weights * (clusters != previous_clusters)
            totals.append(sum_by_group(values, clusters, len(fit.means)))
        return np.concatenate(totals)

    end_offsets = np.cumsum([len(fit.means) for fit in fits])
    all_totals = sum_over_batches(
        points, compute_cluster_totals, (end_offsets[-1], fits[0].means.shape[1] + 3)
    )
    n_rows = all_totals[: end_offsets[0], 0].sum()
    return [
        (
            Clustering.from_totals(fit.k, fit.means, fit_totals[:, :-1]),
            fit_totals[:, -1].sum() / n_rows,
        )
        for fit, fit_totals in zip(fits, np.split(all_totals, end_offsets[:-1]))
    ]


def _select_lowest_cost_fits(fits: Iterable[Clustering]) -> dict[int, Clustering]:
    return {fit.k: fit for fit in sorted(fits, key=lambda fit: (fit.k, -fit.cost))}


def fit_kmeans(
    points: DataFrame,
    k_values: Iterable[int],
    *,
    starts: int = N_INIT,
    seed: int = SEED,
    max_scans: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """For each k, return the fit with the lowest sum of squared distances over all points.

    Every initialisation runs to convergence. Fits that have not converged after ``max_scans``
    trigger a warning; if one still has the lowest cost, it is returned with ``is_settled=False``.
    """
    k_values = list(k_values)
    sample, weights = sample_for_seeding(points, max(k_values), _START_POINTS)
    if not len(sample):
        return {k: Clustering(k, sample, sample, np.zeros(0), 0.0) for k in k_values}
    all_starts = list(product(k_values, range(starts)))
    initial_fits = _init_clusterings(
        points.sparkSession, sample, weights, all_starts, seed
    )
    active, converged = [fit for fit, _ in _step(points, initial_fits)], []
    for _ in range(max_scans - 1):
        results = list(zip(active, _step(points, active)))
        converged += [
            fit
            for fit, (_, reassigned_fraction) in results
            if reassigned_fraction <= CONVERGENCE_TOLERANCE
        ]
        active = [
            updated
            for _, (updated, reassigned_fraction) in results
            if reassigned_fraction > CONVERGENCE_TOLERANCE
        ]
        if not active:
            break
    if active:
        logger.warning(
            "%d k-means starts had not settled after %d scans", len(active), max_scans
        )
    return _select_lowest_cost_fits(
        converged + [replace(fit, is_settled=False) for fit in active]
    )
