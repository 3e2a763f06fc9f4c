"""Select the number of clusters by silhouette score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from titlemill.operators.kmeans import Clustering, fit_kmeans
from titlemill.operators.silhouette import score_clusterings

MIN_K = 2
MAX_K = 10
MIN_ROWS_PER_CLUSTER = 10


@dataclass(frozen=True)
class Sweep:
    """The best clustering for each candidate k, with silhouette scores for the valid ones."""

    tried: range
    clusterings: dict[int, Clustering]
    scores: dict[int, float]

    @property
    def best_k(self) -> int:
        """The k with the highest score (smallest on ties), or ``MIN_K`` if no k was scored."""
        return max(sorted(self.scores), key=self.scores.get, default=MIN_K)

    @property
    def best_score(self) -> float | None:
        """The silhouette score of ``best_k``, or ``None`` if no k was scored."""
        return self.scores.get(self.best_k)

    @property
    def best(self) -> Clustering:
        """The clustering for ``best_k``."""
        return self.clusterings[self.best_k]


def sweep_cluster_counts(points: DataFrame, n_rows: int, max_k: int = MAX_K) -> Sweep:
    """Fit and score k-means for every k up to ``max_k`` that ``n_rows`` can support."""
    candidate_ks = range(MIN_K, min(max_k, n_rows // MIN_ROWS_PER_CLUSTER) + 1)
    clusterings = fit_kmeans(points, candidate_ks or [MIN_K])
    return Sweep(
        candidate_ks,
        clusterings,
        score_clusterings(points, [clusterings[k] for k in candidate_ks]),
    )
