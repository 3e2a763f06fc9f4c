"""Brute-force reference implementations and test inputs for the geometric operators."""

import numpy as np
import pyarrow as pa

from tests.helpers import read_table_rows


def load_valid_embeddings(data_dir, keep_zero=False):
    """Return the ids, embeddings and labels of papers whose embedding has 32 finite values."""
    rows = [
        row
        for row in read_table_rows(data_dir, "paper_vectors")
        if len(row["embedding"] or ()) == 32
    ]
    matrix = np.array([row["embedding"] for row in rows], float)
    is_valid = np.isfinite(matrix).all(axis=1) & (keep_zero | matrix.any(axis=1))
    ids, labels = (
        np.array([row[name] for row in rows]) for name in ("record_id", "label")
    )
    return ids[is_valid], matrix[is_valid], labels[is_valid]


def normalise_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def pairwise_distances(x, y):
    squared_distances = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squared_distances, 0))


def silhouette_scores(points, labels):
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    distance_sums = pairwise_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    own_cluster_size = membership @ sizes
    intra_dist = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        own_cluster_size > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist).clip(1e-300),
        0,
    )


def distances_to_centroids(points, clusters):
    centroids = np.array(
        [points[clusters == label].mean(axis=0) for label in np.unique(clusters)]
    )
    return pairwise_distances(points, centroids)


def nearest_centroid_fraction(points, clusters):
    """Return the fraction of points assigned to their nearest centroid, including ties."""
    distances = distances_to_centroids(points, clusters)
    return np.mean(
        distances[np.arange(len(points)), clusters] <= distances.min(axis=1) + 1e-9
    )


def best_kmeans_cost(points, k, n_init=10):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        distances = pairwise_distances(points, centroids)
        for _ in range(40):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        costs.append((distances.min(axis=1) ** 2).sum())
    return min(costs)


def find_similar_pairs(ids, points, min_cosine):
    cosines = normalise_rows(points) @ normalise_rows(points).T
    index_pairs = zip(*np.nonzero((cosines >= min_cosine) & (ids[:, None] < ids)))
    return {(ids[a], ids[b]): cosines[a, b] for a, b in index_pairs}


def cohesion(vectors, groups):
    """Return the mean pairwise cosine similarity within groups (excluding -1) and overall."""

    def cosine_sum_and_count(unit_vectors):
        total = unit_vectors.sum(axis=0)
        return np.array(
            [
                total @ total - (unit_vectors**2).sum(),
                len(unit_vectors) * (len(unit_vectors) - 1),
            ]
        )

    unit_vectors, groups = normalise_rows(vectors), np.asarray(groups)
    within_group_totals = sum(
        cosine_sum_and_count(unit_vectors[groups == group])
        for group in set(groups) - {-1}
    )
    return np.divide(*within_group_totals), np.divide(
        *cosine_sum_and_count(unit_vectors)
    )


def to_dense_matrix(entries, ids, key_col, value_col="weight"):
    """Convert sparse (key, term, value) records to a dense matrix with one row per id."""
    row_index = {row_id: i for i, row_id in enumerate(ids)}
    column_index = {
        term: i for i, term in enumerate(sorted({entry["term"] for entry in entries}))
    }
    matrix = np.zeros((len(row_index), len(column_index)))
    for entry in entries:
        matrix[row_index[entry[key_col]], column_index[entry["term"]]] = entry[
            value_col
        ]
    return matrix


def make_vector_df(spark, matrix, **columns):
    return spark.createDataFrame(
        pa.table({"vector": matrix.tolist(), **columns})
    ).repartition(5)
