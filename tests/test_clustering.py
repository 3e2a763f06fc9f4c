"""Tests for k-means, silhouette scores and k selection against brute-force references."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import geometry
from tests.helpers import (
    read_csv_rows,
    write_input_table,
    read_run_log_values,
    read_table_rows,
)
from titlemill.operators import kmeans, silhouette
from titlemill.operators.kmeans import fit_kmeans
from titlemill.operators.points import distinct_points
from titlemill.operators.silhouette import score_labels
from titlemill.operators.sweep import sweep_cluster_counts
from titlemill.plans import clustering


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_kmeans_on_embeddings(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    ids, matrix, _ = geometry.load_valid_embeddings(folder)
    points = geometry.normalise_rows(matrix)
    actual = (
        clustering.kmeans_embeddings(spark, folder, tmp_path)
        .toPandas()
        .set_index("record_id")
    )
    assert sorted(actual.index) == sorted(ids)
    clusters = actual.cluster[ids].to_numpy()
    sq_distances = actual.sq_distance[ids].to_numpy()
    assert set(clusters) == set(range(10))
    centroid_distances = geometry.distances_to_centroids(points, clusters)[
        np.arange(len(ids)), clusters
    ]
    np.testing.assert_allclose(sq_distances, centroid_distances**2, atol=1e-12)
    assert geometry.nearest_centroid_fraction(points, clusters) >= 0.99
    assert sq_distances.sum() <= 1.05 * geometry.best_kmeans_cost(points, 10)
    assert read_run_log_values(spark, tmp_path)["metric", "cluster_3_size"] == str(
        (clusters == 3).sum()
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 10


def test_kmeans_on_input_larger_than_init_sample(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(2 * rng.normal(size=(8, 5))[rng.integers(8, size=20_000)])
    points[:3000] = points[0]
    df = geometry.make_vector_df(spark, points, id=np.arange(len(points)))
    model = fit_kmeans(distinct_points(df), [6])[6]
    clusters = model.assign(df).orderBy("id").toPandas().cluster.to_numpy()
    assert geometry.nearest_centroid_fraction(points, clusters) >= 0.99
    assert list(model.sizes) == list(np.bincount(clusters))
    assert model.cost <= 1.05 * geometry.best_kmeans_cost(points, 6)


def test_every_restart_converges_or_is_logged(spark, monkeypatch, caplog):
    vectors = np.random.default_rng(0).normal(size=(20_000, 8))
    points = distinct_points(geometry.make_vector_df(spark, vectors))
    original_step = kmeans._step
    shift_history = []

    def spy_step(points, models):
        results = original_step(points, models)
        shift_history.append([shift for _, shift in results])
        return results

    monkeypatch.setattr(kmeans, "_step", spy_step)
    assert fit_kmeans(points, [4])[4].is_settled
    assert (
        sum(
            shift <= kmeans.CONVERGENCE_TOLERANCE
            for shifts in shift_history[1:]
            for shift in shifts
        )
        == 10
    )
    assert not fit_kmeans(points, [4], max_scans=2)[4].is_settled
    assert "10 k-means starts had not settled" in caplog.text


def test_sweep_silhouettes_approximate_exact_scores(spark):
    angles = np.random.default_rng(0).normal(size=3000)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    points[:1000], points[1000:1100] = points[0], 0
    df = geometry.make_vector_df(spark, points, id=np.arange(len(points)))
    sweep = sweep_cluster_counts(distinct_points(df), len(points))
    assert list(sweep.scores) == list(range(2, 11))
    for k, score in sweep.scores.items():
        clusters = sweep.clusterings[k].assign(df).orderBy("id").toPandas().cluster
        assert score == pytest.approx(
            geometry.silhouette_scores(points, clusters).mean(), abs=0.01
        )


def test_silhouettes_match_exact_scores_when_landmarks_span_multiple_scans(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    labels = rng.integers(9, size=400).astype(np.int32)
    points = rng.normal(labels[:, None] % 4, size=(400, 3))
    monkeypatch.setattr(silhouette, "LANDMARKS_PER_SCAN", 120)
    df = geometry.make_vector_df(spark, points, label=labels)
    scores_df = score_labels(distinct_points(df, "label"), 3)
    exact_scores = geometry.silhouette_scores(points, labels)
    for row in scores_df.collect():
        assert row.silhouette == pytest.approx(
            exact_scores[labels == row.label].mean(), abs=1e-6
        )


def test_sweep_skips_k_values_with_empty_clusters(spark):
    points = np.tile([[0.0, 1.0], [1.0, 0.0], [5.0, 5.0]], (20, 1))
    sweep = sweep_cluster_counts(
        distinct_points(geometry.make_vector_df(spark, points)), 60
    )
    assert (list(sweep.tried), list(sweep.scores)) == ([2, 3, 4, 5, 6], [2, 3])
    assert (sweep.best_k, sweep.best_score) == (3, 1.0)


def test_cluster_titles(spark, medium_dir, tmp_path):
    actual = clustering.cluster_titles(spark, medium_dir, tmp_path).toPandas()
    points = actual[["x", "y"]].to_numpy()
    clusters = actual.cluster.to_numpy()
    [best_k] = set(actual.best_k)
    assert sorted(actual.row_id) == sorted(
        row["row_id"] for row in read_table_rows(medium_dir, "raw_titles")
    )
    assert set(np.linalg.norm(points, axis=1).round(9)) <= {0, 1}
    assert set(clusters) == set(range(best_k))
    assert (
        actual.groupby("cleaned_title")[["x", "y", "cluster"]].nunique().max().max()
        == 1
    )
    assert geometry.nearest_centroid_fraction(points, clusters) >= 0.99

    log = read_run_log_values(spark, tmp_path)
    scores = {k: float(log["metric", f"silhouette_score_k{k}"]) for k in range(2, 11)}
    assert best_k == max(scores, key=scores.get) == int(log["param", "best_k"])
    assert scores[best_k] == pytest.approx(
        geometry.silhouette_scores(points, clusters).mean(), abs=0.02
    )
    assert 0 < float(log["metric", "explained_variance"]) < 1
    assert (
        log["tag", "sample_title_5"]
        == actual.sort_values("row_id").cleaned_title.iloc[4]
    )
    csv_rows = read_csv_rows(tmp_path / "clusters")
    assert (len(csv_rows), list(csv_rows[0])) == (
        len(actual),
        ["CleanedTitle", "Cluster"],
    )
    chart_points = spark.read.parquet(str(tmp_path / "chart")).toPandas()
    assert len(chart_points) < len(actual) / 10
    assert list(chart_points.groupby("cluster").n_titles.sum()) == list(
        np.bincount(clusters)
    )


def test_corpora_too_small_to_score(spark, tmp_path):
    write_input_table(tmp_path, "word_lists", [])
    with pytest.raises(FileNotFoundError, match="raw_titles, raw_metadata"):
        clustering.compare_corpus_clusterings(spark, tmp_path)
    write_input_table(
        tmp_path,
        "raw_titles",
        [{"row_id": n, "title": f"word{n % 3} both"} for n in range(19)],
    )
    write_input_table(tmp_path, "raw_metadata", [])
    comparison_df = clustering.compare_corpus_clusterings(spark, tmp_path)
    assert [tuple(row) for row in comparison_df.collect()] == [
        ("titles", 19, 4, 2, None, False),
        ("metadata", 0, 0, 2, None, True),
    ]


def assert_near_exact_silhouettes(rows, points, labels):
    exact_scores = geometry.silhouette_scores(points, labels)
    assert sorted(row.label for row in rows) == sorted(set(labels))
    for row in rows:
        assert row.n_points == (labels == row.label).sum()
        assert row.silhouette == pytest.approx(
            exact_scores[labels == row.label].mean(), abs=0.02
        )
        assert row.overall == pytest.approx(exact_scores.mean(), abs=0.01)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_euclidean_silhouette_per_label(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, points, labels = geometry.load_valid_embeddings(folder, keep_zero=True)
    has_label = np.array([label not in (None, -1) for label in labels])
    rows = clustering.silhouette_euclidean(spark, folder).collect()
    assert_near_exact_silhouettes(
        rows, points[has_label], labels[has_label].astype(int)
    )


@pytest.mark.parametrize("n_labels", [3, 70, 3000])
def test_euclidean_silhouette_with_duplicates_and_extreme_outliers(spark, n_labels):
    rng = np.random.default_rng(0)
    labels = rng.integers(n_labels, size=6000)
    points = rng.normal(size=(6000, 8)) + 2 * rng.normal(size=(n_labels, 8))[labels]
    points[:2000], labels[:2000] = points[0], labels[0]
    points[-3:] *= 1000
    df = geometry.make_vector_df(spark, points, label=labels)
    scores = score_labels(distinct_points(df, "label"), 8).collect()
    assert_near_exact_silhouettes(scores, points, labels)


@pytest.mark.parametrize("squared", [False, True])
def test_silhouette_is_zero_for_identical_points_and_null_for_single_label(
    spark, squared
):
    df = geometry.make_vector_df(spark, np.full((7, 3), 0.1), label=np.arange(7) % 2)
    two_label_scores = score_labels(
        distinct_points(df, "label"), 3, squared=squared
    ).collect()
    assert [tuple(row) for row in two_label_scores] == [
        (0, 4, 0.0, 0.0),
        (1, 3, 0.0, 0.0),
    ]
    single_label_points = distinct_points(df.where(col("label") == 1), "label")
    single_label_scores_df = score_labels(single_label_points, 3, squared=squared)
    assert [tuple(row) for row in single_label_scores_df.collect()] == [
        (1, 3, None, None)
    ]
