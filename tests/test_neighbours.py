"""Test neighbour search, connected components and density clustering against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tests import geometry
from tests.helpers import assert_same_rows, write_input_table, collect_records, run_sql
from titlemill.operators import neighbours
from titlemill.operators.components import connected_components
from titlemill.operators.crowds import mark_dense_regions
from titlemill.operators.density import cluster_by_density
from titlemill.plans.discovery_sql import DENSITY_TOPICS


def make_skewed_points(count, dimension):
    """Return IDs and random vectors of varying norm, with a third clustered and some duplicated."""
    rng = np.random.default_rng(dimension)
    points = rng.normal(size=(count, dimension))
    points[: count // 3] = points[0] + 0.05 * points[: count // 3]
    points[-30:] = points[-1]
    points[:-30] *= rng.uniform(0.1, 10, (count - 30, 1))
    return rng.permutation(count) - count // 2, points


@pytest.mark.parametrize(
    "dimension, min_cosine, block_rows", [(3, 0.97, 60), (8, 0.7, 10_000)]
)
def test_exact_search_finds_every_pair_once(
    spark, many_partitions, dimension, min_cosine, block_rows
):
    ids, points = make_skewed_points(1200, dimension)
    vectors_df = geometry.make_vector_df(spark, points, id=ids)
    actual = neighbours.similar_pairs(vectors_df, min_cosine, block_rows).toPandas()
    expected = geometry.find_similar_pairs(ids, points, min_cosine)
    pairs = list(zip(actual.id_a, actual.id_b))
    assert sorted(pairs) == sorted(expected)
    np.testing.assert_allclose(actual.cosine, [expected[pair] for pair in pairs])


def test_pairs_near_threshold_use_double_precision(spark):
    cosines = 0.9 + 1e-10 * np.array([1, -1, 3, -3, 50, -50])
    candidates = np.column_stack([cosines, np.diag(np.sqrt(1 - cosines**2))])
    vectors_df = geometry.make_vector_df(
        spark, np.vstack([np.eye(7)[0], candidates]), id=np.arange(7)
    )
    actual = neighbours.similar_pairs(vectors_df, 0.9).collect()
    assert sorted((row.id_a, row.id_b) for row in actual) == [(0, 1), (0, 3), (0, 5)]


def test_dense_cell_is_split_into_small_tiles(spark):
    ids, points = make_skewed_points(3000, 8)
    vectors_df = geometry.make_vector_df(spark, points, id=ids)
    tiles = neighbours.build_exact_tiles(vectors_df, 0.95, block_rows=50)
    assert tiles.count().toPandas()["count"].max() < 3 * 50


def test_approximate_recall_with_most_pairs_near_threshold(spark):
    points = np.random.default_rng(0).normal(size=(3000, 6))
    ids = np.arange(len(points))
    vectors_df = geometry.make_vector_df(spark, points, id=ids)
    n_pairs = neighbours.find_approximate_pairs(vectors_df, 0.9, block_rows=200).count()
    assert 0.98 <= n_pairs / len(geometry.find_similar_pairs(ids, points, 0.9)) <= 1


def test_connected_components_of_long_chains_and_large_star(spark, many_partitions):
    chain_a, chain_b, star = np.split(
        np.random.default_rng(0).permutation(1500) - 700, 3
    )
    src = np.concatenate([chain_a[:-1], chain_b[1:], star, chain_a[:5]])
    dst = np.concatenate(
        [chain_a[1:], chain_b[:-1], np.full(500, star.max()), chain_a[:5]]
    )
    edges_df = spark.createDataFrame(pa.table({"one": src, "other": dst}))
    expected = {
        node: nodes.min()
        for nodes in (chain_a, chain_b, star)
        for node in np.sort(nodes)[1:]
    }
    assert (
        dict(connected_components(edges_df, links_per_task=100).collect()) == expected
    )


def test_density_topics_across_many_tiles(spark, many_partitions, tmp_path):
    ids, points = make_skewed_points(600, 5)
    points = np.pad(points, [(0, 0), (0, 27)]).astype(np.float32)
    papers = [
        {"record_id": int(n), "embedding": row} for n, row in zip(ids, points.tolist())
    ]
    expected = run_sql(
        write_input_table(tmp_path, "paper_vectors", papers), DENSITY_TOPICS
    )
    point_types = {(row["is_core"], min(row["topic"], 1)) for row in expected}
    assert point_types >= {(True, 0), (True, 1), (False, 1), (False, -1)}

    actual_df = cluster_by_density(
        geometry.make_vector_df(spark, points, id=ids), block_rows=40
    )
    assert_same_rows(
        collect_records(actual_df.withColumnRenamed("id", "record_id")), expected
    )


def test_shuffle_size_scales_linearly_with_dense_region_size(spark):
    ids, points = make_skewed_points(12_000, 32)

    def count_shuffled_rows(n_dense):
        subset = slice(4000 - n_dense, 4300)
        vectors_df = geometry.make_vector_df(spark, points[subset], id=ids[subset])
        marked_df = mark_dense_regions(vectors_df, 0.9, 10, min_size=100)
        assert marked_df.where("crowd is not null").count() == n_dense
        tiles = neighbours.build_tiles_excluding_dense_pairs(
            marked_df, 0.9, block_rows=100
        )
        return tiles.count().toPandas()["count"].sum()

    assert count_shuffled_rows(4000) < 4.5 * count_shuffled_rows(1000)
