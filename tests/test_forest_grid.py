"""Tests for distributed random forest training, prediction and persistence."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tests.geometry import make_vector_df
from tests.helpers import write_input_table
from titlemill.operators import forest_grid
from titlemill.operators.forest import Forest, TrainingSet
from titlemill.operators.forest_grid import ForestGrid
from titlemill.plans import classification


def make_noisy_df(spark, n_rows, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n_rows, 4))
    labels = np.array([-1, 3, 8], np.int32)[
        rng.normal(vectors[:, :3], 0.3).argmax(axis=1)
    ]
    df = make_vector_df(spark, vectors, id=np.arange(n_rows), label=labels)
    return df.withColumn("features", array_to_vector("vector"))


def collect_predictions(grid, df):
    id_as_label_df = df.withColumn("label", df.id.cast("int"))
    return (
        grid.predict(id_as_label_df, "id")
        .toPandas()
        .sort_values("label", ignore_index=True)
    )


def test_forests_match_across_training_strategies_and_after_reload(
    spark, tmp_path, monkeypatch
):
    train = TrainingSet.of(make_noisy_df(spark, 900, 0), "id")
    test_df = make_noisy_df(spark, 300, 1)
    expected = collect_predictions(ForestGrid.grow(train, [1, 5], [None, 2]), test_df)
    monkeypatch.setattr(forest_grid, "BRANCH_ROWS", 200)
    monkeypatch.setattr(forest_grid, "_VOTING_ROWS", 100)
    grid = ForestGrid.grow(train, [1, 5], [None, 2])
    actual = collect_predictions(grid, test_df)
    assert max(top_nodes["depth"].max() for top_nodes in grid.crowns) > 2
    assert actual.equals(expected)
    assert actual.n1_d2.equals(
        collect_predictions(ForestGrid.grow(train, [1], [2]), test_df).n1_d2
    )

    for params in product([1, 5], [None, 2]):
        forest = grid.forest(*params)
        forest.save(spark, str(tmp_path / forest.name))
        loaded = Forest.load(spark, str(tmp_path / forest.name))
        loaded_predictions = (
            loaded.predict(test_df)
            .select("id", "prediction")
            .toPandas()
            .sort_values("id")
        )
        assert list(loaded_predictions.prediction) == list(actual[forest.name])
        original_pdf, loaded_pdf = (
            model.importances(spark, "abcd").toPandas() for model in (forest, loaded)
        )
        np.testing.assert_allclose(
            original_pdf[["dim", "importance"]], loaded_pdf[["dim", "importance"]]
        )


def test_grid_search_does_not_collect_forests_to_driver(spark, tmp_path, monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("This fit collects every node of its trees.")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)
    rng = np.random.default_rng(0)
    vectors = rng.normal(rng.normal(size=(3, 32))[np.arange(600) % 3]).tolist()
    papers = [
        {"record_id": n, "embedding": row, "label": n % 3 - 1}
        for n, row in enumerate(vectors)
    ]
    write_input_table(tmp_path, "paper_vectors", papers)
    result_df = classification.forest_grid_search(
        spark, tmp_path, tree_counts=[20], depths=[None]
    )
    [metrics] = result_df.collect()
    assert (metrics.n_train, metrics.n_test) == (480, 120) and metrics.accuracy > 0.95
