"""Tests for the train/test split and random forest jobs, evaluated on held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit, pmod, spark_partition_id

from tests.geometry import load_valid_embeddings, make_vector_df
from tests.helpers import (
    read_csv_rows,
    write_input_table,
    read_run_log_values,
    read_table_rows,
)
from titlemill.operators.forest import Forest, TrainingSet, fit_forests
from titlemill.operators.splits import with_test_flag
from titlemill.plans import classification
from titlemill.sources.tables import read_table


def held_out(df, **options):
    return {
        row.id for row in with_test_flag(df, "id", **options).where("is_test").collect()
    }


@pytest.mark.parametrize("n_rows", [0, 1, 15, 16, 5001])
def test_split_is_exact_and_independent_of_partitioning(spark, n_rows):
    test_ids = held_out(spark.range(n_rows))
    assert len(test_ids) == -(-n_rows // 5)
    repartitioned_df = spark.range(n_rows).orderBy(desc("id")).repartition(3)
    assert held_out(repartitioned_df, max_sorted=1) == test_ids


def test_split_is_uniform_and_depends_on_seed(spark):
    test_ids = held_out(spark.range(20_000))
    for buckets in (np.array(list(test_ids)) // 2000, np.array(list(test_ids)) % 10):
        assert np.abs(np.bincount(buckets) - 400).max() < 80
    assert len(test_ids & held_out(spark.range(20_000), seed=1)) < 1000


def test_split_keeps_only_valid_labelled_rows(spark, odd_dir):
    ids, _, labels = load_valid_embeddings(odd_dir, keep_zero=True)
    expected = {key: label for key, label in zip(ids, labels) if label is not None}
    rows = classification.split_train_test(spark, odd_dir).collect()
    assert {row.record_id: row.label for row in rows} == expected
    assert sum(row.is_test for row in rows) == math.ceil(len(rows) / 5)


def accuracy_and_baseline(test, train):
    return (test.label == test.prediction).mean(), (
        test.label == train.label.mode()[0]
    ).mean()


def test_forest_on_embeddings(spark, medium_dir, tmp_path):
    result_df = classification.forest_train_predict(spark, medium_dir, tmp_path)
    actual = result_df.toPandas()
    test = actual[actual.is_test]
    train = actual[~actual.is_test]
    accuracy, baseline = accuracy_and_baseline(test, train)
    assert len(test) == math.ceil(len(actual) / 5)
    assert accuracy >= baseline + 0.2
    assert set(actual.prediction) <= set(train.label)

    log = read_run_log_values(spark, tmp_path, "rf_n100_d10")
    assert float(log["metric", "accuracy"]) == pytest.approx(accuracy)
    assert log["metric", "recall"] == log["metric", "accuracy"]
    assert (log["metric", "dataset_size"], log["metric", "n_features"]) == (
        str(len(actual)),
        "32",
    )
    assert log["metric", "n_classes"] == str(actual.label.nunique())
    assert spark.read.parquet(
        str(tmp_path / "confusion_matrix")
    ).toPandas().n.sum() == len(test)

    papers_df = read_table(spark, medium_dir, "paper_vectors").join(
        result_df, "record_id", "left_semi"
    )
    features_df = papers_df.select(
        "record_id", array_to_vector("embedding").alias("features")
    )
    predictions_df = (
        Forest.load(spark, str(tmp_path / "model"))
        .predict(features_df)
        .drop("features")
    )
    assert dict(predictions_df.collect()) == dict(
        zip(actual.record_id, actual.prediction)
    )


def test_held_out_rows_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before = classification.forest_train_predict(spark, odd_dir, n_trees=5).toPandas()
    test_ids = set(before.record_id[before.is_test])
    overrides = {"label": 99, "embedding": [5.0] * 32}
    papers = read_table_rows(odd_dir, "paper_vectors")
    papers = [
        row | overrides if row["record_id"] in test_ids else row for row in papers
    ]
    write_input_table(tmp_path, "paper_vectors", papers)
    after = classification.forest_train_predict(spark, tmp_path, n_trees=5).toPandas()
    assert 99 not in set(after.prediction)
    train_before, train_after = (
        pdf[~pdf.is_test].set_index("record_id") for pdf in (before, after)
    )
    assert train_before.prediction.to_dict() == train_after.prediction.to_dict()


def test_feature_importance_ranks_predictive_dimension_first(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(300, 32))
    vectors[:, 20:] = 1
    papers = [
        {"record_id": n, "embedding": row, "label": -1 if row[7] < 0 else 4}
        for n, row in enumerate(vectors.tolist())
    ]
    write_input_table(tmp_path, "paper_vectors", papers)
    out_dir = tmp_path / "out"
    result_df = classification.forest_feature_importance(spark, tmp_path, out_dir)
    actual = result_df.orderBy("place").toPandas()
    assert tuple(actual.iloc[0, :3]) == (
        7,
        "embedding (dim 7)",
        "importance_embedding_dim_7",
    )
    assert actual.importance.sum() == pytest.approx(1)
    assert list(actual.dim[actual.importance == 0]) == list(range(20, 32))
    assert [
        row["Feature"] for row in read_csv_rows(out_dir / "feature_importance")
    ] == list(actual.feature)
    assert (
        float(read_run_log_values(spark, out_dir)["metric", actual.metric_key[0]])
        == actual.importance[0]
    )


def test_subforests_vote_as_one_ensemble_regardless_of_row_order(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 4))
    labels = rng.choice([-1, 3, 8], 200).astype(np.int32)
    df = make_vector_df(spark, vectors, id=np.arange(200), label=labels)
    df = df.withColumn("features", array_to_vector("vector"))
    forests = fit_forests(TrainingSet.of(df, "id"), [1, 13], max_depth=3)
    assert [subforest.getNumTrees for subforest in forests[13].groves] == [1, 9, 3]

    predictions = forests[13].predict(df).orderBy("id").collect()
    trees = [tree for subforest in forests[13].groves for tree in subforest.trees]
    for row in predictions[:20]:
        votes = sum(tree.predictProbability(row.features).toArray() for tree in trees)
        assert row.prediction == [-1, 3, 8][votes.argmax()]

    reordered_train = TrainingSet.of(df.orderBy(desc("id")).repartition(3), "id")
    refitted_forest = fit_forests(reordered_train, [1, 13], max_depth=3)[13]
    assert refitted_forest.predict(df).orderBy("id").collect() == predictions


def make_noise_df(spark, n_rows):
    feature_cols = (F.hash("id", lit(dim)) / 2**31 for dim in range(4))
    features = array_to_vector(array(*feature_cols)).alias("features")
    return spark.range(n_rows).select(
        "id", pmod(F.hash("id"), 3).alias("label"), features
    )


def test_unlimited_depth_trees_allow_single_row_leaves_and_are_bounded_only_by_sampling(
    spark,
):
    [subforest] = fit_forests(
        TrainingSet.of(make_noise_df(spark, 9000), "id"), [1], max_depth=None
    )[1].groves
    assert subforest.getMinInstancesPerNode() == 1 and subforest.trees[0].depth > 15
    sampled_train = TrainingSet.of(make_noise_df(spark, 9000), "id", max_rows=1000)
    assert sampled_train.n_rows == pytest.approx(1000, rel=0.1)
    assert (
        TrainingSet.of(make_noise_df(spark, 1000), "id", max_rows=1000).n_rows == 1000
    )


def test_training_set_partitioning_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    def get_partition_sizes(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        df = TrainingSet.of(make_noise_df(spark, 120_000), "id").rows
        return sorted(df.groupBy(spark_partition_id()).count().collect())

    assert (
        get_partition_sizes(1) == get_partition_sizes(64)
        and len(get_partition_sizes(1)) == 3
    )


def test_classifies_vector_sets_of_any_dimension(spark, tmp_path):
    def write_vector_set(name, rows):
        df = spark.createDataFrame(rows, "id int, embedding array<float>, label int")
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    vectors = np.random.default_rng(0).normal(size=(111, 4)).tolist()
    valid_rows = [
        (n, row, None if n > 100 else -1 + 5 * (row[2] > 0))
        for n, row in enumerate(vectors)
    ]
    invalid_vectors = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0]]
    write_vector_set(
        "narrow",
        valid_rows + [(200 + n, row, 4) for n, row in enumerate(invalid_vectors)],
    )
    write_vector_set(
        "tied", [(1, [1.0] * 768, 3), (2, [1.0], 3), (3, [], 3), (4, [], 3)]
    )
    out_dir = tmp_path / "out"
    names = ["narrow", "tied"]
    result_df = classification.classify_vector_sets(
        spark, tmp_path, out_dir, vector_sets=names
    )
    assert result_df.where("vector_set = 'tied'").collect() == [
        ("tied", 1, 768, 3, "test", None)
    ]

    actual = result_df.where("vector_set = 'narrow'").toPandas()
    assert dict(actual.data_split.value_counts()) == {
        "train": 80,
        "test": 21,
        "new": 10,
    }
    is_correct = actual.prediction == [
        -1 + 5 * (vectors[n][2] > 0) for n in actual.source_id
    ]
    assert (
        set(actual.n_features) == {4}
        and is_correct[actual.data_split != "train"].mean() > 0.9
    )
    reasons = dict(spark.read.parquet(f"{out_dir}/narrow/set_aside").collect())
    assert reasons == {
        200: "missing",
        201: "wrong_length",
        202: "wrong_length",
        203: "not_finite",
    }
    assert (
        read_run_log_values(spark, out_dir, "rf_narrow")["metric", "n_features"] == "4"
    )
    assert spark.read.parquet(f"{out_dir}/narrow/model/forest").first().n_features == 4


def test_training_raises_without_labelled_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled rows"):
        classification.forest_train_predict(spark, empty_dir)
