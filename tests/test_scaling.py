"""Test the utilities that keep hot keys and large tables from overloading a single task."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    write_input_table,
    physical_plan,
    collect_records,
    run_sql,
)
from titlemill import runtime
from titlemill.functions.matrices import column_products
from titlemill.operators import joins, lsa, ordering, points
from titlemill.operators.points import (
    FAN_IN,
    random_draw,
    sample_points,
    sum_over_batches,
)
from titlemill.plans import cleaning, collection, monitoring, topics
from titlemill.plans.monitoring_sql import COUNTER_RATE, STATUS_TOTALS
from titlemill.sources.formats import write_table
from titlemill.sources.tables import read_table

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a tenth have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 1000)
    return spark.range(N_ROWS).select(
        "id", key.alias("key"), xxhash64("id").alias("value")
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("group", [["key"], []])
def test_rank_matches_window_and_splits_skewed_group(many_partitions, skewed, group):
    ranked_df = ordering.with_rank(skewed, group, [desc("value")], "rank")
    rank = row_number().over(Window.partitionBy(*group).orderBy(desc("value")))
    assert_same_rows(
        collect_records(ranked_df), collect_records(skewed.withColumn("rank", rank))
    )
    assert max_partition_size(ranked_df) < N_ROWS / 3


def test_running_max_matches_window(many_partitions, skewed):
    actual_df = ordering.with_running_max(skewed, ["key", "id"], "value", "peak")
    running_max = F.max("value").over(Window.orderBy("key", "id"))
    assert_same_rows(
        collect_records(actual_df),
        collect_records(skewed.withColumn("peak", running_max)),
    )


def test_running_count_matches_window(many_partitions, skewed):
    is_positive = col("value") > 0
    actual_df = ordering.with_running_count(skewed, ["key", "id"], is_positive, "n")
    running_count = count_if(is_positive).over(Window.orderBy("key", "id"))
    assert_same_rows(
        collect_records(actual_df),
        collect_records(skewed.withColumn("n", running_count)),
    )


def test_lookup_matches_left_join_and_salts_hot_key(spark, many_partitions, skewed):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    actual_df = joins.lookup(skewed, lookup_df, "key", row_id="id", rows_per_salt=500)
    expected_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))
    assert max_partition_size(actual_df) < N_ROWS / 3 < max_partition_size(expected_df)


def test_lookup_salts_all_hot_keys(spark, many_partitions):
    df = spark.range(600_000).withColumn("key", (col("id") % 400).cast("int"))
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS double")
    actual_df = joins.lookup(df, lookup_df, "key", row_id="id", rows_per_salt=50)
    per_key = actual_df.withColumn("task", spark_partition_id()).groupBy(
        "key", "double"
    )
    per_key = per_key.agg(count("*"), count_distinct("task") > 1)
    assert sorted(per_key.collect()) == [
        (key, 2 * key, 1500, True) for key in range(400)
    ]


def test_high_frequency_series_is_split_across_partitions(
    spark, many_partitions, tmp_path
):
    series = {
        "target_host": "hot",
        "metric": "requests_total",
        "label_value": "success",
    }
    samples = [
        series | {"ts": timestamp_at(n * 0.7), "sample_value": n % 1111 / 3}
        for n in range(10_000)
    ]
    folder = write_input_table(tmp_path, "metric_samples", samples + samples[:500])
    rates_df = monitoring.counter_rate(spark, folder)
    assert_same_rows(collect_records(rates_df), run_sql(folder, COUNTER_RATE))
    assert max_partition_size(rates_df) < rates_df.count() / 3
    totals_df = monitoring.status_totals_over_time(spark, folder)
    assert_same_rows(collect_records(totals_df), run_sql(folder, STATUS_TOTALS))


def test_sum_over_batches_with_more_partitions_than_fan_in(spark):
    def count_and_sum(batch):
        return np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    assert list(
        sum_over_batches(spark.range(0, 100, 1, FAN_IN + 6), count_and_sum, (2,))
    ) == [100, 4950]


@pytest.mark.parametrize("max_merged_cells", [1, points.MAX_MERGED_CELLS])
def test_gram_matrix_and_column_sums_match_numpy(spark, monkeypatch, max_merged_cells):
    monkeypatch.setattr(points, "MAX_MERGED_CELLS", max_merged_cells)
    rng = np.random.default_rng(0)
    matrix = rng.uniform(size=(300, 9)) * (
        rng.uniform(size=(300, 9)) < rng.uniform(size=(300, 1))
    )
    vectors = [
        (Vectors.sparse(9, np.flatnonzero(row), row[row > 0]),) for row in matrix
    ]
    gram, sums = lsa.compute_gram_and_sums(
        spark.createDataFrame(vectors, ["features"]), 9
    )
    np.testing.assert_allclose(gram, matrix.T @ matrix)
    np.testing.assert_allclose(sums, matrix.sum(axis=0))


def test_materialized_parquet_supports_column_pruning(spark):
    materialized_df = runtime.materialize_as_parquet(
        spark.range(5).withColumn("text", lit("wide"))
    )
    assert "ReadSchema: struct<id:bigint>" in physical_plan(
        materialized_df.select("id")
    )
    assert sorted(materialized_df.collect()) == [
        (row_id, "wide") for row_id in range(5)
    ]
    assert runtime.materialize_as_parquet(materialized_df.limit(0)).collect() == []


@pytest.mark.parametrize("size", [50, 5000])
def test_sample_is_independent_of_partition_count(spark, size):
    def sample(n_partitions):
        weight = when(col("id") < 3, 10**12).otherwise(1).alias("weight")
        columns = (
            array("id").alias("vector"),
            weight,
            random_draw(0, "id").alias("draw"),
        )
        return sample_points(
            spark.range(0, 3000, 1, n_partitions).select(*columns), size
        )

    vectors, weights = sample(FAN_IN + 6)
    assert len(vectors) == min(size, 3000)
    np.testing.assert_equal((vectors, weights), sample(2))


def test_collect_bounded_enforces_row_limit(spark):
    assert runtime.collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(runtime.SizeLimitError, match="more than 5 rows"):
        runtime.collect_bounded(spark.range(6), 5, "rows")


@pytest.mark.parametrize("text_length, fits", [(10, True), (1_000_000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, settings, text_length, fits
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    nested = struct(rpad(col("id").cast("string"), text_length, "x").alias("text"))
    lookup_df = joins.broadcast_if_small(spark.range(40).withColumn("nested", nested))
    assert (
        "Broadcast" in physical_plan(spark.range(100).join(lookup_df, "id"))
    ) == fits


@pytest.mark.parametrize("block", [3, 100])
def test_column_products_match_dense_product(block):
    rng = np.random.default_rng(0)
    matrix = rng.uniform(size=(20_000, 11)) * (rng.uniform(size=(20_000, 11)) < 0.2)
    matrix[:, 4] *= matrix[:, 9] == 0
    rows, columns = rng.permutation(np.argwhere(matrix)).T
    cooccurrences, dot_products = np.zeros((2, 11, 11))
    for a, b, n_shared, dot in column_products(
        rows, columns, matrix[rows, columns], block
    ):
        cooccurrences[a, b] += n_shared
        dot_products[a, b] += dot
    np.testing.assert_allclose(dot_products, np.triu(matrix.T @ matrix))
    np.testing.assert_equal(cooccurrences, np.triu(np.sign(matrix).T @ np.sign(matrix)))


def test_distributed_svd_of_wide_matrix_matches_local_svd(spark):
    matrix = np.random.default_rng(0).normal(size=(30, 12))
    gram = matrix.T @ matrix
    upper_triangle = [(a, b, gram[a, b]) for a in range(12) for b in range(a, 12)]
    entries_df = runtime.create_small_dataframe(
        spark, upper_triangle, "row bigint, column bigint, value double"
    )
    svd = lsa.truncated_svd_from_entries(entries_df, 12, max_local_width=5)
    for actual, expected in zip(svd, lsa.truncated_svd(gram)):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_scratch_space_uses_configured_checkpoint_dir(spark, monkeypatch):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in runtime.resolve_output_folder(spark, None, "job")

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.setting.left.unset")
    with pytest.raises(RuntimeError, match="folder that executors share"):
        runtime.get_shared_folder(spark)


def test_rerun_removes_stale_partitions(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for topic in (1, 2):
        df = spark.range(1).withColumn("topic", lit(topic))
        written_df = write_table(df, str(tmp_path / "papers"), "topic")
    assert [row.topic for row in written_df.collect()] == [2]


def test_table_with_many_files_is_not_repartitioned(spark, tmp_path):
    for part in range(spark.sparkContext.defaultParallelism):
        write_input_table(
            tmp_path, "raw_titles", [{"row_id": part, "title": "x"}], part
        )
    titles_df = read_table(spark, tmp_path, "raw_titles")
    assert runtime.repartition_across_cores(titles_df, "row_id") is titles_df
    plan = physical_plan(cleaning.title_tokens(spark, tmp_path))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<row_id:bigint,title:string>" in plan
    )


def test_plans_use_pushdown_and_avoid_extra_shuffles(spark, odd_dir):
    assert "EqualTo(collector,metadata)" in physical_plan(
        collection.query_list(spark, odd_dir)
    )
    # One shuffle deduplicates samples; the other serves both the window and the sums per time step.
    rates_plan = physical_plan(monitoring.counter_rate(spark, odd_dir))
    last_stage, middle_stage, first_stage = rates_plan.split("Exchange")
    assert (
        "Window" in last_stage
        and "HashAggregate" in middle_stage
        and "HashAggregate" in first_stage
    )
    assert "10, Partial" in physical_plan(topics.topic_term_weights(spark, odd_dir))
