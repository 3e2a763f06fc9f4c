"""Confusion matrices and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    stack,
    try_divide,
    when,
)

from titlemill.functions.literals import array_literal
from titlemill.runtime import collect_bounded, create_small_dataframe

MAX_CLASSES = 10_000


def count_label_predictions(df: DataFrame) -> DataFrame:
    """Return the count ``n`` of each observed (``label``, ``prediction``) pair, ignoring nulls."""
    valid_df = df.filter(col("label").isNotNull() & col("prediction").isNotNull())
    return valid_df.groupBy("label", "prediction").agg(count("*").alias("n"))


def build_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Zero-fill the output of ``count_label_predictions`` so every pair of classes has a row."""
    labels = counts.select(
        explode(array("label", "prediction")).alias("label")
    ).distinct()
    classes = sorted(
        collect_bounded(labels, MAX_CLASSES, "classes")["label"].to_pylist()
    )
    zero_counts = create_small_dataframe(
        counts.sparkSession, zip(classes), "label int"
    ).select(
        "label",
        explode(array_literal(classes, "int")).alias("prediction"),
        lit(0).alias("n"),
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("label", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def scores(counts: DataFrame) -> DataFrame:
    """Return one row with accuracy and support-weighted precision, recall and F1.

    ``counts`` is the output of ``count_label_predictions``.
    """
    n, zero = col("n"), lit(0).cast("bigint")
    n_correct = when(col("label") == col("prediction"), n).otherwise(zero)
    stacked = stack(lit(2), "label", n, zero, n_correct, "prediction", zero, n, zero)
    count_columns = ("support", "predicted", "hits")
    class_counts = counts.select(stacked.alias("class", *count_columns)).groupBy(
        "class"
    )
    class_counts = class_counts.agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )

    support, predicted, true_positives = map(col, count_columns)
    precision = coalesce(try_divide(true_positives, predicted), lit(0.0))
    f1 = 2 * true_positives / (support + predicted)
    accuracy = F.sum(true_positives) / F.sum(support)
    return class_counts.agg(
        coalesce(F.sum(support), zero).alias("n_rows"),
        accuracy.alias("accuracy"),
        (F.sum(support * precision) / F.sum(support)).alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        (F.sum(support * f1) / F.sum(support)).alias("weighted_f1"),
    )
