"""Exact and approximate counts of the terms in an array column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
)

from titlemill.runtime import limit_aggregation_partitions

SKETCH_GROUPS = 256


def count_terms(documents: DataFrame, column: str = "terms") -> DataFrame:
    """Return the occurrence count ``n`` and document frequency ``df`` of each ``term``.

    Both come from a single aggregation by term. Terms are deduplicated within each row, which
    avoids shuffling (document, term) pairs.
    """
    combined_terms = documents.select(
        column, array_distinct(column).alias("distinct_terms")
    ).select(
        size(column).alias("n_uses"), concat(column, "distinct_terms").alias("both")
    )
    exploded_terms = combined_terms.select(
        "n_uses", posexplode_outer("both").alias("pos", "term")
    )
    is_occurrence = col("pos") < col("n_uses")
    return (
        exploded_terms.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(count_if(is_occurrence).alias("n"), count_if(~is_occurrence).alias("df"))
    )


def frequent_terms(
    occurrences: DataFrame, min_support: float, tolerance: float
) -> DataFrame:
    """Find every ``term`` with a relative frequency of at least ``min_support``, in fixed memory.

    The Misra-Gries sketch never underestimates, and overestimates by at most ``tolerance`` of the
    total, so terms just below ``min_support`` may also be returned. Only sketches are shuffled.
    """
    # The sketch's error is at most 3.5 / capacity of the total.
    capacity = math.ceil(3.5 / tolerance)
    top_k = math.ceil(1 / (min_support - tolerance))
    # Merge in two stages so that the final task does not have to read every task's sketch.
    grouped = limit_aggregation_partitions(occurrences).withColumn(
        "group", spark_partition_id() % SKETCH_GROUPS
    )
    sketches = grouped.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
        count("*").alias("n"),
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_terms = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(top_terms.alias("term", "n_estimate"), "n_total")
    return estimates.filter(col("n_estimate") >= col("n_total") * min_support)
