"""Skew-resistant ranks and running aggregates over ordered data of any size.

A window function sends each group to a single task. These operators use range partitioning
instead, so a large group spans many tasks, which exchange only one summary row per partition.
The sort keys must define a total order, because tied rows stay in the same partition.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from titlemill.operators.joins import fits_broadcast, lookup
from titlemill.runtime import materialize, create_small_dataframe

_RUN_BITS = 10

Order = Sequence[Column | str]


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_cols))


def _pieces(partitioned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the offset from ``_place`` to rank for each (partition, group) segment."""
    segments = partitioned.groupBy("_range", *group_cols).agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offset = cumulative_size - col("_size") - col("_first") + 1
    return segments.withColumns(
        {"_piece": struct("_range", *group_cols), "_offset": offset}
    )


def _rank_from_offsets(
    partitioned: DataFrame,
    segments: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    keyed = partitioned.withColumn("_piece", struct("_range", *group_cols))
    segments = materialize(segments.drop("_range", *group_cols))
    if fits_broadcast(segments):
        joined = keyed.join(broadcast(segments), "_piece")
    else:
        # Salt the join key by runs of consecutive rows to spread a large segment across all tasks.
        bounds = (col("_first"), col("_first") + col("_size") - 1)
        salts = explode(sequence(*(shiftright(bound, _RUN_BITS) for bound in bounds)))
        keyed = keyed.withColumn("_run", shiftright("_place", _RUN_BITS))
        joined = keyed.join(segments.withColumn("_run", salts), ["_piece", "_run"])
    ranked = joined.withColumn(output_col, col("_place") + col("_offset"))
    return ranked.drop(
        "_piece", "_run", "_range", "_place", "_first", "_size", "_offset"
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group.

    An empty ``group_cols`` numbers all rows globally. Null keys form their own group.
    """
    partitioned = _range_partition(df, [*group_cols, *order_by])
    return _rank_from_offsets(
        partitioned, _pieces(partitioned, group_cols), group_cols, output_col
    )


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    quotas: DataFrame,
    default_quota: int,
) -> DataFrame:
    """Return the first ``quota`` rows of each group, falling back to ``default_quota``.

    ``quotas`` has a ``quota`` column and is keyed by a subset of ``group_cols``. Only groups that
    exceed their quota are sorted.
    """
    materialized = materialize(df).withColumn("_group", struct(*group_cols))
    join_keys = [column for column in quotas.columns if column != "quota"]
    quota = coalesce("quota", lit(default_quota))
    group_sizes = (
        materialized.groupBy("_group", *join_keys)
        .count()
        .join(quotas, join_keys, "left")
    )
    over_quota = materialize(
        group_sizes.filter(col("count") > quota).select("_group", quota.alias("_quota"))
    )
    if over_quota.isEmpty():
        return materialized.select(*df.columns)
    joined = lookup(materialized, over_quota, "_group", row_id=struct(*df.columns))
    ranked = with_rank(
        joined.filter("_quota IS NOT NULL"), group_cols, order_by, "_rank"
    )
    within_quota = joined.filter("_quota IS NULL").select(*df.columns)
    return within_quota.union(ranked.filter("_rank <= _quota").select(*df.columns))


def _with_running_aggregate(
    df: DataFrame,
    order_by: Order,
    aggregate: Column,
    combine: Callable[[int, int], int],
) -> DataFrame:
    """Add an integer running aggregate in two parts.

    ``_before`` covers all preceding partitions; ``_within`` is the running value in the row's own.
    """
    partitioned = _range_partition(df, order_by)
    # Collects one row per partition, so the size is bounded by the number of shuffle partitions.
    partials = sorted(partitioned.groupBy("_range").agg(aggregate).dropna().collect())
    partition_ids = [partition_id for partition_id, _ in partials]
    prefix_rows = zip(
        partition_ids[1:], accumulate((value for _, value in partials), combine)
    )
    prefixes = create_small_dataframe(
        df.sparkSession, prefix_rows, "_range int, _before bigint"
    )
    within_partition = aggregate.over(Window.partitionBy("_range").orderBy("_place"))
    joined = partitioned.join(broadcast(prefixes), "_range", "left")
    return joined.select(*df.columns, "_before", within_partition.alias("_within"))


def with_running_max(
    df: DataFrame, order_by: Order, input_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of a non-null integer column, including the current row."""
    running = _with_running_aggregate(df, order_by, F.max(input_col), max)
    return running.select(*df.columns, greatest("_before", "_within").alias(output_col))


def with_running_count(
    df: DataFrame, order_by: Order, condition: Column, output_col: str
) -> DataFrame:
    """Add the running count of rows matching ``condition``, including the current row."""
    running = _with_running_aggregate(df, order_by, count_if(condition), operator.add)
    return running.select(
        *df.columns, (zeroifnull("_before") + col("_within")).alias(output_col)
    )
