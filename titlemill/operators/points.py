"""Weighted point sets, with aggregation and sampling helpers for the geometric operators.

A point set has the columns ``vector``, ``weight`` (the number of rows the point represents) and
``draw`` (a deterministic pseudo-random number between 0 and 1). Operators either sum statistics
over all points or take a fixed-size sample for initialisation; the full set is never collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from titlemill.functions.matrices import to_matrix
from titlemill.runtime import materialize

SEED = 42
# Limits on the partial sums, and their total array elements, that one task or collect reads.
# The fan-in never drops below two, however large the arrays are.
FAN_IN = 64
MAX_MERGED_CELLS = 1 << 23


def random_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudo-random number in (0, 1]."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 11) + 1) / float(1 << 53)


def distinct_points(rows: DataFrame, *label_cols: str, seed: int = SEED) -> DataFrame:
    """Deduplicate rows by ``vector`` and ``label_cols`` into a materialized, weighted point set."""
    weighted = rows.groupBy("vector", *label_cols).agg(F.count("*").alias("weight"))
    points = materialize(
        weighted.withColumn("draw", random_draw(seed, "vector", *label_cols))
    )
    # Spark coalesces small results into few partitions, but points are compute-heavy for their size.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < parallelism:
        return materialize(points.repartition(parallelism, "draw"))
    return points


def _prefilter_by_priority(candidates: DataFrame, count: int) -> DataFrame:
    """Use a histogram to keep the top ``count`` rows by ``priority``, plus about as many more."""
    bucket = floor(log2("priority"))
    for min_bucket, n_rows in sorted(
        candidates.groupBy(bucket).count().collect(), reverse=True
    ):
        count -= n_rows
        if count <= 0:
            return candidates.filter(bucket >= min_bucket)
    return candidates


def sample_points(points: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a priority sample of at most ``size`` points, reweighted to represent the full set."""
    candidates = points.select(
        "vector", "weight", (col("weight") / col("draw")).alias("priority")
    )
    # A limit alone would send a full sample from every partition to a single task.
    if points.rdd.getNumPartitions() > FAN_IN:
        candidates = _prefilter_by_priority(candidates, size + 1)
    sample = candidates.orderBy(desc("priority")).limit(size + 1).toArrow()
    threshold = sample["priority"][size].as_py() if sample.num_rows > size else 0.0
    sample = sample.slice(0, size)
    return to_matrix(sample["vector"]), np.maximum(
        sample["weight"].to_numpy(), threshold
    )


def _partial_sums(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return rows.mapInArrow(sum_partition, "total binary")


def _add_partials(partials: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total) for total in partials["total"].to_pylist())


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    *,
    total_only: bool = False,
) -> np.ndarray:
    """Sum the fixed-``shape`` arrays that ``batch_fn`` returns for each batch of materialized rows.

    This is ``treeAggregate`` for Arrow batches: a single scan that shuffles only partial sums.
    With ``total_only``, the final merge also runs on an executor instead of the driver. Use it when
    ``shape`` grows with the row count, since the number of partial sums grows too.
    """
    partials = _partial_sums(rows, batch_fn)
    n_partitions = rows.rdd.getNumPartitions()
    fan_in = min(max(MAX_MERGED_CELLS // max(math.prod(shape), 1), 2), FAN_IN)
    while n_partitions > (1 if total_only else fan_in):
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = _partial_sums(partials.repartition(n_partitions), _add_partials)
    collected = partials.toArrow()
    return (
        _add_partials(collected).reshape(shape)
        if collected.num_rows
        else np.zeros(shape)
    )
