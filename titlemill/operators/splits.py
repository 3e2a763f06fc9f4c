"""A reproducible, exact-size train/test split that avoids sorting or shuffling the rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from titlemill.operators.points import SEED

TEST_FRACTION = 0.2
MAX_SORTED_HASHES = 10_000

_HISTOGRAM_BITS = 10


def _find_hash_cutoff(
    hashes: DataFrame, fraction: float, max_sorted: int
) -> int | None:
    """Find the hash at rank ``ceil(fraction * n)`` by refining histograms of the leading bits."""
    key_hash, rank, remaining_bits, bucket_size = col("ticket"), None, 64, math.inf
    while bucket_size > max_sorted and remaining_bits:
        remaining_bits = max(remaining_bits - _HISTOGRAM_BITS, 0)
        prefix = shiftright(key_hash, remaining_bits)
        histogram = sorted(hashes.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(
                Fraction(str(fraction))
                * sum(bucket_size for _, bucket_size in histogram)
            )
        if rank == 0:
            return None
        for bucket, bucket_size in histogram:
            if rank <= bucket_size:
                hashes = hashes.filter(prefix == bucket)
                break
            rank -= bucket_size
    return hashes.orderBy(key_hash).take(min(rank, max_sorted))[-1].ticket


def with_test_flag(
    rows: DataFrame,
    key: str,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    max_sorted: int = MAX_SORTED_HASHES,
) -> DataFrame:
    """Add an ``is_test`` column that is true for exactly ``ceil(fraction * n)`` rows.

    Each row's unique 64-bit ``key`` is hashed without collisions, and the rows with the lowest
    hashes form the test set. For a given seed and fraction, the split depends only on the key set.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {fraction}.")
    key_hash = xxhash64(lit(seed), key)
    cutoff = _find_hash_cutoff(
        rows.select(key_hash.alias("ticket")), fraction, max_sorted
    )
    return rows.withColumn(
        "is_test", lit(False) if cutoff is None else key_hash <= cutoff
    )
