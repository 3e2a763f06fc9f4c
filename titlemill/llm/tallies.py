"""Aggregate per-block key counts into corpus-wide totals and return them to each block.

A corpus has about as many distinct n-grams as words, too many to shuffle as one row each. Instead,
each block (``holder``) stores its keys in a sorted, packed array and sends one slice to the reducer
for each key range (``scope``). The reducer sums the slices and returns each slice's totals in key
order. With many blocks, each group of blocks (``team``) is pre-aggregated first, as in a tree
aggregation. Either way, a task reads about one block's worth of data, and hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from titlemill.runtime import materialize

KEY_SPACE = 1 << 63
FAN_OUT = 512

# Distinct keys below KEY_SPACE in ascending order, and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]
KeyCountsFn = Callable[[dict], KeyCounts]

_COUNTS_SCHEMA = "scope bigint, holder bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "scope bigint, holder bigint, totals binary, n_counted bigint"


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after grouping their bytes by significance."""
    width = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return (
        len(numbers).to_bytes(4)
        + bytes([width])
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the integers encoded by ``pack``."""
    length = int.from_bytes(packed[:4])
    width = packed[4]
    planes = np.frombuffer(pa.decompress(packed[5:], length * width, "zstd"), np.uint8)
    byte_matrix = np.zeros((length, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, length)):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<i8").ravel()


def unpack_totals(totals: list[bytes] | None) -> np.ndarray:
    """Unpack a block's totals in key order. ``None`` (a block with no keys) is treated as empty."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, totals or ())])


def _pack_counts(
    range_id: int, block_id: int, keys: np.ndarray, counts: np.ndarray
) -> dict:
    deltas = np.diff(keys, prepend=0)
    return {
        "scope": range_id,
        "holder": block_id,
        "keys": pack(deltas),
        "counts": pack(counts),
    }


def _unpack_counts(row: dict) -> KeyCounts:
    return unpack(row["keys"]).cumsum(), unpack(row["counts"])


def _split_by_key_range(
    blocks: DataFrame, key_counts_fn: KeyCountsFn, n_ranges: int, n_splits: int
) -> DataFrame:
    """Split each row's counts, covering one of ``n_ranges`` key ranges, into narrower ranges."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for row in rows:
            keys, counts = key_counts_fn(row)
            range_ids = range(row["scope"] * n_splits, (row["scope"] + 1) * n_splits)
            starts = keys.searchsorted(
                [i * KEY_SPACE // (n_ranges * n_splits) for i in range_ids]
            )
            slices = [
                _pack_counts(
                    range_id, row["holder"], keys[start:end], counts[start:end]
                )
                for range_id, (start, end) in zip(
                    range_ids, pairwise([*starts, len(keys)])
                )
                if start < end
            ]
            if slices:
                yield pa.RecordBatch.from_pylist(slices)

    return blocks.mapInArrow(split_batches, _COUNTS_SCHEMA)


def _merge_slices(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each slice's indices into those keys."""
    keys, counts = zip(*map(_unpack_counts, slices.to_pylist()))
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    return (
        distinct_keys,
        sums,
        np.split(inverse, np.cumsum([len(part) for part in keys[:-1]], dtype=int)),
    )


def _build_totals_table(
    slices: pa.Table, totals: list[np.ndarray], n_counted: int
) -> pa.Table:
    n_counted_per_row = np.where(np.arange(len(slices)) == 0, n_counted, 0)
    table = slices.select(["scope", "holder"]).append_column(
        "totals", [list(map(pack, totals))]
    )
    return table.append_column("n_counted", [n_counted_per_row])


def _compute_local_totals(slices: pa.Table) -> pa.Table:
    _, sums, slice_indices = _merge_slices(slices)
    return _build_totals_table(
        slices, [sums[indices] for indices in slice_indices], np.count_nonzero(sums)
    )


def _merge_group_counts(slices: pa.Table) -> pa.Table:
    keys, sums, _ = _merge_slices(slices)
    range_id = slices["scope"][0].as_py()
    group_id = slices["team"][0].as_py()
    return pa.Table.from_pylist([_pack_counts(range_id, group_id, keys, sums)])


def _propagate_parent_totals(slices: pa.Table, above: pa.Table) -> pa.Table:
    [parent_row] = above.to_pylist()
    totals = unpack_totals(parent_row["totals"])
    return _build_totals_table(
        slices,
        [totals[indices] for indices in _merge_slices(slices)[2]],
        parent_row["n_counted"],
    )


def _aggregate_totals(
    blocks: DataFrame,
    key_counts_fn: KeyCountsFn,
    n_blocks: int,
    n_ranges: int,
    fan_out: int,
) -> DataFrame:
    n_splits = max(min(n_blocks, fan_out), 1)
    slices = _split_by_key_range(blocks, key_counts_fn, n_ranges, n_splits)
    if n_blocks <= fan_out:
        slices_by_range = slices.repartition(n_ranges * n_splits, "scope").groupBy(
            "scope"
        )
        slice_totals = slices_by_range.applyInArrow(
            _compute_local_totals, _TOTALS_SCHEMA
        )
    else:
        n_groups = -(-n_blocks // fan_out)
        groups = slices.withColumn("team", pmod(xxhash64("holder"), n_groups))
        groups = groups.groupBy("scope", "team")
        merged = groups.applyInArrow(_merge_group_counts, _COUNTS_SCHEMA)
        above = _aggregate_totals(
            merged, _unpack_counts, n_groups, n_ranges * n_splits, fan_out
        )
        cogrouped = groups.cogroup(above.groupBy("scope", "holder"))
        slice_totals = cogrouped.applyInArrow(_propagate_parent_totals, _TOTALS_SCHEMA)
    ordered_totals = sort_array(collect_list(struct("scope", "totals")))["totals"]
    block_totals = slice_totals.groupBy(
        expr(f"scope div {n_splits}").alias("wider"), "holder"
    ).agg(ordered_totals.alias("totals"), F.sum("n_counted").alias("n_counted"))
    return materialize(block_totals.withColumnRenamed("wider", "scope"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def corpus_totals(
    blocks: DataFrame, key_counts_fn: KeyCountsFn, n_blocks: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return the corpus-wide ``totals`` of the keys ``key_counts_fn`` extracts from each block.

    Blocks are identified by ``holder``. The result is materialized, and its ``n_counted`` column
    sums to the number of keys with a positive total.
    """
    # The slices are by far the job's largest shuffle files and are unused after materialization.
    with _eager_shuffle_cleanup(blocks.sparkSession):
        return _aggregate_totals(
            blocks.withColumn("scope", lit(0)), key_counts_fn, n_blocks, 1, fan_out
        )
