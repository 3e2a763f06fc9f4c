"""Pack pieces into as few sequences as possible using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins become sequences. Underfull bins are promoted to the next tree level
as single items and repacked with those from other groups, until one group remains. Packing uses
only the lengths; the tokens are joined to their placements at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from titlemill.llm.groups import unnest, row_struct
from titlemill.operators.joins import broadcast_if_small
from titlemill.runtime import materialize

_PLACEMENT_SCHEMA = (
    "item bigint, group bigint, bin bigint, offset bigint, residue bigint"
)


@dataclass(frozen=True)
class PackingTree:
    """Configuration for hierarchical packing.

    Each group has about ``group_items`` items, and ``fan_in`` groups merge into one. A bin is
    nearly full if its unused fraction is at most ``slack``. Any other bin is promoted to the next
    level, unless it has no room for even the least-filled bin across all groups.
    """

    group_items: int = 32_768
    fan_in: int = 16
    slack: float = 0.002

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must be between 2 and group_items.")


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in; return the bins and offsets.

    A bin's id is the index of its first item.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for index, size in enumerate(sizes):
        best_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, index)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return np.array(bins), np.array(offsets)


def _pack_level(items: DataFrame, capacity: int, tree: PackingTree) -> DataFrame:
    """Pack one tree level and return each item's ``bin`` and ``offset``.

    ``residue`` is the total size of an underfull bin, and is set only on that bin's first item.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        is_underfull = (bin_sizes > 0) & (bin_sizes < capacity * (1 - tree.slack))
        return pa.table(
            {
                "item": group["item"],
                "group": group["group"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "residue": pa.array(bin_sizes, mask=~is_underfull),
            }
        )

    return materialize(
        items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def _compute_placements(
    items: DataFrame, n_groups: int, capacity: int, tree: PackingTree
) -> DataFrame:
    """Recursively pack all levels and return the final ``bin`` and ``offset`` of each ``item``."""
    placements = _pack_level(items, capacity, tree)
    if n_groups == 1:
        return placements.select("item", "bin", "offset")
    parent_group = floor(col("group") / tree.fan_in).alias("group")
    underfull_bins = placements.select(
        "item", col("residue").alias("size"), parent_group
    ).dropna()
    # Bins only get fuller, so a bin with no room for the smallest one can never be merged.
    min_size = underfull_bins.agg(F.min("size")).first()[0] or capacity
    underfull_bins = underfull_bins.filter(col("size") <= capacity - min_size)
    parent_placements = _compute_placements(
        underfull_bins, -(-n_groups // tree.fan_in), capacity, tree
    )
    bin_merges = broadcast_if_small(
        parent_placements.filter("item != bin").toDF("bin", "target", "shift")
    )
    return placements.join(bin_merges, "bin", "left").select(
        "item",
        coalesce("target", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, tree: PackingTree = PackingTree()
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and a contiguous ``offset``.

    Each row is packed once regardless of its other columns, so duplicates are packed separately.
    Ties in length are broken by input order, and empty input yields empty output. Pieces whose
    length is null, below 1 or above ``capacity`` cannot be packed and get nulls.
    """
    row_id = monotonically_increasing_id()
    size = pieces["length"].cast("bigint")
    indexed = materialize(
        pieces.select(row_struct(), row_id.alias("item"), size.alias("size"))
    )
    n_groups = indexed.count() // tree.group_items + 1
    # Hash partitioning gives each group a representative mix of lengths, even for sorted input.
    group = pmod(xxhash64("item"), n_groups).alias("group")
    items = indexed.filter(col("size").between(1, capacity)).select(
        "item", "size", group
    )
    packed = indexed.join(
        _compute_placements(items, n_groups, capacity, tree), "item", "left"
    )
    return unnest(packed, sequence_id=col("bin"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the ``offsets`` where attention resets."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
