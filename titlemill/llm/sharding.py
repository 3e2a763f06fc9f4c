"""Size-balanced sharding over a fixed set of virtual slots.

Each record hashes to one of a few thousand slots, and a persisted, versioned map assigns each slot
to a shard. When the corpus or the shard count changes, the map is rebalanced: a few whole slots
move and all other records keep their shard.

Records are hashed by text, so identical texts share a shard. If a slot exceeds the target shard
size, its hot texts are salted with the row id to spread their duplicates across all slots. Rows
with the same text and id are indistinguishable and stay together. Null text is treated as empty,
and a null id is hashed like any other. An empty corpus still produces a map.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from titlemill.functions.literals import array_literal
from titlemill.llm.groups import unnest, row_struct
from titlemill.operators.ordering import with_rank
from titlemill.runtime import materialize
from titlemill.sources import files

N_SLOTS = 4096
# A shard is balanced if it exceeds the smallest shard by at most this fraction of the target size.
BALANCE_TOLERANCE = 0.002
# In an oversized slot, salt a text if its rows exceed this fraction of the target shard size.
HOT_TEXT_FRACTION = 0.1


def record_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return zeroifnull(octet_length(text)).cast("bigint") + 1


def _text_hash(text: Column) -> Column:
    return xxhash64(coalesce(text, lit("")))


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``split`` holds the hashes of the hot texts to salt."""

    version: int
    shards: tuple[int | None, ...]
    split: frozenset[int] = frozenset()

    def slot_of(self, text: Column, row_id: Column) -> Column:
        """Return the virtual slot for a record."""
        digest = _text_hash(text)
        salted_digest = when(digest.isin(sorted(self.split)), xxhash64(digest, row_id))
        return pmod(salted_digest.otherwise(digest), len(self.shards)).cast("int")

    def place(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns without a shuffle."""
        docs_with_slot = docs.withColumn(
            "virtual_slot", self.slot_of(docs[text_col], docs[id_col])
        )
        return docs_with_slot.withColumn(
            "shard", get(array_literal(self.shards, "int"), "virtual_slot")
        )

    def save(
        self, spark: SparkSession, map_dir: str, slot_bytes: Sequence[int]
    ) -> None:
        """Write this version alongside earlier ones. Existing versions are never overwritten."""
        slot = col("id").cast("int")
        hot_hashes = array_literal(sorted(self.split), "bigint")
        spark.range(len(self.shards), numPartitions=1).select(
            slot.alias("virtual_slot"),
            get(array_literal(self.shards, "int"), slot).alias("shard"),
            get(array_literal(slot_bytes, "bigint"), slot).alias("bytes"),
            F.filter(
                hot_hashes, lambda digest: pmod(digest, len(self.shards)) == slot
            ).alias("split"),
        ).write.mode("errorifexists").parquet(f"{map_dir}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version, or the latest complete one (``None`` if there is none yet)."""
        if version is None:
            version_dirs = files.folders_holding(spark, map_dir, "_SUCCESS")
            if not version_dirs:
                return None
            version = max(int(name.removeprefix("version=")) for name in version_dirs)
        rows = sorted(spark.read.parquet(f"{map_dir}/version={version}").collect())
        hot_hashes = frozenset(digest for row in rows for digest in row.split)
        return cls(version, tuple(row.shard for row in rows), hot_hashes)


def balance_slots(
    shards: Sequence[int | None], sizes: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Reassign slots to even out shard sizes with little data movement.

    Slots without a valid shard go to the least-loaded shard, largest first. Slots then move one at
    a time from larger shards to the least-loaded one, as long as that narrows the gap between them.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    loads, assignments = [0] * n_shards, list(shards)
    target_size = sum(sizes) / n_shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]
        assignments[slot] = shard

    def try_move_slot() -> bool:
        destination, *sources = sorted(range(n_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[destination]
            if gap <= BALANCE_TOLERANCE * target_size:
                break
            if movable := [
                slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
            ]:
                bytes_to_move = min(
                    loads[source] - target_size, target_size - loads[destination]
                )
                slot = min(
                    movable, key=lambda slot: (abs(sizes[slot] - bytes_to_move), slot)
                )
                slots_by_shard[source].remove(slot)
                loads[source] -= sizes[slot]
                assign_slot(slot, destination)
                return True
        return False

    unassigned_slots = []
    for slot, shard in enumerate(shards):
        if shard is None or shard >= n_shards:
            unassigned_slots.append(slot)
        else:
            assign_slot(slot, shard)
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        # Assign empty slots round-robin so that future records are also spread evenly.
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % n_shards)
    while try_move_slot():
        pass
    return tuple(assignments)


def _compute_slot_sizes(
    docs: DataFrame, slot_map: SlotMap, id_col: str, text_col: str
) -> list[int]:
    slot = slot_map.slot_of(docs[text_col], docs[id_col])
    records = docs.select(slot.alias("slot"), record_size(docs[text_col]).alias("size"))
    totals = dict(records.groupBy("slot").sum("size").collect())
    return [totals.get(slot_id, 0) for slot_id in range(len(slot_map.shards))]


def _find_hot_text_hashes(
    docs: DataFrame, sizes: Sequence[int], n_shards: int, text_col: str
) -> set[int]:
    """Return the hashes of the texts to salt (fewer than ``n_shards / HOT_TEXT_FRACTION``)."""
    target_size = sum(sizes) / n_shards
    text = docs[text_col]
    oversized_slots = [slot for slot, size in enumerate(sizes) if size > target_size]
    hot_texts = (
        docs.select(_text_hash(text).alias("digest"), record_size(text).alias("size"))
        .filter(pmod("digest", len(sizes)).isin(oversized_slots))
        .groupBy("digest")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > HOT_TEXT_FRACTION * target_size)
    )
    return {row.digest for row in hot_texts.collect()} if oversized_slots else set()


def _next_version(spark: SparkSession, map_dir: str, latest: int) -> int:
    """Return the next unused version number, skipping any left by interrupted writes."""
    return next(
        n
        for n in count(latest + 1)
        if not files.exists(spark, f"{map_dir}/version={n}")
    )


def rebalance(
    docs: DataFrame,
    map_dir: str,
    n_shards: int,
    *,
    n_slots: int = N_SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Compute slot sizes over all of ``docs`` and save the rebalanced map as the next version.

    ``n_slots`` applies to the first version only; it should be many times the maximum expected
    shard count. An unchanged map is returned without writing a new version. Null texts count as
    one byte, and every duplicate row counts towards the size.
    """
    spark = docs.sparkSession
    current = SlotMap.load(spark, map_dir) or SlotMap(0, (None,) * n_slots)
    if not 0 < n_shards <= len(current.shards):
        raise ValueError(
            f"n_shards must be between 1 and the {len(current.shards)} slots."
        )
    sizes = _compute_slot_sizes(docs, current, id_col, text_col)
    updated = replace(
        current,
        split=current.split | _find_hot_text_hashes(docs, sizes, n_shards, text_col),
    )
    if updated != current:
        sizes = _compute_slot_sizes(docs, updated, id_col, text_col)
    updated = replace(updated, shards=balance_slots(current.shards, sizes, n_shards))
    if updated != current:
        updated = replace(
            updated, version=_next_version(spark, map_dir, current.version)
        )
        updated.save(spark, map_dir, sizes)
    return updated


def with_positions(sharded_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add a consecutive, zero-based ``position`` within each shard, ordered by a hash of the id."""
    id_hash = xxhash64(sharded_docs[id_col])
    tiebreaker = monotonically_increasing_id()
    rows = sharded_docs.select(
        row_struct(), "shard", id_hash.alias("draw"), tiebreaker.alias("serial")
    )
    ranked = with_rank(materialize(rows), ["shard"], ["draw", "serial"], "rank")
    return unnest(ranked, position=col("rank") - 1)


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write evenly sized Parquet files to a new directory, partitioned by shard."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
