"""Write streams to Parquet tables with exactly-once semantics across restarts.

Each micro-batch overwrites its own ``batch=<id>`` directory. Spark replays an unfinished batch
with the same id and input, so a replay neither loses nor duplicates rows.
"""

from __future__ import annotations

import threading
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from titlemill.sources import files
from titlemill.sources.tables import stream_table

COMPACT_EVERY = 16

# Without a watermark state is never evicted, so use RocksDB to keep it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger. Without an ``interval`` the stream stops once caught up."""

    files_per_batch: int | None = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read a landed table as a stream."""
        return stream_table(spark, data_dir, table, self.files_per_batch)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set in the session while a stream starts."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _run(
    stream: DataFrame, write: Callable[[DataFrame, int], None], path: str, pace: Pace
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(write).trigger(**trigger)
    )
    with _state_store_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{path}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class _BatchLog:
    """A log of batch directories, numbered consecutively from 0, with tiered compaction.

    Every ``compact_every`` batches are compacted, as are every ``compact_every`` of those outputs.
    Paths are derived from batch ids, so no listing is needed to find them, and the number of
    directories read grows only logarithmically with the batch count.
    """

    spark: SparkSession
    changes_path: str
    compacted_path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()
    compact_every: int = COMPACT_EVERY

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, and compact if it completes a compaction range."""
        self._write(rows, self.changes_path, batch_id)
        span = self._span(batch_id)
        if span > 1 and not self._is_complete(self.compacted_path, batch_id):
            compacted_df = self._combined(batch_id - span + 1, batch_id)
            self._write(compacted_df, self.compacted_path, batch_id)

    def read(self) -> DataFrame:
        """Read and merge all committed batches."""

        def is_uncommitted(batch_id: int) -> bool:
            return not self._is_complete(self.changes_path, batch_id)

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return self._combined(
            0, bisect_left(range(upper_bound), True, key=is_uncommitted) - 1
        )

    def _is_complete(self, path: str, batch_id: int) -> bool:
        return files.exists(self.spark, f"{path}/batch={batch_id}/_SUCCESS")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches in the compaction range ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        writer = rows.write.mode("overwrite").partitionBy(*self.partition_by)
        writer.parquet(f"{path}/batch={batch_id}")

    def _read(self, path: str, batch_ids: Sequence[int]) -> DataFrame:
        read_schema = StructType(list(self.schema.fields)).add("batch", "long")
        if not batch_ids:
            return self.spark.createDataFrame([], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", path)
        return reader.parquet(*(f"{path}/batch={batch_id}" for batch_id in batch_ids))

    def _combined(self, start_id: int, end_id: int) -> DataFrame:
        """Merge an inclusive range of batches, reading as few directories as possible."""
        uncompacted_ids, compacted_ids = [], []
        while end_id >= start_id:
            if self._span(end_id) > 1 and self._is_complete(
                self.compacted_path, end_id
            ):
                compacted_ids.append(end_id)
                end_id -= self._span(end_id)
            else:
                uncompacted_ids.append(end_id)
                end_id -= 1
        rows = self._read(self.changes_path, uncompacted_ids)
        if compacted_ids:
            rows = rows.unionByName(self._read(self.compacted_path, compacted_ids))
        if len(uncompacted_ids + compacted_ids) > 1:
            rows = self.merge(rows)
        return rows.select(*self.schema.names)


def append_to_table(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    pace: Pace,
) -> DataFrame:
    """Transform each micro-batch, append it to the table at ``path``, and return the table.

    The table can also be read as plain Parquet, since other readers ignore ``_compacted``.
    """
    schema = transform(stream).schema
    log = _BatchLog(
        stream.sparkSession, path, f"{path}/_compacted", schema, lambda rows: rows
    )
    _run(
        stream,
        lambda batch_df, batch_id: log.add(transform(batch_df), batch_id),
        path,
        pace,
    )
    return log.read()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in an output directory, with one current row per key.

    Each batch writes only changed rows, so its cost does not grow with the table. Reads merge the
    rows for each key using the column's SQL aggregate in ``merges``, defaulting to the value from
    the latest batch. Compaction runs every ``compact_every`` batches.
    """

    name: str
    schema: str
    keys: Sequence[str]
    merges: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    compact_every: int = COMPACT_EVERY

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the current rows. Safe to call while a stream is writing."""
        return self._log(spark, folder).read()

    def upsert(self, folder: str, changes: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. Replaying a batch is idempotent."""
        self._log(changes.sparkSession, folder).add(changes, batch_id)

    def keep_current(
        self,
        folder: str,
        stream: DataFrame,
        pace: Pace,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Upsert each micro-batch's ``transform`` output (one row per key) and return the table."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(folder, transform(batch_df), batch_id)

        _run(stream, upsert_batch, f"{folder}/{self.name}", pace)
        return self.read(stream.sparkSession, folder)

    def _log(self, spark: SparkSession, folder: str) -> _BatchLog:
        schema = StructType.fromDDL(self.schema)

        def merge_by_key(rows: DataFrame) -> DataFrame:
            agg_exprs = (
                expr(self.merges.get(name, f"max_by({name}, batch)")).alias(name)
                for name in schema.names
                if name not in self.keys
            )
            return rows.groupBy(*self.keys).agg(*agg_exprs)

        paths = (
            f"{folder}/{self.name}/{subdir}" for subdir in ("changes", "compacted")
        )
        return _BatchLog(
            spark, *paths, schema, merge_by_key, self.partition_by, self.compact_every
        )
