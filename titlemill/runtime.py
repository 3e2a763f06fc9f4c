"""Spark runtime helpers: shared storage, checkpointing, bounded collects and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
# Enough tasks to saturate a large cluster, but few enough to merge their large partial aggregates.
MAX_AGGREGATION_TASKS = 16_384

_folder_lock = threading.Lock()


class SizeLimitError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting, and gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="titlemill-"))
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job on shared storage."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they can be reused and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet so that readers of wide rows can prune columns."""
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, None, "columns")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Spark also splits small files, but most of those splits contain no row group. An input with
    more splits than cores, or with at least one file per core, is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or rows.rdd.getNumPartitions() > num_cores
        or len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(num_cores, *keys)


def limit_aggregation_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count for work that produces one large partial aggregate per task.

    This bounds the number of sketches or matrices that one task must merge, at any input size.
    """
    return rows.coalesce(MAX_AGGREGATION_TASKS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if they exceed ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model-sized table, raising rather than truncating if it exceeds ``max_rows``."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise SizeLimitError(f"There are more than {max_rows:,} {description}.")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients or scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
