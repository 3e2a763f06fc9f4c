"""File and path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring_index, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def folders_holding(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of subdirectories of ``parent`` that contain the ``marker`` file."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/*/{marker}"
    )
    statuses = file_system.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def read_whole_text_files(
    spark: SparkSession, path: str, name_pattern: str = "*", *, recursive: bool = False
) -> DataFrame:
    """Read each UTF-8 file as one row: ``file_id``, ``file_name``, ``text`` and ``landed_at``."""
    reader = spark.read.options(
        pathGlobFilter=name_pattern, recursiveFileLookup=recursive
    )
    files_df = reader.format("binaryFile").load(str(path))
    return files_df.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
        col("modificationTime").alias("landed_at"),
    )
