"""Deduplicate log records from a source with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _drop_local_duplicates(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key``, ``ts`` and ``columns`` from a batch or stream and drop duplicate records.

    Rows with the same key must be identical. Duplicates are reduced before the shuffle to limit
    skew: Spark does this automatically for a batch, but would shuffle every row of a stream.
    """
    selected = df.select(key, "ts", *columns)
    if not df.isStreaming:
        return selected.distinct()
    # Including the event time in the key lets Spark evict state older than the watermark.
    return _drop_local_duplicates(selected, key).dropDuplicates([key, "ts"])
