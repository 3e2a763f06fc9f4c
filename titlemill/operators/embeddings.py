"""Validation and summaries of an ``embedding`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count_distinct,
    count_if,
    posexplode,
    posexplode_outer,
    stddev_samp,
    substring,
    when,
    zip_with,
)

from titlemill.functions import vectors
from titlemill.functions.literals import array_literal

PREVIEW_ROWS = 5
PREVIEW_CHARACTERS = 50
PREVIEW_DIMENSIONS = 10


def validate_embeddings(df: DataFrame, key: str) -> DataFrame:
    """Return each row's ``verdict``, plus ``norm`` and ``unit_embedding`` for valid vectors."""
    embedding = col("embedding")
    is_valid = col("verdict").isin("ok", "zero")
    return df.withColumn("verdict", vectors.vector_status(embedding)).select(
        key,
        "verdict",
        when(is_valid, vectors.norm(embedding)).alias("norm"),
        when(is_valid, vectors.l2_normalise(embedding)).alias("unit_embedding"),
    )


def summarise_dataset(df: DataFrame) -> DataFrame:
    """Summarise labelled embeddings in one row.

    The class count and the element mean and standard deviation cover valid vectors only.
    """
    embedding = col("embedding")
    validated = df.select(
        "label",
        array_size(embedding).alias("dimension"),
        when(vectors.is_complete(embedding), embedding).alias("usable"),
    )
    element = posexplode_outer("usable").alias("pos", "cell")
    exploded = validated.select("label", "dimension", element)
    is_first = col("pos") == 0
    return exploded.agg(
        count_if(is_first | col("pos").isNull()).alias("n_rows"),
        count_if(is_first).alias("n_usable"),
        F.max("dimension").alias("max_dimension"),
        count_distinct(when(is_first, col("label"))).alias("n_classes"),
        avg("cell").alias("cell_mean"),
        stddev_samp("cell").alias("cell_std"),
    )


def summarise_encoding(encoded: DataFrame) -> DataFrame:
    """Summarise encoder output in one row.

    Report the row count, mean token count, dimension, and element mean and standard deviation.
    """
    exploded = encoded.select("n_tokens", posexplode("embedding").alias("pos", "cell"))
    is_first = col("pos") == 0
    return exploded.agg(
        count_if(is_first).alias("dataset_size"),
        avg(when(is_first, col("n_tokens"))).alias("avg_token_length"),
        (F.max("pos") + 1).alias("embedding_dimension"),
        avg("cell").alias("embedding_mean"),
        stddev_samp("cell").alias("embedding_std"),
    )


def with_padding(encoded: DataFrame, padding: Sequence[float]) -> DataFrame:
    """Adjust each mean-pooled ``embedding`` as if its text were padded to the longest sequence.

    ``encoded`` is read twice, so it should be materialized.
    """
    max_tokens = encoded.agg(F.max("n_tokens")).first()[0] or 1
    weight = col("n_tokens") / max_tokens
    pad_vector = array_literal(padding, "double")
    padded = zip_with(
        "embedding", pad_vector, lambda x, pad: weight * x + (1 - weight) * pad
    )
    return encoded.withColumn("embedding", padded)


def preview(encoded: DataFrame, key: str, text_column: str) -> DataFrame:
    """Return the first rows ordered by ``key``, with the text and embedding truncated."""
    truncated = encoded.select(
        key,
        substring(text_column, 1, PREVIEW_CHARACTERS).alias(text_column),
        F.slice("embedding", 1, PREVIEW_DIMENSIONS).alias("embedding"),
    )
    return truncated.orderBy(key).limit(PREVIEW_ROWS)
