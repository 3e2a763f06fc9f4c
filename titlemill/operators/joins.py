"""Join helpers that broadcast tables measured to be small and otherwise salt hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from titlemill.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 100_000
# Caps the hot-key broadcast. Any key it excludes has at most about a millionth of the rows.
MAX_SALTED_KEYS = 1 << 20
SKEW_SAMPLE_FRACTION = 0.01

_SLOT_BYTES = 8


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * _SLOT_BYTES
    elif isinstance(kind, ArrayType | StringType):
        payload_bytes = octet_length(value.cast("string"))
    else:
        return lit(_SLOT_BYTES)
    return _SLOT_BYTES + coalesce(payload_bytes, lit(0)).cast("bigint")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether it fits in ``MAX_BROADCAST_BYTES``."""
    row_bytes = _estimate_bytes(struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the result is small enough."""
    materialized_df = materialize(rows)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, rows_per_salt: int
) -> DataFrame | None:
    """Detect hot keys from a sample of ``rows``.

    Return each key's hash (``_digest``) and salt count (``_salts``), or ``None`` if no key is hot.
    """
    hot_keys_df = materialize(
        rows.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_digest"))
        .agg(ceil(count("*") / (SKEW_SAMPLE_FRACTION * rows_per_salt)).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    total_salts = hot_keys_df.agg(F.sum("_salts")).first()[0]
    return (
        hot_keys_df.filter(col("_salts") >= total_salts / MAX_SALTED_KEYS)
        if total_salts
        else None
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    row_id: Column | str,
    rows_per_salt: int = ROWS_PER_SALT,
    is_small: bool | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a materialized ``table`` that is unique on ``key``; both may be any size.

    A small table is broadcast. Otherwise rows with a hot key, including null, are salted by
    ``row_id``, and the matching table row is replicated once per salt. Sampling for hot keys only
    affects partitioning, never the result. Pass an earlier ``fits_broadcast`` result as
    ``is_small`` to avoid measuring the table again.
    """
    if fits_broadcast(table) if is_small is None else is_small:
        return rows.join(broadcast(table), key, "left")
    # Cast first, since equal keys of different types, such as int and bigint, hash differently.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType.simpleString()))
    hot_keys_df = _find_hot_keys(rows, key_hash, rows_per_salt)
    if hot_keys_df is None:
        return rows.join(table, key, "left")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_digest", key_hash).join(
            broadcast(hot_keys_df), "_digest", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_digest", "_salts")

    n_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(rows, pmod(xxhash64(row_id), n_salts))
    replicated_df = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
