"""Encode texts as dense vectors using a word-vector table, a transformer or a custom encoder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    split,
    struct,
    when,
    xxhash64,
)

from titlemill.functions.literals import array_literal
from titlemill.functions.matrices import to_matrix, to_vectors
from titlemill.functions.text import null_to_empty
from titlemill.functions.vectors import DIMENSION, is_complete
from titlemill.operators.joins import lookup
from titlemill.runtime import collect_if_small

BATCH_SIZE = 16
UNKNOWN_TOKEN = "[UNK]"
PADDING_TOKEN = "[PAD]"
MAX_BROADCAST_CELLS = 32_000_000

_ENCODED_SCHEMA = "n_tokens int, n_unknown int, embedding array<double>"


class EncodedBatch(NamedTuple):
    """Token counts, unknown-token counts and embeddings for a batch of texts."""

    n_tokens: np.ndarray
    n_unknown: np.ndarray
    embedding: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Convert the batch to an Arrow array with one struct per text."""
        counts = [
            pa.array(values, pa.int32()) for values in (self.n_tokens, self.n_unknown)
        ]
        vectors = to_vectors(self.embedding.astype(np.float64, copy=False))
        return pa.StructArray.from_arrays([*counts, vectors], self._fields)


def _with_encoded(df: DataFrame, encoded: Column) -> DataFrame:
    return df.withColumn("_encoded", encoded).select(*df.columns, "_encoded.*")


class Encoder:
    """Base class for mini-batch encoding on executors. Subclasses implement ``load``."""

    name = "custom"
    # Hash of the weights, so a saved model can reject a different encoder with the same name.
    digest: str | None = None

    def load(self) -> Callable[[list[str]], EncodedBatch]:
        """Load the model and return a function that encodes one batch. Called once per task."""
        raise NotImplementedError

    def encode(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        batch_size: int = BATCH_SIZE,
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_unknown`` and ``embedding``. ``keys`` uniquely identify a row."""
        load = self.load

        @arrow_udf(_ENCODED_SCHEMA)
        def encode_texts(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_batch = load()
            for chunk in chunks:
                texts = chunk.to_pylist()
                starts = range(0, len(texts), batch_size)
                batches = [
                    encode_batch(texts[start : start + batch_size]) for start in starts
                ]
                yield EncodedBatch(*map(np.concatenate, zip(*batches))).to_arrow()

        return _with_encoded(df, encode_texts(null_to_empty(col(column))))


def get_token_vector(
    token_vectors: DataFrame, token: str | None, dimension: int = DIMENSION
) -> list[float]:
    """Return the vector for ``token``, or zeros if it is missing or invalid."""
    valid_vectors = token_vectors.filter(is_complete(col("weights"), dimension))
    row = valid_vectors.filter(col("token") == token).first()
    return row.weights if row else [0.0] * dimension


def _mean_vectors(
    texts: pa.Array, vocab: pa.Array, vectors: np.ndarray
) -> EncodedBatch:
    """Mean-pool token vectors per text. The extra last row of ``vectors`` is for unknown tokens."""
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten()
    is_token = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    token_ids = (
        pc.index_in(tokens.filter(is_token), vocab).fill_null(len(vocab)).to_numpy()
    )
    n_tokens = np.bincount(text_indices, minlength=len(texts))
    n_unknown = np.bincount(text_indices[token_ids == len(vocab)], minlength=len(texts))
    # Sum one dimension at a time to avoid allocating a full tokens-by-dimensions matrix.
    sums = np.column_stack(
        [
            np.bincount(text_indices, values[token_ids], len(texts))
            for values in vectors.T
        ]
    )
    return EncodedBatch(n_tokens, n_unknown, sums / np.maximum(n_tokens, 1)[:, None])


@dataclass(frozen=True)
class _WordVectors(Encoder):
    name = "token_vectors"

    vectors: DataFrame

    @cached_property
    def digest(self) -> str:
        hashes = xxhash64("token", "weights").cast("decimal(38, 0)")
        return str(self.vectors.agg(F.sum(hashes)).first()[0])


@dataclass(frozen=True)
class _BroadcastWordVectors(_WordVectors):
    table: Broadcast

    def encode(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        batch_size: int = BATCH_SIZE,
    ) -> DataFrame:
        table = self.table

        @arrow_udf(_ENCODED_SCHEMA)
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _mean_vectors(texts, *table.value).to_arrow()

        return _with_encoded(df, encode_texts(null_to_empty(col(column))))


@dataclass(frozen=True)
class _JoinedWordVectors(_WordVectors):
    dimension: int
    unknown_token: str | None

    def encode(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        batch_size: int = BATCH_SIZE,
    ) -> DataFrame:
        unknown_vector = get_token_vector(
            self.vectors, self.unknown_token, self.dimension
        )
        fallback = array_literal(unknown_vector, "double")
        tokens = explode_outer(array_remove(split(column, " "), "")).alias("token")
        is_token = col("token").isNotNull()
        mean_exprs = (
            f"coalesce(avg(cells[{dim}]), 0)" for dim in range(self.dimension)
        )
        encoded = (
            lookup(
                df.select(*keys, tokens), self.vectors, "token", row_id=struct(*keys)
            )
            .withColumn("cells", when(is_token, coalesce("weights", fallback)))
            .groupBy(*keys)
            .agg(
                count("token").cast("int").alias("n_tokens"),
                (count("token") - count("weights")).cast("int").alias("n_unknown"),
                expr(f"array({', '.join(mean_exprs)})").alias("embedding"),
            )
        )
        return df.join(encoded, list(keys)).select(*df.columns, *EncodedBatch._fields)


def word_vector_encoder(
    token_vectors: DataFrame,
    *,
    dimension: int = DIMENSION,
    unknown_token: str | None = UNKNOWN_TOKEN,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> Encoder:
    """Build an encoder that averages the vectors of a cleaned text's space-separated tokens.

    Tokens without a valid vector fall back to the ``unknown_token`` vector, then to zeros. A table
    with at most ``max_broadcast_cells`` values is broadcast; a larger one is joined to the tokens.
    """
    valid_vectors = token_vectors.filter(is_complete(col("weights"), dimension))
    table = collect_if_small(valid_vectors, max_broadcast_cells // dimension)
    if table is None:
        return _JoinedWordVectors(valid_vectors, dimension, unknown_token)
    vocab = table["token"].combine_chunks()
    vectors = np.zeros((len(vocab) + 1, dimension), order="F")
    vectors[:-1] = to_matrix(table["weights"]).reshape(-1, dimension)
    # If unknown_token is not in the vocabulary, its index is -1 and the last row stays zero.
    vectors[-1] = vectors[vocab.index(unknown_token).as_py()]
    sc = token_vectors.sparkSession.sparkContext
    return _BroadcastWordVectors(valid_vectors, sc.broadcast((vocab, vectors)))
