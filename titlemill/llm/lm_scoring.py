"""Score texts with an n-gram language model trained on the same corpus.

All training n-grams are counted without pruning, so the model is about as large as the corpus and
is never loaded on a single machine. Instead, the corpus is split into blocks. Each block fetches
the global counts of its own n-grams, builds the part of the backoff automaton reachable from its
texts, and traverses it. Scores are independent of block boundaries.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token. Words and
n-grams are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from titlemill.llm.automaton import END_TOKEN, BackoffAutomaton, NGrams, Smoothing
from titlemill.llm.chunks import (
    CHUNK_BYTES,
    EncodedWords,
    chunk_slices,
    lengths_to_offsets,
    segment_sums,
)
from titlemill.llm.tallies import (
    FAN_OUT,
    KeyCounts,
    corpus_totals,
    pack,
    unpack,
    unpack_totals,
)
from titlemill.runtime import materialize

NGRAM_ORDER = 3

_SCORE_SCHEMA = (
    "learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _extend_ngram_keys(keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    """Extend each n-gram key by one word, mixing with the SplitMix64 finaliser."""
    mixed = keys.view(np.uint64) * 0x9E3779B97F4A7C15 + word_keys.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return ((mixed ^ mixed >> 31) >> 1).view(np.int64)


@dataclass(frozen=True)
class _TokenBlock:
    """Complete texts concatenated into ``tokens``, which index into the sorted ``word_keys``."""

    word_keys: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    learned: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, is_training: np.ndarray) -> _TokenBlock:
        words = EncodedWords.split(pc.ascii_lower(texts))
        hashes = map(
            xxhash.xxh64_intdigest, words.distinct.cast(pa.binary()).to_pylist()
        )
        hashes = (np.fromiter(hashes, np.uint64) >> 1).view(np.int64)
        # The end token has key 0, so it sorts first.
        word_keys, codes = np.unique(np.append(hashes, 0), return_inverse=True)
        tokens = np.insert(codes[words.codes], words.offsets[1:], END_TOKEN)
        return cls(word_keys, tokens, words.lengths + 1, is_training)

    def packed(self) -> list[bytes]:
        fields = (
            np.diff(self.word_keys, prepend=0),
            self.tokens,
            self.lengths,
            self.learned,
        )
        return [pack(field) for field in fields]

    @classmethod
    def unpacked(cls, packed: list[bytes]) -> _TokenBlock:
        key_deltas, tokens, lengths, is_training = map(unpack, packed)
        return cls(
            key_deltas.cumsum(),
            tokens.astype(np.int32),
            lengths,
            is_training.astype(bool),
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, and each occurrence's end position and key index.

        An n-gram may begin with the previous text's end token, which serves as a start token.
        """
        if order == 1:
            return self.word_keys, np.arange(len(self.tokens)), self.tokens
        keys = token_keys = self.word_keys[self.tokens]
        for _ in range(order - 1):
            keys = _extend_ngram_keys(np.roll(keys, 1), token_keys)
        starts = np.repeat(lengths_to_offsets(self.lengths)[:-1], self.lengths)
        positions = np.flatnonzero(np.arange(len(keys)) - starts >= order - 2)
        distinct_keys, key_indices = np.unique(keys[positions], return_inverse=True)
        return distinct_keys, positions, key_indices

    def tally(self, order: int) -> KeyCounts:
        """Return every n-gram key in the block with its count in the block's training texts."""
        keys, positions, key_indices = self.ngrams(order)
        training_indices = key_indices[np.repeat(self.learned, self.lengths)[positions]]
        return keys, np.bincount(training_indices, minlength=len(keys))

    def orders(self, totals: list[list[bytes] | None]) -> Iterator[NGrams]:
        """Yield the n-grams of each order with their global counts."""
        lower_order_indices = np.zeros(len(self.tokens), np.int32)
        for order, packed in enumerate(totals, 1):
            keys, positions, key_indices = self.ngrams(order)
            ends = np.empty(len(keys), np.int32)
            ends[key_indices] = positions
            counts = unpack_totals(packed)
            yield NGrams(
                lower_order_indices[ends - 1],
                lower_order_indices[ends],
                self.tokens[ends],
                counts,
            )
            lower_order_indices[positions] = key_indices


def _build_token_blocks(texts: DataFrame, id_type: str, block_bytes: int) -> DataFrame:
    """Tokenise (id, text, training flag) rows into materialised blocks keyed by ``holder``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, contents, is_training in (batch.columns for batch in batches):
            for rows in chunk_slices(contents, block_bytes):
                block = _TokenBlock.of_texts(
                    contents[rows], np.asarray(is_training[rows])
                )
                yield pa.record_batch(
                    {
                        "ids": pa.ListArray.from_arrays(
                            [0, len(block.lengths)], ids[rows]
                        ),
                        "block": [block.packed()],
                        "n_learned": [block.lengths[block.learned].sum()],
                    }
                )

    schema = f"ids array<{id_type}>, block array<binary>, n_learned bigint"
    blocks = texts.mapInArrow(tokenise, schema)
    return materialize(blocks.withColumn("holder", monotonically_increasing_id()))


def _count_ngrams(order: int, row: dict) -> KeyCounts:
    return _TokenBlock.unpacked(row["block"]).tally(order)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every text with a model trained on the rows where ``is_training`` is true.

    Returns each row's id, ``learned`` (training flag), ``n_tokens``, ``n_known`` (in-vocabulary
    tokens), ``base_score`` (add-one smoothed unigram log10 probability), ``score`` (n-gram log10
    probability) and ``train_tokens``. To train on one corpus and score another, pass their union.

    Null text is treated as empty and has only the end token. A null condition is treated as false.
    Ids are passed through and may be null or duplicated; duplicate rows are each counted. With no
    training rows, all scores are 0. Empty input yields empty output.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col], docs[text_col], coalesce(is_training, lit(False)))
    blocks = _build_token_blocks(
        texts.toDF("id", "text", "learned"), id_type, block_bytes
    )
    n_blocks, train_tokens = blocks.agg(
        count("*"), zeroifnull(F.sum("n_learned"))
    ).first()
    orders = range(1, order + 1)
    totals_by_order = [
        corpus_totals(blocks, partial(_count_ngrams, n), n_blocks, fan_out)
        for n in orders
    ]
    vocabulary_size = totals_by_order[0].agg(zeroifnull(F.sum("n_counted"))).first()[0]
    root_total = train_tokens + vocabulary_size + 1

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, totals in zip(*batch.columns):
                block = _TokenBlock.unpacked(packed.as_py())
                totals = totals.as_py()
                automaton = BackoffAutomaton(
                    block.orders(totals), order, root_total, smoothing
                )
                word_counts = unpack_totals(totals[0])
                offsets = lengths_to_offsets(block.lengths)
                unigram_log_probs = np.log10((word_counts + 1) / root_total)
                yield pa.record_batch(
                    {
                        id_col: ids.values,
                        "learned": block.learned,
                        "n_tokens": block.lengths,
                        "n_known": segment_sums(
                            (word_counts > 0)[block.tokens], offsets
                        ),
                        "base_score": segment_sums(
                            unigram_log_probs[block.tokens], offsets
                        ),
                        "score": segment_sums(
                            automaton.traverse(block.tokens), offsets
                        ),
                    }
                )

    # Aim for one block per task, regardless of the session's partition count.
    blocks = blocks.repartition(max(n_blocks, 1), "holder")
    for n, ngram_totals in zip(orders, totals_by_order):
        ngram_totals = ngram_totals.select("holder", col("totals").alias(f"of_{n}"))
        blocks = blocks.join(ngram_totals, "holder", "left")
    blocks_with_totals = blocks.select(
        "ids", "block", array(*(f"of_{n}" for n in orders)).alias("totals")
    )
    scored = blocks_with_totals.mapInArrow(
        score_blocks, f"`{id_col}` {id_type}, {_SCORE_SCHEMA}"
    )
    return scored.withColumn("train_tokens", lit(train_tokens).cast("bigint"))
