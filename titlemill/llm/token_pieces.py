"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from titlemill.llm.chunks import (
    EncodedWords,
    chunk_slices,
    lengths_to_offsets,
    broadcast_with_code,
)
from titlemill.llm.word_cache import ID_LIST_TYPE, WordCache

_WORDS_PER_CALL = 1024
# Used to check that a tokenizer discards whitespace and encodes each word independently.
_PROBE_TEXT = " It's  one\ttest,\nof the 12 wörds\vin\fNew York .\r\n"
_COLUMNS = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}


class _Encoder:
    """Tokenizer wrapper that caches words if per-word and full-text encoding give the same ids."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = (
            self._encode_words(pa.array(_PROBE_TEXT.split())).flatten().to_pylist()
        )
        self._cache = (
            WordCache() if per_word_ids == self._encode_text(_PROBE_TEXT) else None
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._cache:
            return self._cache.encode(EncodedWords.split(texts), self._encode_words)
        return pa.array(
            [self._encode_text(text or "") for text in texts.to_pylist()], ID_LIST_TYPE
        )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, eos_id: int
) -> list[pa.Array]:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    )
    starts = piece_indices * max_tokens
    lengths = np.minimum(n_tokens[doc_indices] - starts, max_tokens)
    byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    metadata_columns = map(pa.array, (piece_indices.astype(np.int32), starts, lengths))
    return [doc_ids.take(doc_indices), *metadata_columns, packed]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, zero-based ``piece``, ``start``, ``length``, ``ids``.

    ``eos_id`` is appended to every document, so null or empty text yields a single one-token piece.
    Documents longer than ``max_tokens`` are split, and only the last piece may be shorter than the
    limit. ``ids`` holds little-endian uint32 token ids. Rows with null or duplicate document ids
    are processed like any other. The tokenizer is loaded on the driver and broadcast.
    """
    encoder = broadcast_with_code(docs.sparkSession, _Encoder(tokenizer_path))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for rows in chunk_slices(texts):
                columns = _split_into_pieces(
                    doc_ids[rows], encoder.value.encode(texts[rows]), max_tokens, eos_id
                )
                yield pa.record_batch(columns, [id_col, *_COLUMNS])

    column_types = {id_col: docs.schema[id_col].dataType.simpleString(), **_COLUMNS}
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return docs.select(id_col, text_col).mapInArrow(encode_and_split, schema)
