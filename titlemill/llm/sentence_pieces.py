"""SentencePiece encoding and decoding, with each distinct word segmented once.

Each task splits its normalised texts on word boundary markers, sorts the distinct uncached words,
and segments them with shared-prefix Viterbi. For both unigram and BPE models, the token ids match
those of the ``sentencepiece`` package, which is used here only to load the model and normalise.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from titlemill.llm.chunks import (
    EncodedWords,
    chunked_udf,
    lengths_to_offsets,
    broadcast_with_code,
)
from titlemill.llm.viterbi import MergeLattice, Segmenter, UnigramLattice
from titlemill.llm.word_cache import ID_LIST_TYPE, WordCache

WORD_BOUNDARY_MARKER = "▁"


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _propagate_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    return results.take(
        pa.array(np.arange(len(inputs)), mask=np.asarray(inputs.is_null()))
    )


class _Vocabulary:
    """A model's vocabulary and the state a worker needs to encode and decode chunks of rows."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                self._ids[piece] = piece_id
        if any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in self._ids
        ):
            raise ValueError("The model has pieces that span two words.")
        self._surfaces = pa.array(surfaces)
        # Decoding strips the dummy prefix marker, added by normalisation, from the first piece.
        self._dropped = np.zeros(len(model), np.int64)
        for piece, piece_id in self._ids.items():
            self._dropped[piece_id] = len(piece) - len(model.decode([piece_id]))
        self._cuts_at_line_ends = bool(self._byte_ids) and "\n" not in "".join(
            self._ids
        )
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        lattice = UnigramLattice(scores) if _is_unigram(model) else MergeLattice(scores)
        self._segmenter = Segmenter(lattice)
        self._cache = WordCache()

    def _marked_words(self, texts: pa.Array) -> EncodedWords:
        """Split before each run of markers, and around newlines if they are encoded separately."""
        normalised = [
            self._model.normalize(text or "").encode() for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        data = np.frombuffer(b"".join([*normalised, b"\0\0\0"]), np.uint8)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_boundary = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        if self._cuts_at_line_ends:
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return EncodedWords.coded(words, word_offsets.searchsorted(text_offsets))

    def _path_ids(self, path: list[str]) -> list[int]:
        """Convert a segmentation to token ids.

        Unknown characters use byte fallback if available. Otherwise, consecutive unknown
        characters collapse into a single unknown id.
        """
        ids = []
        for piece in path:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        paths = self._segmenter.segment(words.take(order).to_pylist())
        return pa.array(map(self._path_ids, paths), ID_LIST_TYPE).take(
            np.argsort(order)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids = self._cache.encode(self._marked_words(texts), self._encode_words)
        return _propagate_nulls(ids, texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        surfaces = self._surfaces.take(ids)
        piece_offsets = lengths_to_offsets(pc.binary_length(surfaces).to_numpy())
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_nonempty = piece_offsets.searchsorted(text_offsets[:-1], "right") - 1
        starts = text_offsets[:-1] + self._dropped[np.append(ids, 0)[first_nonempty]]
        content = memoryview(surfaces.buffers()[2] or b"")
        spans = zip(starts, text_offsets[1:])
        texts = [str(content[start:end], "utf-8", "replace") for start, end in spans]
        return _propagate_nulls(pa.array(texts, pa.string()), id_lists)


class SentencePieceTokenizer:
    """Column functions for a SentencePiece model that is loaded on the driver and broadcast.

    Models with pieces that span words are rejected. User-defined symbols are treated as ordinary
    pieces. Rows are processed independently, so there is no shuffle and duplicates are preserved.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._vocabulary = broadcast_with_code(
            spark, _Vocabulary(Path(model_path).read_bytes())
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without BOS or EOS tokens.

        Empty text returns an empty array, and null returns null.
        """
        vocabulary = self._vocabulary
        return chunked_udf(lambda texts: vocabulary.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to the normalised text, with word boundary markers as spaces.

        Null input returns null. Control ids are skipped, null or out-of-range ids decode as the
        unknown piece, and invalid UTF-8 bytes become the replacement character.
        """
        vocabulary = self._vocabulary
        return chunked_udf(
            lambda id_lists: vocabulary.value.decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            decoded = vocabulary.value.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return chunked_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)
