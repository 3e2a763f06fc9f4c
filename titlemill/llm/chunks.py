"""Text processing helpers for Spark tasks: size-bounded chunking and word dictionary encoding."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield balanced slices of whole texts or 32-bit number lists, up to about ``max_bytes``."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)
    boundaries = np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)
    for start, stop in pairwise(np.unique(offsets.searchsorted(boundaries)).tolist()):
        # Arrow's pool retains freed memory that NumPy cannot use, and workers outlive their tasks.
        pa.default_memory_pool().release_unused()
        yield slice(start, stop)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` one chunk at a time, regardless of batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch):
                yield func(batch[row_slice])

    return arrow_udf(apply, return_type)


class _SelfContainedPickle:
    """A wrapper that unpickles to the wrapped object, even where its package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a titlemill object with its code. Workers load it once and reuse it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    String operations run once per distinct word, and ``codes`` maps the results to each occurrence.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def coded(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls.coded(
            tokens.filter(is_word),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def expand(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for the words of each text."""
        expanded = lists_by_word.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)
