"""Word-level token id cache, so that each distinct word is encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from titlemill.llm.chunks import EncodedWords

# About 40 MB. The cache is cleared when full, which affects performance but not results.
MAX_CACHED_WORDS = 1_000_000
ID_LIST_TYPE = pa.list_(pa.int32())


class WordCache:
    """A per-worker cache of token ids by word. Broadcast it to reuse it across tasks."""

    def __init__(self, max_words: int = MAX_CACHED_WORDS) -> None:
        self._max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LIST_TYPE)

    def encode(
        self, words: EncodedWords, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_fn`` for uncached words."""
        if len(self._words) > self._max_words:
            self._clear()
        distinct = words.distinct.cast(pa.string())
        codes = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        is_miss = cache_indices < 0
        if is_miss.any():
            new_words = distinct.filter(is_miss)
            ids = pa.concat_arrays([self._ids, encode_fn(new_words)])
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return words.expand(self._ids.take(cache_indices))
