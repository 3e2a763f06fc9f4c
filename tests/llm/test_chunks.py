"""Tests for text chunking, word encoding and the token id cache."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from titlemill.llm.chunks import EncodedWords, chunk_slices, segment_sums
from titlemill.llm.word_cache import ID_LIST_TYPE, WordCache

TEXTS = st.lists(st.none() | st.text("abé \n\x1c", max_size=30), max_size=12)


def reference_words(text):
    return [word.decode() for word in (text or "").encode().split()]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_chunks_contain_each_text_once_and_exceed_limit_by_at_most_one_text(
    texts, limit
):
    chunks = [
        texts[row_slice]
        for row_slice in chunk_slices(pa.array(texts, pa.string()), limit)
    ]
    assert all(chunks) and sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= limit
        for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(0, 20))
def test_token_ids_are_independent_of_cache_size(batches, max_words):
    def to_code_points(words):
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], ID_LIST_TYPE
        )

    cache = WordCache(max_words)
    for texts in batches:
        sliced = pa.array(["before", *texts], pa.string())[1:]
        actual = cache.encode(EncodedWords.split(sliced), to_code_points).to_pylist()
        assert actual == [
            list(map(ord, "".join(reference_words(text)))) for text in texts
        ]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
