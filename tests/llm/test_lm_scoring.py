"""Tests for language model scoring against a recursive, dict-based reference model."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from titlemill.llm.automaton import (
    END_TOKEN,
    ROOT_STATE,
    BackoffAutomaton,
    NGrams,
    Smoothing,
)
from titlemill.llm.lm_scoring import score_texts
from titlemill.llm.tallies import pack, unpack

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n % 50, 5 + n * 3, 60)) for n in range(60)),
]


def reference_scores(rows, is_train, order):
    """Yield the expected scores for each row, using None as both the start and end token."""
    sequences = [(None, *split_ascii_words(text), None) for _, text in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for (doc_id, _), tokens in zip(rows, sequences):
        for end in range(1, len(tokens) if is_train(doc_id) else 0):
            for start in range(max(end - order + 1, 0), end + 1):
                ngram_counts[tokens[start : end + 1]] += 1
                context_counts[tokens[start:end]] += 1
    total = context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / total
        context_count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        prior = Smoothing().strength * context_count ** Smoothing().growth
        return (
            (ngram_counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    for (doc_id, _), tokens in zip(rows, sequences):
        ngrams = [
            tokens[max(end - order + 1, 0) : end + 1] for end in range(1, len(tokens))
        ]
        yield (
            doc_id,
            is_train(doc_id),
            len(ngrams),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(probability(ngram)) for ngram in ngrams),
            context_counts[()],
        )


def assert_scores(scores, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:4])) for rows in (scores, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert (*actual_row[:4], actual_row[6]) == (*expected_row[:4], expected_row[6])
        assert actual_row[4:6] == pytest.approx(expected_row[4:6], rel=1e-9)


@pytest.mark.parametrize(
    ("order", "layout"),
    [(3, {}), (4, {"block_bytes": 9000}), (2, {"block_bytes": 3000, "fan_out": 3})],
    ids=["few blocks", "many blocks", "teams of teams"],
)
def test_scores_match_reference_across_block_layouts(spark, order, layout):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    scores = score_texts(docs, col("doc_id") % 3 != 0, order=order, **layout)
    expected = reference_scores(ROWS, lambda doc_id: bool(doc_id and doc_id % 3), order)
    assert_scores(scores.collect(), expected)


def test_scores_are_zero_without_training_rows(spark):
    scores = score_texts(make_documents_df(spark, [(1, "a b"), (2, None)]), lit(False))
    assert sorted(scores.collect()) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(make_documents_df(spark, []), lit(True)).collect() == []


def test_transition_probabilities_sum_to_one_for_every_state():
    # The only training text is "a a b". Tokens 1 and 2 are its words; 3 is out of vocabulary.
    unigrams = NGrams(
        *map(np.array, ([0] * 4, [0] * 4, [END_TOKEN, 1, 2, 3], [1, 2, 1, 0]))
    )
    bigrams = NGrams(
        *map(
            np.array,
            ([END_TOKEN, 1, 1, 2], [1, 1, 2, END_TOKEN], [1, 1, 2, END_TOKEN], [1] * 4),
        )
    )
    automaton = BackoffAutomaton(
        [unigrams, bigrams], 2, 4 + 3 + 1, Smoothing(strength=1, growth=0)
    )
    assert automaton.failures.tolist() == [ROOT_STATE] * 4
    for state in range(4):
        next_states, log_probs = automaton.advance(np.full(4, state), np.arange(4))
        assert (10**log_probs).sum() == pytest.approx(1)
        assert next_states.tolist() == [1, 2, 3, ROOT_STATE]
    # The start state has an arc for "a"; the unknown word that follows backs off to the root.
    expected = [1 / 2 + 1 / 2 * 3 / 8, 1 / 3 * 1 / 8, 2 / 8]
    assert 10 ** automaton.traverse(np.array([1, 3, END_TOKEN])) == pytest.approx(
        expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers
