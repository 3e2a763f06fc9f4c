"""Test that search is exact while shuffling few of the texts that share a term with a query."""

import numpy as np
import pytest

from tests.geometry import normalise_rows
from titlemill.operators import retrieval
from titlemill.runtime import create_small_dataframe


def test_top_matches_are_exact_with_candidate_pruning(spark, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [rng.integers(40, size=rng.integers(1, 6)) for _ in range(3000)]
    queries = [rng.integers(40, size=size) for size in (1, 2, 2, 3, 3, 4, 40)]
    corpus_data = [
        (n, [f"w{word}" for word in words], 1) for n, words in enumerate(texts)
    ]
    query_data = [
        (n, [f"w{word}" for word in words]) for n, words in enumerate(queries)
    ]
    corpus_df = create_small_dataframe(
        spark, corpus_data, "id bigint, terms array<string>, n_rows bigint"
    )
    shuffled_dfs = []
    original_distinct = type(corpus_df).distinct

    def spy_distinct(df):
        shuffled_dfs.append(df)
        return original_distinct(df)

    monkeypatch.setattr(type(corpus_df), "distinct", spy_distinct)
    query_data = create_small_dataframe(
        spark, query_data, "query bigint, terms array<string>"
    )
    matches = (
        retrieval.find_top_matches(corpus_df, query_data, 5).orderBy("place").toPandas()
    )

    counts = np.array([np.bincount(words, minlength=40) for words in texts])
    idfs = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
    query_vectors = normalise_rows(
        np.array([np.bincount(words, minlength=40) for words in queries]) * idfs
    )
    for query, scores in enumerate(query_vectors @ normalise_rows(counts * idfs).T):
        top_ids = np.argsort(-scores.round(9), kind="stable")[:5]
        actual = matches[matches["query"] == query]
        assert list(actual.id) == list(top_ids) and list(actual.score) == pytest.approx(
            scores[top_ids]
        )
    assert shuffled_dfs[-1].where("query < 6").count() < 400
