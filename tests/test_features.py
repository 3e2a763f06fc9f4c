"""Tests for TF-IDF models, latent coordinates and encoders."""

import json

import numpy as np
import pytest

from tests import tiny_transformer
from tests.geometry import to_dense_matrix, normalise_rows
from tests.helpers import (
    assert_same_rows,
    collect_records,
)
from titlemill.operators.encoders import word_vector_encoder
from titlemill.operators.transformer import TransformerEncoder
from titlemill.runtime import create_small_dataframe
from titlemill.sources.tables import read_table


@pytest.mark.parametrize("unknown_token", ["[UNK]", None])
def test_broadcast_encoder_matches_join_encoder_for_any_batch_size(
    spark, odd_dir, unknown_token
):
    texts = ["cat", "", None, "cat cat box strange", "datum", "", "le"] * 3
    df = create_small_dataframe(spark, enumerate(texts), "id int, text string")
    vectors_df = read_table(spark, odd_dir, "token_vectors")
    broadcast_encoder = word_vector_encoder(vectors_df, unknown_token=unknown_token)
    join_encoder = word_vector_encoder(
        vectors_df, unknown_token=unknown_token, max_broadcast_cells=64
    )
    expected = collect_records(join_encoder.encode(df, ["id"], "text"))
    for batch_size in (1, 2, 16):
        encoded_df = broadcast_encoder.encode(
            df.coalesce(1), ["id"], "text", batch_size
        )
        assert_same_rows(collect_records(encoded_df), expected)


@pytest.mark.parametrize("batch_size", [1, 16])
def test_transformer_encodes_without_truncation_and_ignores_padding(
    spark, tmp_path, batch_size
):
    vectors = tiny_transformer.write_model(tmp_path, ["cat", "box", "leaf"])
    texts = ["cat", "", "box strange cat", "cat box leaf " * 5]
    df = create_small_dataframe(
        spark, enumerate(texts), "id int, text string"
    ).coalesce(1)
    encoder = TransformerEncoder(spark, str(tmp_path), window=6)
    for row in encoder.encode(df, ["id"], "text", batch_size).collect():
        words = row.text.split()
        hidden_states = tiny_transformer.reference_last_hidden_state(
            vectors, words, window=6
        )
        assert (row.n_tokens, row.n_unknown) == (
            len(hidden_states),
            words.count("strange"),
        )
        np.testing.assert_allclose(row.embedding, hidden_states.mean(axis=0), atol=1e-5)
