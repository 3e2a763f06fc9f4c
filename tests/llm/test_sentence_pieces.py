"""Test encoding and decoding against the sentencepiece package, and Viterbi against brute force."""

import struct
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    tokenizer_file_path,
    with_conflicting_columns,
)
from titlemill.llm.sentence_pieces import SentencePieceTokenizer
from titlemill.llm.viterbi import Segmenter, UnigramLattice

BYTE_PAIR_MODEL = "piece_bpe_32k.model"


def random_texts(alphabet, n_texts):
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(n_texts)
    ]


def write_unigram_model(path, scores):
    """Write a minimal model file with <unk>, the given pieces and the default normaliser."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    path.write_bytes(b"".join(pieces) + encode_field(3, encode_field(1, b"identity")))
    return str(path)


def assert_matches_sentencepiece(spark, path, texts):
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = SentencePieceTokenizer(spark, path)
    docs_df = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    encoded_df = docs_df.select("text", tokenizer.encode(col("text")).alias("ids"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))).collect()
    round_trip_df = docs_df.select(
        "text", tokenizer.round_trip(col("text")).alias("coded")
    )
    assert len(rows) == len(texts)
    assert round_trip_df.select("text", "coded.*").collect() == rows
    for text, ids, decoded in rows:
        assert ids == (None if text is None else reference.encode(text))
        assert decoded == (None if text is None else reference.decode(ids))
    return rows


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, small_dir):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "x" * 30_000,
        " " * 100,
        "<s> <0x41>",
        "a▁b",
    ]
    texts += random_texts(
        ["a", "b", "e", "th", "in", " ", "  ", "\n", "-", "=", "é", "梦", "𝒳"], 800
    )
    for text, _, decoded in assert_matches_sentencepiece(
        spark, tokenizer_file_path(BYTE_PAIR_MODEL), texts
    ):
        assert decoded == (text and text.replace("▁", " "))


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = Random(2)
    pieces = "▁ a b c ▁a ▁ab ab bc abc ca cab ▁c bca xa".split()
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    assert_matches_sentencepiece(
        spark, path, [None, "", *random_texts("aaabbbccc  xy\n", 500)]
    )


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    path = write_unigram_model(tmp_path / "spanning.model", {"a": -1, "a▁a": -2})
    with pytest.raises(ValueError, match="span"):
        SentencePieceTokenizer(spark, path)


def test_handles_edge_case_ids_and_empty_input(spark):
    tokenizer = SentencePieceTokenizer(spark, tokenizer_file_path(BYTE_PAIR_MODEL))
    bos_id = 1
    eos_id = 2
    the_id = 272
    lead_byte_id = 3 + 0xC3
    id_lists = [
        None,
        [],
        [bos_id, eos_id],
        [bos_id, the_id, the_id, eos_id],
        [the_id, None, 99_999],
        [lead_byte_id],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        text for (text,) in ids_df.select(tokenizer.decode(col("ids"))).collect()
    ]
    assert decoded == [None, "", "", "the the", "the ⁇  ⁇ ", "�"]
    assert (
        make_documents_df(spark, []).select(tokenizer.encode(col("text"))).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.floats(-9, -0.1)),
    st.lists(st.text("ab", min_size=1, max_size=8)),
)
def test_viterbi_finds_optimal_segmentation(multi_char_scores, words):
    scores = {"a": -3.0, "b": -4.0, **multi_char_scores}
    words = sorted(words)

    def score_path(path):
        return sum(scores.get(piece, -1e9) for piece in path)

    for word, path in zip(
        words, Segmenter(UnigramLattice(scores)).segment(words), strict=True
    ):
        splits = (
            offsets
            for n in range(len(word))
            for offsets in combinations(range(1, len(word)), n)
        )
        candidate_paths = (
            [word[a:b] for a, b in pairwise([0, *offsets, len(word)])]
            for offsets in splits
        )
        assert "".join(path) == word
        assert score_path(path) == pytest.approx(max(map(score_path, candidate_paths)))


def test_shared_prefix_is_scored_once():
    scored_pieces = []

    class RecordingLattice(UnigramLattice):
        def weight(self, previous, piece):
            scored_pieces.append(piece)
            return super().weight(previous, piece)

    list(
        Segmenter(RecordingLattice(dict.fromkeys("abcde", -1.0))).segment(
            ["abc", "abcd", "abe"]
        )
    )
    assert scored_pieces == list("abcde")
