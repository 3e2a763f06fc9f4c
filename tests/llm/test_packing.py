"""Tests for token pieces against the reference tokenizer, and packing invariants and efficiency."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_documents_df,
    simulate_executor_loss,
    tokenizer_file_path,
    with_conflicting_columns,
)
from titlemill.llm.packing import (
    PackingTree,
    _compute_placements,
    best_fit,
    pack_pieces,
)
from titlemill.llm.token_pieces import token_pieces
from titlemill.runtime import create_small_dataframe


def reference_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            token_ids = np.array(ids[start : start + max_tokens], "<u4")
            yield doc_id, piece_index, start, len(token_ids), token_ids.tobytes()


def validated_sequence_lengths(placements, capacity):
    """Assert that pieces are contiguous and within capacity, then return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_lengths_df(spark, lengths):
    return create_small_dataframe(spark, enumerate(lengths), "n int, length bigint")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, small_dir, name):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")[:60]]
    texts += ["a " * 63, "a " * 64, "x<|endoftext|> it 's ΟΔΟΣ Σ", "a ́b c   \x85d"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = token_pieces(docs, tokenizer_file_path(name), 64, 0)
    assert sorted_rows(pieces) == sorted_rows(reference_pieces(rows, name, 64))


def test_best_fit_selects_tightest_bin_instead_of_first():
    bins, offsets = best_fit([6, 7, 3, 4, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_deep_tree_packing_is_near_optimal(spark, many_partitions):
    rng = Random(0)
    lengths = sorted(min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(4000))
    tree = PackingTree(group_items=500, fan_in=3)
    placements = pack_pieces(make_lengths_df(spark, lengths), 2048, tree).collect()
    assert sorted((row.n, row.length) for row in placements) == list(enumerate(lengths))
    assert (
        len(validated_sequence_lengths(placements, 2048)) <= 1.005 * sum(lengths) / 2048
    )


def test_underfull_bins_of_all_groups_merge_into_one(spark):
    tree = PackingTree(group_items=8, fan_in=3)
    assert validated_sequence_lengths(
        pack_pieces(make_lengths_df(spark, [2] * 50), 100, tree).collect(), 100
    ) == [100]


def test_all_underfull_bins_can_be_filled_from_other_groups(spark):
    rows = [(n, 60, 0) for n in range(3)] + [(n + 2, 40, n) for n in range(1, 4)]
    items = create_small_dataframe(
        spark, rows, "item bigint, size bigint, group bigint"
    )
    placements = _compute_placements(
        items, 4, 100, PackingTree(group_items=4, fan_in=4)
    ).join(items, "item")
    placements = placements.withColumnsRenamed({"size": "length", "bin": "sequence_id"})
    assert validated_sequence_lengths(placements.collect(), 100) == [100] * 3


def test_emits_all_unmergeable_bins(spark):
    tree = PackingTree(group_items=8, fan_in=8)
    placements = pack_pieces(make_lengths_df(spark, [60] * 40), 100, tree).collect()
    assert validated_sequence_lengths(placements, 100) == [60] * 40


def test_handles_edge_case_pieces_and_preserves_other_columns(spark):
    rows = [(None, 5), (None, 5), (1, None), (2, 0), (3, 11), (4, 10)]
    pieces = create_small_dataframe(spark, rows, "item int, length int")
    pieces = pieces.selectExpr(
        "*", "'old' AS offset", "'kept' AS size", "'kept' AS row"
    )
    placements = pack_pieces(pieces, 10).collect()
    assert {(row.size, row.row) for row in placements} == {("kept", "kept")}
    assert sorted(row.item for row in placements if row.sequence_id is None) == [
        1,
        2,
        3,
    ]
    assert validated_sequence_lengths(
        [row for row in placements if row.sequence_id is not None], 10
    ) == [10, 10]
    assert pack_pieces(make_lengths_df(spark, []), 10).collect() == []


def test_placements_are_stable_after_executor_loss(spark):
    shuffled_df = make_lengths_df(spark, range(1, 100)).repartition(3)
    placements = pack_pieces(shuffled_df, 100, PackingTree(group_items=40, fan_in=4))
    before = sorted_rows(placements)
    simulate_executor_loss(spark)
    assert sorted_rows(placements) == before
