"""End-to-end tests for the jobs and the pipeline. All PII and toxic text here is synthetic."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    sorted_rows,
    simulate_executor_loss,
    generate_text,
)
from tests.llm.test_packing import validated_sequence_lengths, reference_pieces
from tests.llm.test_toxicity import make_synthetic_example
from titlemill import cli
from titlemill.llm import jobs

EXPECTED_COLUMNS = {
    jobs.pseudonymised_documents: "doc_id text spans n_spans",
    jobs.near_copies: "doc_id fingerprint component_id",
    jobs.main_texts: "page_id url text n_chars",
    jobs.sentence_piece_ids: "doc_id ids n_ids round_trips",
    jobs.similar_embeddings: "vec_id n_links component_id kept",
}
TABLE_BY_KEY = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_tables(data_dir, rows, labels):
    doc_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
        **dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    label_columns = [
        pa.array(list(values), pa.int64()) for values in (labels, labels.values())
    ]
    pq.write_table(pa.table(doc_columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row(spark, small_dir, job):
    result = job(spark, small_dir).toArrow()
    key = result.column_names[0]
    assert " ".join(result.column_names) == EXPECTED_COLUMNS[job]
    ids = [row[key] for row in read_table_rows(small_dir, TABLE_BY_KEY[key])]
    assert sorted(result[key].to_pylist()) == sorted(ids)
    assert not any(column.null_count for column in result.columns)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_copies,
        jobs.exact_copies,
        jobs.similar_embeddings,
        jobs.document_shards,
        jobs.language_model_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_shuffled_results_are_stable_after_executor_loss(
    spark, many_partitions, small_dir, job
):
    result = job(spark, small_dir)
    before = sorted_rows(result)
    simulate_executor_loss(spark)
    assert before and sorted_rows(result) == before


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path):
    rows = [(n, make_synthetic_example(n)) for n in range(300)]
    # Flip the held-out labels and add a marker word to those now labelled toxic to expose leakage.
    labels = {n: int((n % 5 == 0) != (get_fold(n, 5) == 0)) for n, _ in rows}
    rows = [
        (n, text + " telltale" * (labels[n] and get_fold(n, 5) == 0))
        for n, text in rows
    ]
    scores = jobs.toxicity_scores(
        spark, write_tables(tmp_path, rows, labels)
    ).toPandas()
    assert list(scores.held_out) == [get_fold(n, 5) == 0 for n in scores.doc_id]
    assert (scores.predicted == (scores.doc_id % 5 == 0))[scores.held_out].mean() > 0.95


def test_language_model_trains_on_six_of_seven_folds(spark, small_dir):
    scores = jobs.language_model_scores(spark, small_dir).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert list(scores.held_out) == [get_fold(n, 7) == 2 for n in scores.doc_id]
    assert set(scores.train_tokens) == {train.n_tokens.sum()}
    assert (train.n_known == train.n_tokens).all()
    assert (train.score > train.base_score).all()
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_written_sequences_contain_each_piece_at_its_offset(spark, small_dir, tmp_path):
    placements = jobs.packed_sequences(spark, small_dir, str(tmp_path)).collect()
    written_rows = pq.read_table(tmp_path / "sequences").to_pylist()
    sequences = {row["sequence_id"]: row for row in written_rows}
    actual = []
    for row in placements:
        sequence = sequences[row.sequence_id]
        ids = sequence["ids"][4 * row.offset : 4 * (row.offset + row.length)]
        assert row.ids_crc32 == zlib.crc32(ids) and row.offset in sequence["offsets"]
        actual.append((row.doc_id, row.piece, row.start, row.length, ids))
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_pieces(texts, jobs.PACKING_TOKENIZER, 2048)
    )
    sequence_lengths = validated_sequence_lengths(placements, 2048)
    assert len(sequences) == len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def test_cli_writes_balanced_shards(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--output-dir",
        str(tmp_path),
        "--write-files",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["document_shards", small_dir, *options], [jobs])
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    rows = spark.read.parquet(f"{tmp_path}/result").collect()
    shard_sizes = Counter()
    for row in rows:
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    assert (
        not texts
        and len(shard_sizes) == 16
        and max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards/version=1").select(
        "doc_id", "shard"
    )
    assert sorted_rows(written_df) == sorted_rows(
        (row.doc_id, row.shard) for row in rows
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    labelled_rows = [(n, make_synthetic_example(n)) for n in range(100, 400)]
    long_text = generate_text(1, 3000)
    pii_text = f"{generate_text(2, 40)} jo@example.org"
    duplicate_rows = [
        (500, long_text),
        (501, long_text.replace(" ", "\n")),
        (502, long_text + " ka"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *labelled_rows,
        *duplicate_rows,
        (503, pii_text),
        (504, make_synthetic_example(1000)),
    ]
    data_dir = write_tables(
        tmp_path, rows, {n: int(n % 5 == 0) for n, _ in labelled_rows}
    )
    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    before = pq.read_table(tmp_path / "documents.parquet")
    dropped_ids = {}
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        after = pq.read_table(tmp_path / "out" / name)
        assert after.schema.equals(before.schema)
        dropped_ids[name] = Counter(before["doc_id"].to_pylist()) - Counter(
            after["doc_id"].to_pylist()
        )
        before = after
    assert dropped_ids == {
        "toxicity": Counter([*range(100, 400, 5), 504]),
        "exact_dedup": Counter([2, 5, 8, None, None, 501]),
        "simhash_dedup": Counter([3, 6, 502]),
        "pii": Counter(),
    }
    cleaned_rows = list(zip(after["doc_id"].to_pylist(), after["text"].to_pylist()))
    assert [doc_id for doc_id, text in cleaned_rows if (doc_id, text) not in rows] == [
        503
    ]
    expected = reference_pieces(cleaned_rows, jobs.PACKING_TOKENIZER, 2048)
    assert sorted_rows(row[:5] for row in pieces) == sorted_rows(
        expected
    ) and validated_sequence_lengths(pieces, 2048)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], {})).collect() == []
