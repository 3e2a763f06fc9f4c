"""Tests for the end-to-end job, experiment tracking and the CLI."""

import json
import re

import pytest

from tests.helpers import (
    assert_same_rows,
    write_input_table,
    read_run_log_values,
    collect_records,
    run_sql,
    read_table_rows,
    read_text_lines,
)
from tests.test_collection import expected_html_records
from tests.test_topics import assert_valid_topics, english_stop_words
from titlemill import cli
from titlemill.plans import collection_sql, topics
from titlemill.plans.cleaning_sql import CLEANED_METADATA
from titlemill.plans.end_to_end import corpus_end_to_end
from titlemill.sources import formats
from titlemill.sources.tables import read_table
from titlemill.tracking import Experiment


def expected_records(data_dir, scratch_dir):
    hits = expected_html_records(data_dir) + run_sql(
        data_dir, collection_sql.JSON_TITLES
    )
    papers = run_sql(data_dir, collection_sql.PAPER_METADATA)
    keys = [("titles", hit["page_id"], str(hit["pos"])) for hit in hits]
    keys += [("metadata", paper["run_id"], paper["paper_id"]) for paper in papers]
    raw_rows = [
        row | {"record_id": i, "pub_year": None} for i, row in enumerate(hits + papers)
    ]
    write_input_table(scratch_dir, "raw_metadata", raw_rows)
    write_input_table(
        scratch_dir, "word_lists", read_table_rows(data_dir, "word_lists")
    )
    for row in run_sql(scratch_dir, CLEANED_METADATA):
        key = dict(zip(("corpus", "source_id", "item_key"), keys[row["record_id"]]))
        abstract = " " + row["cleaned_abstract"] if key["corpus"] == "metadata" else ""
        yield key | {
            "title": row["title"] or "",
            "cleaned_title": row["cleaned_title"],
            "cleaned_authors": row["cleaned_authors"],
            "content": row["cleaned_title"] + abstract,
        }


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_end_to_end_produces_expected_outputs(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    output_dir = tmp_path / "out"
    result_df = corpus_end_to_end(spark, data_dir, output_dir)
    expected = list(expected_records(data_dir, tmp_path / "expected"))
    assert_same_rows(collect_records(result_df.drop("topic", "topic_name")), expected)
    for corpus, corpus_pdf in result_df.toPandas().groupby("corpus"):
        assert_valid_topics(corpus_pdf, "source_id", english_stop_words(data_dir))
        json_records = list(
            map(json.loads, read_text_lines(output_dir / corpus / "json"))
        )
        assert {
            type(value) for record in json_records for value in record.values()
        } == {str}
        assert spark.read.parquet(
            str(output_dir / corpus / "profile")
        ).first().n_rows == len(corpus_pdf)
        for (
            name
        ) in "raw cleaned word_cloud vocabulary model/cells topic_all_titles".split():
            assert (output_dir / corpus / name / "_SUCCESS").exists()
        for stage in ("tfidf", "topics"):
            log = read_run_log_values(spark, output_dir, f"{stage}_{corpus}")
            assert log["metric", "dataset_size"] == str(len(corpus_pdf))


def test_end_to_end_resumes_after_failure_and_recomputes_after_success(
    spark, small_dir, tmp_path
):
    def failing_write(*args):
        raise RuntimeError("stop made up for the test")

    def list_raw_files():
        return set((tmp_path / "titles/raw").glob("part-*"))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made up"
    ):
        patch.setattr(formats, "write_json_strings", failing_write)
        corpus_end_to_end(spark, small_dir, tmp_path)
    initial_files = list_raw_files()
    resumed_records = collect_records(corpus_end_to_end(spark, small_dir, tmp_path))
    assert list_raw_files() == initial_files
    assert (
        read_table(spark, tmp_path, "run_log").select("tracking_id").distinct().count()
        == 4
    )

    assert_same_rows(
        collect_records(corpus_end_to_end(spark, small_dir, tmp_path)), resumed_records
    )
    assert not list_raw_files() & initial_files


def test_error_lists_all_missing_inputs(spark, tmp_path):
    write_input_table(tmp_path, "api_responses", [])
    missing_tables = "result_pages, collect_runs, word_lists, token_vectors"
    with pytest.raises(FileNotFoundError, match=missing_tables):
        corpus_end_to_end(spark, tmp_path)


def test_failed_run_logs_failed_status(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Experiment.start(spark, tmp_path, "x").run(
        "r"
    ) as run:
        run.params(k=3)
        run.metrics(score=1 / 0)
    log = read_run_log_values(spark, tmp_path)
    assert (log["param", "k"], log["tag", "status"]) == ("3", "failed")


def test_cli_runs_jobs_and_lists_them_in_help(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "paper_id_batches",
            odd_dir,
            "--batch-size",
            "4",
            "--result",
            str(tmp_path / "rows"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).toPandas().n_ids.max() == 4
    streaming_args = ["--output-dir", str(tmp_path / "live"), "--files-per-batch", "1"]
    cli.main(["stream_request_counters", odd_dir, *streaming_args])
    assert "n_exceptions" in capsys.readouterr().out
    cli.main(
        ["forest_grid_search", odd_dir, "--tree-counts", "2", "--depths", "None", "1"]
    )
    assert set(re.findall(r"rf_\w+", capsys.readouterr().out)) == {
        "rf_n2_dNone",
        "rf_n2_d1",
    }
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    assert all(name in usage for name in cli.discover_jobs())
