"""Test that streams match batch results regardless of arrival order, restarts and batch replays."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    write_input_table,
    collect_records,
    read_table_rows,
)
from titlemill.runtime import create_small_dataframe
from titlemill.sources import files
from titlemill.streaming import ingest, metrics, sinks
from titlemill.streaming.sinks import KeyedTable, Pace

SOURCES = {
    ingest.stream_collect_titles: "result_pages",
    ingest.stream_distinct_titles: "raw_titles",
    ingest.stream_clean_metadata: "raw_metadata",
    ingest.stream_paper_catalog: "api_responses",
    ingest.stream_title_topics: "raw_titles",
    metrics.stream_run_log: "run_log",
    metrics.stream_request_counters: "request_events",
    metrics.stream_duration_histogram: "request_events",
    metrics.stream_status_rate: "request_events",
    metrics.stream_bucket_rate: "request_events",
}


def inject_failure_before_commit(monkeypatch):
    """Make streams fail after a micro-batch is written but before it is committed."""
    original_run = sinks._run

    def run_and_crash(stream, write, path, pace):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        original_run(stream, write_and_crash, path, pace)

    monkeypatch.setattr(sinks, "_run", run_and_crash)


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_out_of_order_input_with_restart_and_crash(
    spark, settings, odd_dir, tmp_path, job
):
    settings({"spark.sql.shuffle.partitions": "2"})
    table = SOURCES[job]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for static_table in ("word_lists", "token_vectors", "paper_vectors"):
        write_input_table(
            input_dir, static_table, read_table_rows(odd_dir, static_table)
        )
    rows = read_table_rows(odd_dir, table)
    random.Random(0).shuffle(rows)

    write_input_table(input_dir, table, rows[0::3], part=0)
    job(spark, input_dir, output_dir)
    write_input_table(input_dir, table, rows[1::3], part=1)
    write_input_table(input_dir, table, rows[2::3], part=2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch)
        job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))
    resumed_df = job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))
    assert_same_rows(collect_records(resumed_df), collect_records(job(spark, odd_dir)))


@pytest.mark.parametrize(
    "lateness, n_counted, n_remembered", [(None, 4, 4), ("10 minutes", 3, 2)]
)
def test_watermark_drops_late_events_and_bounds_state(
    spark, settings, tmp_path, lateness, n_counted, n_remembered
):
    settings({"spark.sql.shuffle.partitions": "2"})
    for part, seconds in enumerate([(0, 3600), (3600, 3300, 60)]):
        events = [
            {"event_id": second, "status": "success", "ts": timestamp_at(second)}
            for second in seconds
        ]
        write_input_table(tmp_path, "request_events", events, part)
        rates_df = metrics.stream_status_rate(
            spark, tmp_path, tmp_path / "out", lateness=lateness
        )
    assert sum(row.n for row in rates_df.collect()) == 20 * n_counted
    reader = spark.read.format("statestore")
    assert (
        reader.load(str(tmp_path / "out/status_rates/_progress")).count()
        == n_remembered
    )


def test_new_file_with_old_modification_time_is_read(spark, tmp_path):
    for part, age_days in enumerate([0, 30]):
        write_input_table(
            tmp_path, "raw_titles", [{"row_id": part, "title": "x"}], part
        )
        mtime = time.time() - age_days * 86_400
        os.utime(tmp_path / f"raw_titles.parquet/part-{part}.parquet", (mtime, mtime))
        titles_df = ingest.stream_distinct_titles(spark, tmp_path, tmp_path / "out")
    assert [row.n_seen for row in titles_df.collect()] == [2]


def test_keyed_table_upsert_is_idempotent_across_compactions(spark, tmp_path):
    schema = "key int, kind string, value int, n bigint"
    table = KeyedTable("t", schema, ["key"], {"n": "sum(n)"}, ["kind"], compact_every=2)
    assert table.read(spark, tmp_path).count() == 0
    latest_values, counts = {}, Counter()
    batches = [{1: 1, 2: 1}, {2: None}, {}, {1: 3, 3: 3}, {3: 4}, {1: 5}, {4: 6}]
    for batch_id, changes in enumerate(batches):
        batch_df = create_small_dataframe(
            spark, [(key, "k", value, 1) for key, value in changes.items()], schema
        )
        table.upsert(tmp_path, batch_df, batch_id)
        table.upsert(tmp_path, batch_df, batch_id)
        latest_values |= changes
        counts.update(changes.keys())
        actual = sorted(map(tuple, table.read(spark, tmp_path).collect()))
        assert actual == [
            (key, "k", latest_values[key], counts[key]) for key in sorted(latest_values)
        ]
    scanned_dirs = {
        path.split("/")[-3] for path in table.read(spark, tmp_path).inputFiles()
    }
    assert scanned_dirs == {"batch=3", "batch=5", "batch=6"}


def test_read_checks_few_directories_after_thousands_of_batches(
    spark, tmp_path, monkeypatch
):
    def write_batch(subdir, batch_id, n):
        folder = tmp_path / "t" / subdir / f"batch={batch_id}"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"key": [0], "n": [n]}), folder / "part-0.parquet")
        (folder / "_SUCCESS").touch()

    for n_batches in range(1, 2101):
        write_batch("changes", n_batches - 1, 1)
        if n_batches % 16 == 0:
            write_batch("compacted", n_batches - 1, 16 if n_batches % 256 else 256)
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "folders_holding")
    df = KeyedTable("t", "key bigint, n bigint", ["key"], {"n": "sum(n)"}).read(
        spark, tmp_path
    )
    assert df.collect() == [(0, 2100)]
    assert len(df.inputFiles()) == 8 + 3 + 4 and len(exists_calls) < 40


def test_append_table_is_read_from_compacted_batches(spark, tmp_path):
    for n in range(18):
        write_input_table(tmp_path, "raw_titles", [{"row_id": n}], part=n)
    trigger = Pace(files_per_batch=1)
    path = f"{tmp_path}/out"
    stream_df = trigger.read(spark, tmp_path, "raw_titles")
    df = sinks.append_to_table(
        stream_df, lambda batch_df: batch_df.select("row_id"), path, trigger
    )
    assert sorted(df.collect()) == [(n,) for n in range(18)]
    scanned_dirs = {file_path.split("/")[-2] for file_path in df.inputFiles()}
    assert scanned_dirs == {"batch=15", "batch=16", "batch=17"}
    assert spark.read.parquet(path).count() == 18


def test_malformed_responses_are_quarantined(spark, tmp_path):
    # The second body is intentionally truncated.
    bodies = ['[{"paperId": "a"}]', '[{"paperId": "b"}, {"pa']
    base_response = {"request_type": "fetch_metadata", "http_status": 200}
    responses = [
        base_response | {"response_id": n, "body": body}
        for n, body in enumerate(bodies)
    ]
    write_input_table(tmp_path, "api_responses", responses)
    catalog_df = ingest.stream_paper_catalog(spark, tmp_path, tmp_path / "out")
    assert [row.paper_id for row in catalog_df.collect()] == ["a"]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/unreadable_responses"))
    assert [row.response_id for row in quarantined_df.collect()] == [1]


def test_processing_time_trigger_picks_up_new_files(spark, odd_dir, tmp_path):
    events = read_table_rows(odd_dir, "request_events")
    output_dir = tmp_path / "out"

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (output_dir / f"counters/_progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_input_table(tmp_path, "request_events", events[:100], part=0)
    write_input_table(tmp_path / "staged", "request_events", events[100:])
    with ThreadPoolExecutor() as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            metrics.stream_request_counters, spark, tmp_path, output_dir, pace=trigger
        )
        try:
            wait_for_batch(0)
            new_file = tmp_path / "request_events.parquet/part-1.parquet"
            new_file.hardlink_to(tmp_path / "staged/request_events.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    expected_df = metrics.stream_request_counters(spark, odd_dir)
    assert_same_rows(collect_records(future.result()), collect_records(expected_df))
    assert all(spark.conf.get(key, None) is None for key in sinks.STATE_SETTINGS)
