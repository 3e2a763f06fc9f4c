"""Streaming request metrics and run states.

By default events are deduplicated without a watermark, so the results do not depend on arrival
order, and every event id is retained in state. A ``lateness`` such as ``'10 minutes'`` sets a
watermark: state stays bounded, and events behind the watermark are dropped. The batch job
``late_request_events`` reports how many would be dropped.

Counters and the histogram have low-cardinality keys and are aggregated in streaming state. The
number of windows is unbounded, so each micro-batch adds its counts to the stored windows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import request_metrics, run_log
from titlemill.runtime import resolve_output_folder
from titlemill.streaming import tables
from titlemill.streaming.sinks import Pace

__all__ = [
    "stream_bucket_rate",
    "stream_duration_histogram",
    "stream_request_counters",
    "stream_run_log",
    "stream_status_rate",
]


def _read_event_stream(
    spark: SparkSession, data_dir: str, pace: Pace, lateness: str | None
) -> DataFrame:
    events = pace.read(spark, data_dir, "request_events")
    return events.withWatermark("ts", lateness) if lateness else events


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    lateness: str | None = None,
) -> DataFrame:
    """Stream request and exception counts by type and status into the ``counters`` table.

    Returns the table, which also holds the fetched item count and the latest request's Unix time.
    """
    counters = request_metrics.aggregate_counters(
        _read_event_stream(spark, data_dir, pace, lateness)
    )
    folder = resolve_output_folder(spark, output_dir, "request_counters")
    return tables.COUNTERS.keep_current(folder, counters, pace)


def stream_duration_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    lateness: str | None = None,
) -> DataFrame:
    """Stream a cumulative duration histogram per request type into the ``histogram`` table.

    Returns the table: for each upper bound ``le``, the count ``n`` of requests that took at most
    that many seconds, along with the request type's total count and duration sum.
    """
    histogram = request_metrics.duration_histogram(
        _read_event_stream(spark, data_dir, pace, lateness)
    )
    folder = resolve_output_folder(spark, output_dir, "duration_histogram")
    return tables.HISTOGRAM.keep_current(folder, histogram, pace)


def stream_status_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    lateness: str | None = None,
) -> DataFrame:
    """Stream five-minute success and failure rates into the ``status_rates`` table.

    Returns the table: one row per status and window with requests. Windows slide every 15
    seconds, and ``rate`` is per second.
    """
    outcomes = request_metrics.distinct_outcomes(
        _read_event_stream(spark, data_dir, pace, lateness)
    )
    folder = resolve_output_folder(spark, output_dir, "status_rate")
    return tables.STATUS_RATES.keep_current(
        folder, outcomes, pace, request_metrics.status_rates
    )


def stream_bucket_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    lateness: str | None = None,
) -> DataFrame:
    """Stream five-minute page request rates per duration bucket into the ``bucket_rates`` table.

    Returns the table: one row per upper bound ``le`` and window with page requests. Windows slide
    every 15 seconds, and ``rate`` is per second.
    """
    durations = request_metrics.distinct_durations(
        _read_event_stream(spark, data_dir, pace, lateness)
    )
    folder = resolve_output_folder(spark, output_dir, "bucket_rate")
    return tables.BUCKET_RATES.keep_current(
        folder, durations, pace, request_metrics.bucket_rates
    )


def stream_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream each tracked run's parameters, metrics and tags into the ``run_state`` table.

    The table is partitioned by entry kind so each kind can be read separately. Its merge selects
    the latest entry per key, so the stream only needs deduplication state.

    Returns the table: one row per run, kind and key, with metric values also parsed as numbers.
    """
    entries = run_log.distinct_entries(pace.read(spark, data_dir, "run_log"))
    folder = resolve_output_folder(spark, output_dir, "run_log")
    run_state = tables.RUN_STATE.keep_current(
        folder, entries, pace, run_log.newest_entries
    )
    return run_state.drop("entry_id")
