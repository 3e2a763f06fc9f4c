"""Jobs that monitor the collectors using their request log and polled metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators import polled_metrics, request_metrics
from titlemill.sources.tables import read_table, read_tables

__all__ = [
    "bucket_rate",
    "counter_rate",
    "dashboard_snapshot",
    "duration_histogram",
    "duration_quantiles",
    "failure_streaks",
    "late_request_events",
    "poll_gaps",
    "request_counters",
    "run_totals",
    "status_rate",
    "status_totals_over_time",
]


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current values of the duration, request rate, status and last scrape panels.

    Returns one ``panel_value`` per panel, collector and label, over the five minutes up to the
    latest sample. The totals by status span all collectors and have an empty ``target_host``.
    """
    return polled_metrics.compute_dashboard_panels(
        read_table(spark, data_dir, "metric_samples")
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polled counter's five-minute rate every 15 seconds, handling counter resets.

    Returns one row per series and ``tick`` with at least two samples in its window. The ``rate`` is
    the increase across those samples per second of the window, without extrapolation.
    """
    return polled_metrics.counter_rates(read_table(spark, data_dir, "metric_samples"))


def status_totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request totals and shares by status across all collectors at each dashboard refresh.

    Returns one row per ``tick`` and status. A collector's latest sample is carried forward for five
    minutes, so a total drops when a collector restarts or stops reporting.
    """
    return polled_metrics.status_totals(read_table(spark, data_dir, "metric_samples"))


def poll_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    min_seconds: int = polled_metrics.WINDOW_SECONDS,
) -> DataFrame:
    """Find scrape gaps long enough for a collector to drop out of the dashboard.

    Returns one row per gap longer than ``min_seconds``. ``silent_until`` is null if the
    collector has not resumed reporting.
    """
    return polled_metrics.find_scrape_gaps(
        read_table(spark, data_dir, "metric_samples"), min_seconds
    )


def failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = request_metrics.RETRY_LIMIT,
) -> DataFrame:
    """Find retry storms: enough consecutive failures that a run may have lost records.

    Returns one row per streak of at least ``min_failures``, with its first event, its start and
    end timestamps, and how many of its requests raised an exception.
    """
    events = read_table(spark, data_dir, "request_events")
    return request_metrics.failure_streaks(events, min_failures)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successes, failures, exceptions, records and wall time per collection run.

    Returns one row per run, including runs with no requests. Exceptions are counted separately
    from successes and failures, and ``is_latest`` flags each collector's most recent run.
    """
    runs, events = read_tables(spark, data_dir, "collect_runs", "request_events")
    return request_metrics.totals_per_run(runs, events)


def late_request_events(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_seconds: int = request_metrics.LATENESS_SECONDS,
) -> DataFrame:
    """Count the late request events that a watermark would drop from the streaming metrics.

    An event is late if one that arrived before it is more than ``limit_seconds`` newer in event
    time. Returns the counts and the maximum delay per UTC day and request type, for tuning the
    streaming jobs' ``lateness``.
    """
    return request_metrics.count_late_events(
        read_table(spark, data_dir, "request_events"), limit_seconds
    )


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail request durations per day and request type.

    Returns ``p50``, ``p90`` and ``p99`` in seconds for each UTC day. Each is an observed
    duration, with a rank error of at most 0.05%.
    """
    return request_metrics.daily_quantiles(
        read_table(spark, data_dir, "request_events")
    )


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming request counters from the full log, to backfill or audit them."""
    return request_metrics.aggregate_counters(
        read_table(spark, data_dir, "request_events")
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming duration histogram from the full log, to backfill or audit it."""
    return request_metrics.duration_histogram(
        read_table(spark, data_dir, "request_events")
    )


def status_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming success and failure rates from the full log."""
    events = read_table(spark, data_dir, "request_events")
    return request_metrics.status_rates(request_metrics.distinct_outcomes(events))


def bucket_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming page request rates per duration bucket from the full log."""
    events = read_table(spark, data_dir, "request_events")
    return request_metrics.bucket_rates(request_metrics.distinct_durations(events))
