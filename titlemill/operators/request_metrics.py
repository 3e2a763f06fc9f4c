"""Counters, histograms and rates from the collectors' request log.

The log has at-least-once delivery, so events are deduplicated by ``event_id``. For rates, events
are pre-aggregated per refresh interval, and only those counts are expanded into sliding windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)

from titlemill.functions.literals import array_literal
from titlemill.functions.missing import is_finite
from titlemill.functions.times import (
    MICROS_PER_SECOND,
    floor_seconds,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from titlemill.operators.copies import deduplicate
from titlemill.operators.ordering import with_running_count, with_running_max
from titlemill.operators.polled_metrics import REFRESH_SECONDS, WINDOW_SECONDS

# Upper bounds of the duration buckets in seconds, matching the default Prometheus client labels.
BUCKET_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)
LATENESS_SECONDS = 600
# Collectors stop retrying a request after this many failed attempts.
RETRY_LIMIT = 5
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return deduplicate(events, "event_id", *columns)


def _filter_finite_durations(events: DataFrame) -> DataFrame:
    return events.filter(is_finite(col("duration_s")))


def _total_items() -> Column:
    return coalesce(F.sum("n_items"), lit(0)).alias("n_items")


def _bucket_counts() -> Column:
    """Build the ``buckets`` aggregate, which counts the events at or below each bound."""
    counts = (f"count_if(duration_s <= double('{bound}'))" for bound in BUCKET_BOUNDS)
    return expr(f"array({', '.join(counts)})").alias("buckets")


def _bucket_sums() -> Column:
    """Build an aggregate that sums ``buckets`` arrays element-wise."""
    sums = (f"sum(buckets[{index}])" for index in range(len(BUCKET_BOUNDS)))
    return expr(f"array({', '.join(sums)})").alias("buckets")


def _explode_buckets() -> Column:
    """Explode ``buckets`` into one row per upper bound ``le`` with its count ``n``."""
    counts_by_bound = map_from_arrays(array_literal(BUCKET_BOUNDS, "string"), "buckets")
    return explode(counts_by_bound).alias("le", "n")


def _refresh_step() -> Column:
    """Truncate ``ts`` to its refresh interval. Events in one interval fall into the same windows."""
    return timestamp_seconds(floor_seconds(col("ts"), REFRESH_SECONDS)).alias("ts")


def _sliding_window() -> Column:
    return window("ts", f"{WINDOW_SECONDS} seconds", f"{REFRESH_SECONDS} seconds")


def aggregate_counters(events: DataFrame) -> DataFrame:
    """Aggregate request, exception and item counts and the last request time by type and status.

    Supports batch and streaming input.
    """
    return (
        _deduplicate_events(events, "request_type", "status", "raised", "n_items")
        .groupBy("request_type", "status")
        .agg(
            count("*").alias("n_requests"),
            count_if("raised").alias("n_exceptions"),
            _total_items(),
            unix_seconds(F.max("ts")).alias("last_unixtime"),
        )
    )


def duration_histogram(events: DataFrame) -> DataFrame:
    """Compute the cumulative duration histogram per request type (batch or streaming)."""
    return (
        _deduplicate_events(
            _filter_finite_durations(events), "request_type", "duration_s"
        )
        .groupBy("request_type")
        .agg(
            _bucket_counts(),
            count("*").alias("n_total"),
            F.sum("duration_s").alias("sum_seconds"),
        )
        .select("request_type", _explode_buckets(), "n_total", "sum_seconds")
    )


def distinct_outcomes(events: DataFrame) -> DataFrame:
    """Return the ``ts`` and ``status`` of each deduplicated request (batch or streaming)."""
    return _deduplicate_events(events, "status")


def status_rates(outcomes: DataFrame) -> DataFrame:
    """Compute per-second request rates by status from the output of ``distinct_outcomes``.

    Uses five-minute windows that slide by the refresh interval.
    """
    return (
        outcomes.groupBy(_refresh_step(), "status")
        .agg(count("*").alias("n"))
        .groupBy(_sliding_window(), "status")
        .agg(F.sum("n").alias("n"))
        .select(col("window.start").alias("window_start"), "status", "n")
        .withColumn("rate", col("n") / WINDOW_SECONDS)
    )


def distinct_durations(events: DataFrame, request_type: str = "page") -> DataFrame:
    """Return the ``ts`` and duration of each deduplicated request of the given type.

    Drops non-finite durations. Supports batch and streaming input.
    """
    return _deduplicate_events(
        _filter_finite_durations(events).filter(col("request_type") == request_type),
        "duration_s",
    )


def bucket_rates(durations: DataFrame) -> DataFrame:
    """Compute per-second rates by cumulative bucket from the output of ``distinct_durations``.

    Uses five-minute windows that slide by the refresh interval.
    """
    return (
        durations.groupBy(_refresh_step())
        .agg(_bucket_counts())
        .groupBy(_sliding_window())
        .agg(_bucket_sums())
        .select(col("window.start").alias("window_start"), _explode_buckets())
        .withColumn("rate", col("n") / WINDOW_SECONDS)
    )


def totals_per_run(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute outcome counts and wall-clock time per run, and flag each collector's latest run."""
    status, raised = col("status"), col("raised")
    totals = (
        _deduplicate_events(events, "run_id", "status", "raised", "n_items")
        .groupBy("run_id")
        .agg(
            count_if(~raised & (status == "success")).alias("n_success"),
            count_if(~raised & (status == "failure")).alias("n_failure"),
            count_if(raised).alias("n_exceptions"),
            _total_items(),
            F.max("ts").alias("ended_at"),
        )
    )
    latest_run_id = F.max(struct("started_at", "run_id"))["run_id"].alias("run_id")
    latest_runs = runs.groupBy(col("collector").alias("latest_of")).agg(latest_run_id)
    count_cols = ("n_success", "n_failure", "n_exceptions", "n_items")
    return (
        runs.join(totals, "run_id", "left")
        .join(latest_runs, "run_id", "left")
        .select(
            "run_id",
            format_utc_timestamp(col("started_at")).alias("run_stamp"),
            *(coalesce(name, lit(0)).alias(name) for name in count_cols),
            seconds_between(col("started_at"), col("ended_at")).alias("wall_seconds"),
            col("latest_of").isNotNull().alias("is_latest"),
        )
    )


def count_late_events(
    events: DataFrame, delay_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Count the events that a watermark of ``delay_seconds`` would drop, per day and request type."""
    arrivals = _deduplicate_events(events, "request_type", "arrived_at").withColumn(
        "micros", unix_micros("ts")
    )
    # Break arrival-time ties by event time, so events that arrive together cannot make each other late.
    with_max_event_time = with_running_max(
        arrivals, ["arrived_at", "ts", "event_id"], "micros", "horizon"
    )
    return with_max_event_time.groupBy(
        utc_date(col("ts")).alias("event_day"), "request_type"
    ).agg(
        count("*").alias("n_events"),
        count_if(
            col("horizon") - col("micros") > delay_seconds * MICROS_PER_SECOND
        ).alias("n_late"),
        F.max(seconds_between(col("ts"), col("arrived_at"))).alias("max_delay_s"),
    )


def failure_streaks(events: DataFrame, min_failures: int = RETRY_LIMIT) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed requests within each run."""
    is_failure = col("status") == "failure"
    requests = _deduplicate_events(events, "run_id", "status", "raised")
    # Gaps and islands: failures in one streak share the same running count of non-failures.
    with_streak_id = with_running_count(
        requests, ["run_id", "ts", "event_id"], ~is_failure, "streak"
    )
    return (
        with_streak_id.filter(is_failure)
        .groupBy("run_id", "streak")
        .agg(
            F.min(struct("ts", "event_id"))["event_id"].alias("first_event_id"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            count("*").alias("n_failures"),
            count_if("raised").alias("n_exceptions"),
        )
        .filter(col("n_failures") >= min_failures)
        .drop("streak")
    )


def daily_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles per day and request type using mergeable sketches."""
    percentiles = percentile_approx(
        "duration_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _deduplicate_events(
            _filter_finite_durations(events), "request_type", "duration_s"
        )
        .groupBy(utc_date(col("ts")).alias("event_day"), "request_type")
        .agg(
            count("*").alias("n_requests"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
