"""Rates and totals from counters and gauges polled from the collectors.

No window function runs over an entire series. Each series is split into five-minute chunks with a
five-minute lookback, so a long or frequently polled series is spread across many tasks. Samples
are first deduplicated by an aggregation, so any number of duplicates reach a window as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from titlemill.functions.missing import is_finite
from titlemill.functions.times import (
    MICROS_PER_SECOND,
    ceil_seconds,
    floor_seconds,
    seconds_between,
)

WINDOW_SECONDS = 300
REFRESH_SECONDS = 15
CHUNK_SECONDS = 300

SERIES_COLUMNS = ("target_host", "metric", "label_value")
COUNTER_NAME_PATTERN = r"_(?:total|bucket|count|sum)\z"
REQUESTS_METRIC = "requests_total"
DURATION_BUCKETS_METRIC = "request_duration_seconds_bucket"
LAST_SCRAPE_METRIC = "last_scrape_unixtime"


def _filter_finite_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(is_finite(col("sample_value")))


def _first_tick() -> Column:
    """Return the first tick (dashboard refresh) that includes a sample, in Unix seconds."""
    return ceil_seconds(col("ts"), REFRESH_SECONDS).alias("first_tick")


def _counter_increase(previous: Column, current: Column) -> Column:
    """Return a counter's increase, treating a drop as a reset to zero. Null if ``previous`` is null."""
    return when(current < previous, current).otherwise(current - previous)


def _explode_into_chunks(samples: DataFrame) -> DataFrame:
    """Replicate each sample to every ``chunk`` that has a tick whose window contains it."""
    first_tick = col("first_tick")
    last_tick = first_tick + (WINDOW_SECONDS - REFRESH_SECONDS)
    chunk_starts = (
        tick - pmod(tick, lit(CHUNK_SECONDS)) for tick in (first_tick, last_tick)
    )
    return samples.withColumn(
        "chunk", explode(sequence(*chunk_starts, lit(CHUNK_SECONDS)))
    )


def _ticks_before(end: Column) -> Column:
    """Return the ticks in a sample's chunk that fall within ``[first_tick, end)``."""
    first_tick = greatest("first_tick", "chunk")
    last_tick = least(end, col("chunk") + CHUNK_SECONDS) - REFRESH_SECONDS
    return when(
        first_tick <= last_tick, sequence(first_tick, last_tick, lit(REFRESH_SECONDS))
    )


def _window_totals(offset: int) -> str:
    """Build SQL for the sample count and increase in the window ending at ``offset`` in a chunk."""
    start = offset - WINDOW_SECONDS
    n_samples = f"count_if(seen_at > {start} AND seen_at <= {offset})"
    # A delta counts only while the earlier of its two samples is still in the window.
    increase = (
        f"sum(step) FILTER (WHERE earlier_seen_at > {start} AND seen_at <= {offset})"
    )
    return f"struct({offset}, {n_samples}, {increase})"


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's per-second rate at every tick whose window has at least two samples."""
    counters = (
        _filter_finite_samples(samples)
        .filter(col("metric").rlike(COUNTER_NAME_PATTERN))
        .distinct()
    )
    chunk_window = Window.partitionBy(*SERIES_COLUMNS, "chunk").orderBy("ts")
    value = col("sample_value")
    tick_offset = col("first_tick") - col("chunk")
    deltas = _explode_into_chunks(counters.select("*", _first_tick())).withColumns(
        {
            "step": _counter_increase(lag(value).over(chunk_window), value),
            "seen_at": tick_offset,
            "earlier_seen_at": lag(tick_offset).over(chunk_window),
        }
    )
    # One aggregate per tick avoids replicating each sample for every tick that includes it.
    tick_aggregates = ", ".join(
        map(_window_totals, range(0, CHUNK_SECONDS, REFRESH_SECONDS))
    )
    return (
        deltas.groupBy(*SERIES_COLUMNS, "chunk")
        .agg(expr(f"array({tick_aggregates})").alias("ticks"))
        .select(
            *SERIES_COLUMNS,
            "chunk",
            inline("ticks").alias("offset", "n_samples", "growth"),
        )
        .filter(col("n_samples") >= 2)
        .select(
            *SERIES_COLUMNS,
            timestamp_seconds(col("chunk") + col("offset")).alias("tick"),
            col("n_samples").cast("int"),
            (col("growth") / WINDOW_SECONDS).alias("rate"),
        )
    )


def status_totals(samples: DataFrame) -> DataFrame:
    """Sum the targets' latest request counters by tick and status, and add each status's share."""
    requests = (
        _filter_finite_samples(samples)
        .filter(col("metric") == REQUESTS_METRIC)
        .groupBy(*SERIES_COLUMNS, _first_tick())
    )
    chunk_window = Window.partitionBy("target_host", "label_value", "chunk").orderBy(
        "first_tick"
    )
    replaced_at = least(
        lead("first_tick").over(chunk_window), col("first_tick") + WINDOW_SECONDS
    )
    totals = (
        _explode_into_chunks(requests.agg(max_by("sample_value", "ts").alias("last")))
        .withColumn("replaced_at", replaced_at)
        .withColumn("tick", explode(_ticks_before(col("replaced_at"))))
        .groupBy(
            timestamp_seconds("tick").alias("tick"), col("label_value").alias("status")
        )
        .agg(count("*").alias("n_targets"), F.sum("last").alias("total"))
    )
    return totals.withColumn(
        "share", try_divide("total", F.sum("total").over(Window.partitionBy("tick")))
    )


def find_scrape_gaps(
    samples: DataFrame, min_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find gaps longer than ``min_seconds`` after a poll in which a target reported no value.

    An ongoing gap has a null ``silent_until``, and its duration is measured up to the latest poll
    of any target.
    """
    # A gap cannot fit inside a bucket of this width, so only each bucket's first and last poll matter.
    time_buckets = (
        _filter_finite_samples(samples)
        .groupBy("target_host", floor_seconds(col("ts"), min_seconds).alias("slot"))
        .agg(F.min("ts").alias("first_poll"), F.max("ts").alias("silent_from"))
    )
    next_poll = lead("first_poll").over(
        Window.partitionBy("target_host").orderBy("slot")
    )
    gap_end = coalesce("silent_until", time_buckets.agg(F.max("silent_from")).scalar())
    return (
        time_buckets.select(
            "target_host", "silent_from", next_poll.alias("silent_until")
        )
        .withColumn("silent_seconds", seconds_between(col("silent_from"), gap_end))
        .filter(col("silent_seconds") > min_seconds)
    )


def compute_dashboard_panels(samples: DataFrame) -> DataFrame:
    """Compute the four dashboard panels over the five minutes ending at the latest sample."""
    valid = _filter_finite_samples(samples)
    # Use a literal bound so that predicate pushdown lets the scan skip all older data.
    latest_micros = valid.agg(unix_micros(F.max("ts"))).first()[0] or 0
    window_start = timestamp_micros(
        lit(latest_micros - WINDOW_SECONDS * MICROS_PER_SECOND)
    )
    metric = col("metric")
    value = col("sample_value")
    is_panel_metric = metric.isin(
        REQUESTS_METRIC, DURATION_BUCKETS_METRIC, LAST_SCRAPE_METRIC
    )
    recent = valid.filter((col("ts") > window_start) & is_panel_metric).distinct()
    delta = _counter_increase(
        lag(value).over(Window.partitionBy(*SERIES_COLUMNS).orderBy("ts")), value
    )
    rate = F.sum("step") / WINDOW_SECONDS
    series = (
        recent.withColumn("step", delta)
        .groupBy(*SERIES_COLUMNS)
        .agg(rate.alias("rate"), max_by(value, "ts").alias("latest"))
    )

    def build_panel(
        panel: str, metric_name: str, host: Column, value_col: str
    ) -> Column:
        panel_value = when(metric == metric_name, col(value_col)).alias("panel_value")
        return struct(lit(panel).alias("panel"), host.alias("target_host"), panel_value)

    panels = array(
        build_panel(
            "duration_rate", DURATION_BUCKETS_METRIC, col("target_host"), "rate"
        ),
        build_panel("request_rate", REQUESTS_METRIC, col("target_host"), "rate"),
        build_panel("status_total", REQUESTS_METRIC, lit(""), "latest"),
        build_panel("last_scrape", LAST_SCRAPE_METRIC, col("target_host"), "latest"),
    )
    return (
        series.select("label_value", inline(panels))
        .filter(col("panel_value").isNotNull())
        .groupBy("panel", "target_host", "label_value")
        .agg(F.sum("panel_value").alias("panel_value"))
    )
