"""DuckDB reference queries for the monitoring jobs."""

_SERIES_KEYS = "target_host, metric, label_value"
_SAMPLES = "(SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))"
_EVENTS = "(SELECT DISTINCT * FROM request_events)"

_SAMPLES_BY_TICK = f"""(
    SELECT *, to_timestamp(15 * ((epoch_us(ts) + 14999999) // 15000000 + unnest(range(20)))) AS tick
    FROM {_SAMPLES})"""

_EVENTS_BY_WINDOW = f"""(
    SELECT *, to_timestamp(15 * (epoch_us(ts) // 15000000 - unnest(range(20)))) AS window_start
    FROM {_EVENTS})"""

_BUCKET_BOUNDS = """unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
                     '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf'])"""


def _counter_rates(samples: str, group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, count(*) AS n_samples, arg_max(sample_value, ts) AS latest,
           sum(CASE WHEN sample_value < earlier THEN sample_value ELSE sample_value - earlier END)
           / 300 AS rate
    FROM (SELECT *, lag(sample_value) OVER (PARTITION BY {group_keys} ORDER BY ts) AS earlier
          FROM {samples})
    GROUP BY {group_keys})"""


DASHBOARD_SNAPSHOT = f"""
WITH recent AS (
    SELECT * FROM {_SAMPLES} QUALIFY epoch_us(ts) > max(epoch_us(ts)) OVER () - 300000000),
series AS {_counter_rates("recent", _SERIES_KEYS)}
SELECT CASE metric WHEN 'requests_total' THEN 'request_rate' ELSE 'duration_rate' END AS panel,
       target_host, label_value, rate AS panel_value
FROM series WHERE n_samples > 1 AND metric IN ('requests_total', 'request_duration_seconds_bucket')
UNION ALL
SELECT 'last_scrape', target_host, label_value, latest
FROM series WHERE metric = 'last_scrape_unixtime'
UNION ALL
SELECT 'status_total', '', label_value, sum(latest)
FROM series WHERE metric = 'requests_total' GROUP BY label_value
"""

COUNTER_RATE = f"""
SELECT {_SERIES_KEYS}, tick, n_samples, rate FROM {_counter_rates(_SAMPLES_BY_TICK, f"{_SERIES_KEYS}, tick")}
WHERE n_samples > 1 AND regexp_matches(metric, '_(total|bucket|count|sum)$')
"""

STATUS_TOTALS = f"""
SELECT tick, label_value AS status, count(*) AS n_targets, sum(latest) AS total,
       sum(latest) / nullif(sum(sum(latest)) OVER (PARTITION BY tick), 0) AS share
FROM {_counter_rates(_SAMPLES_BY_TICK, f"{_SERIES_KEYS}, tick")}
WHERE metric = 'requests_total' GROUP BY tick, label_value
"""

POLL_GAPS = f"""
SELECT target_host, ts AS silent_from,
       lead(ts) OVER (PARTITION BY target_host ORDER BY ts) AS silent_until,
       (epoch_us(coalesce(silent_until, max(ts) OVER ())) - epoch_us(ts)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT target_host, ts FROM {_SAMPLES})
QUALIFY silent_seconds > 300
"""

FAILURE_STREAKS = f"""
SELECT run_id, first(event_id ORDER BY ts, event_id) AS first_event_id, min(ts) AS first_at,
       max(ts) AS last_at, count(*) AS n_failures, count(*) FILTER (raised) AS n_exceptions
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, event_id)
              - row_number() OVER (PARTITION BY run_id, status ORDER BY ts, event_id) AS streak
      FROM {_EVENTS})
WHERE status = 'failure' GROUP BY run_id, streak HAVING count(*) >= 5
"""

RUN_TOTALS = f"""
SELECT run_id, strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d_%H%M%S') AS run_stamp,
       count(*) FILTER (NOT raised AND status = 'success') AS n_success,
       count(*) FILTER (NOT raised AND status = 'failure') AS n_failure,
       count(*) FILTER (raised) AS n_exceptions, coalesce(sum(n_items), 0)::BIGINT AS n_items,
       (epoch_us(max(ts)) - epoch_us(started_at)) / 1e6 AS wall_seconds,
       row_number() OVER (PARTITION BY collector ORDER BY started_at DESC, run_id DESC) = 1
           AS is_latest
FROM collect_runs LEFT JOIN {_EVENTS} USING (run_id) GROUP BY run_id, collector, started_at
"""

LATE_EVENTS = f"""
SELECT make_timestamp(epoch_us(ts))::DATE AS event_day, request_type, count(*) AS n_events,
       count(*) FILTER (horizon - epoch_us(ts) > 600000000) AS n_late,
       max(epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM (SELECT *, max(epoch_us(ts)) OVER (
          ORDER BY epoch_us(arrived_at)
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
      FROM {_EVENTS})
GROUP BY ALL
"""

REQUEST_COUNTERS = f"""
SELECT request_type, status, count(*) AS n_requests, count(*) FILTER (raised) AS n_exceptions,
       coalesce(sum(n_items), 0)::BIGINT AS n_items, epoch_us(max(ts)) // 1000000 AS last_unixtime
FROM {_EVENTS} GROUP BY ALL
"""

DURATION_HISTOGRAM = f"""
SELECT request_type, le, count(*) FILTER (duration_s <= le::DOUBLE) AS n, count(*) AS n_total,
       sum(duration_s) AS sum_seconds
FROM (SELECT *, {_BUCKET_BOUNDS} AS le FROM {_EVENTS} WHERE isfinite(duration_s)) GROUP BY ALL
"""

STATUS_RATE = f"""
SELECT window_start, status, count(*) AS n, count(*) / 300 AS rate
FROM {_EVENTS_BY_WINDOW} GROUP BY ALL
"""

BUCKET_RATE = f"""
SELECT window_start, le, count(*) FILTER (duration_s <= le::DOUBLE) AS n, n / 300 AS rate
FROM (SELECT *, {_BUCKET_BOUNDS} AS le FROM {_EVENTS_BY_WINDOW}
      WHERE request_type = 'page' AND isfinite(duration_s))
GROUP BY window_start, le
"""
