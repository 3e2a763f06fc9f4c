"""DuckDB SQL for the expected output of the run-state stream once all input is processed.

The streaming request metrics converge to the batch results defined in ``plans.monitoring_sql``.
"""

from titlemill.plans.shared_sql import parse_decimal

RUN_STATE = f"""
SELECT tracking_id, entry_kind, entry_key, experiment, run_name, entry_value,
       CASE WHEN entry_kind = 'metric' THEN {parse_decimal("entry_value")} END AS metric_value, ts,
       count(*) OVER same_key AS n_entries
FROM (SELECT DISTINCT * FROM run_log)
WINDOW same_key AS (PARTITION BY tracking_id, entry_kind, entry_key)
QUALIFY row_number() OVER (same_key ORDER BY ts DESC, entry_id DESC) = 1
"""
