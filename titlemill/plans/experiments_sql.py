"""DuckDB reference queries for the run log reports."""

from titlemill.plans.shared_sql import parse_decimal

_RUN_KEYS = "experiment, tracking_id, run_name"

_LATEST_ENTRIES = f"""(
    SELECT *, CASE WHEN entry_kind = 'metric' THEN {parse_decimal("entry_value")} END AS number
    FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY {_RUN_KEYS}, entry_kind, entry_key ORDER BY ts DESC, entry_id DESC) = 1)"""

_RUN_SUMMARIES = f"""(
    SELECT {_RUN_KEYS}, count(k) AS n_scored,
           coalesce(first(k ORDER BY number DESC, k) FILTER (k IS NOT NULL), 2) AS best_k,
           max(number) FILTER (k IS NOT NULL) AS best_score, max(ts) AS last_ts
    FROM (SELECT *, CASE WHEN number IS NOT NULL THEN try_cast(
              regexp_extract(entry_key, '^silhouette_score_k([2-9]|10)$', 1) AS INTEGER) END AS k
          FROM {_LATEST_ENTRIES})
    WHERE starts_with(run_name, 'analysis_') GROUP BY {_RUN_KEYS})"""

BEST_K_PER_RUN = f"SELECT * EXCLUDE (last_ts) FROM {_RUN_SUMMARIES}"

EXPERIMENT_COMPARISON = f"""
WITH latest AS (
    SELECT * FROM {_RUN_SUMMARIES}
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_name ORDER BY last_ts DESC, tracking_id DESC) = 1)
SELECT experiment, t.best_k AS titles_k, t.best_score AS titles_score,
       m.best_k AS metadata_k, m.best_score AS metadata_score,
       CASE WHEN coalesce(t.best_score, -1) > coalesce(m.best_score, -1)
            THEN 'titles' ELSE 'metadata' END AS winner
FROM latest t JOIN latest m USING (experiment)
WHERE t.run_name = 'analysis_titles' AND m.run_name = 'analysis_metadata'
"""

GRID_LEADERBOARD = f"""
SELECT *, row_number() OVER (
    PARTITION BY experiment ORDER BY accuracy DESC NULLS LAST, run_name, tracking_id) AS place
FROM (SELECT {_RUN_KEYS},
             max(entry_value) FILTER (entry_kind = 'param' AND entry_key = 'n_estimators')
                 AS n_estimators,
             max(entry_value) FILTER (entry_kind = 'param' AND entry_key = 'max_depth')
                 AS max_depth,
             max(number) FILTER (entry_key = 'accuracy') AS accuracy,
             max(number) FILTER (entry_key = 'f1_score') AS f1_score
      FROM {_LATEST_ENTRIES} WHERE starts_with(run_name, 'rf_') GROUP BY {_RUN_KEYS})
"""
