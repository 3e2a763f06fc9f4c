"""DuckDB SQL for the exact silhouette scores of the curated subjects, using pairwise distances."""

from titlemill.plans.shared_sql import is_valid_vector

SQUARED_SILHOUETTE = f"""
WITH usable AS MATERIALIZED (
    SELECT record_id, label, embedding::DOUBLE[] AS cells FROM paper_vectors
    WHERE {is_valid_vector("embedding")} AND label <> -1),
distances AS (
    SELECT a.record_id, a.label, b.label AS other,
           avg(pow(list_distance(a.cells, b.cells), 2)) AS mean
    FROM usable a JOIN usable b ON a.record_id <> b.record_id GROUP BY ALL),
sides AS (
    SELECT record_id, min(mean) FILTER (other = label) AS a, min(mean) FILTER (other <> label) AS b
    FROM distances GROUP BY record_id),
scores AS (
    SELECT label, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                       ELSE (b - a) / greatest(a, b) END AS score
    FROM usable LEFT JOIN sides USING (record_id))
SELECT label, count(*) AS n_points, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY label
"""
