"""DuckDB reference queries for the jobs that evaluate existing predictions."""

CONFUSION_MATRIX = """
WITH judged AS (
    SELECT record_id, label, tagger_label AS prediction FROM paper_vectors
    WHERE label IS NOT NULL AND tagger_label IS NOT NULL),
classes AS (SELECT label FROM judged UNION SELECT prediction FROM judged)
SELECT label, prediction, count(record_id) AS n
FROM (SELECT label, unnest((SELECT list(label) FROM classes)) AS prediction FROM classes)
LEFT JOIN judged USING (label, prediction)
GROUP BY ALL
"""

CLASSIFICATION_SCORES = f"""
WITH cells AS (
    SELECT *, sum(n) OVER (PARTITION BY label) AS support,
           sum(n) OVER (PARTITION BY prediction) AS predicted
    FROM ({CONFUSION_MATRIX})),
classes AS (
    SELECT n, support, coalesce(n / nullif(predicted, 0), 0) AS p,
           coalesce(n / nullif(support, 0), 0) AS r
    FROM cells WHERE label = prediction)
SELECT coalesce(sum(support), 0)::BIGINT AS n_rows, sum(n) / sum(support) AS accuracy,
       sum(support * p) / sum(support) AS weighted_precision,
       sum(support * r) / sum(support) AS weighted_recall,
       sum(support * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(support) AS weighted_f1
FROM classes
"""
