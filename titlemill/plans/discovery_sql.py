"""DuckDB reference queries for the exact neighbour and density jobs, using all-pairs comparison."""

from titlemill.plans.shared_sql import is_valid_vector

_COSINE_SIMILARITIES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT record_id, embedding::DOUBLE[] AS cells FROM paper_vectors
    WHERE {is_valid_vector("embedding")} AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)),
cosines AS (
    SELECT a.record_id AS id_a, b.record_id AS id_b,
           list_cosine_similarity(a.cells, b.cells) AS cosine
    FROM usable a JOIN usable b ON a.record_id < b.record_id)"""

SIMILAR_PAPERS = f"{_COSINE_SIMILARITIES} SELECT * FROM cosines WHERE cosine >= 0.95"

DENSITY_TOPICS = f"""{_COSINE_SIMILARITIES},
near AS (SELECT id_a, id_b FROM cosines WHERE cosine >= 0.9),
neighbours(record_id, other) AS (
    SELECT id_a, id_b FROM near UNION ALL SELECT id_b, id_a FROM near
    UNION ALL SELECT record_id, record_id FROM usable),
core AS (SELECT record_id FROM neighbours GROUP BY record_id HAVING count(*) >= 10),
to_core AS (SELECT * FROM neighbours WHERE other IN (SELECT record_id FROM core)),
reached(anchor, fellow) AS (
    SELECT record_id, record_id FROM core
    UNION SELECT anchor, other FROM reached JOIN to_core ON fellow = record_id),
members AS (
    SELECT record_id, smallest
    FROM (SELECT record_id, min(other) AS anchor FROM to_core GROUP BY record_id)
    JOIN (SELECT anchor, min(fellow) AS smallest FROM reached GROUP BY anchor) USING (anchor)),
topics AS (
    SELECT smallest, row_number() OVER (ORDER BY count(*) DESC, min(record_id)) - 1 AS topic
    FROM members GROUP BY smallest HAVING count(*) >= 10)
SELECT record_id, record_id IN (SELECT record_id FROM core) AS is_core, coalesce(topic, -1) AS topic
FROM paper_vectors LEFT JOIN members USING (record_id) LEFT JOIN topics USING (smallest)
"""
