"""DuckDB SQL equivalents of the jobs on predefined topics."""

from titlemill.plans.shared_sql import (
    PAPER_NGRAMS,
    PAPER_TERMS,
    NORMALIZED_COMPONENTS,
    year,
)


def _weights(occurrences: str) -> str:
    return f"""
WITH RECURSIVE labelled AS (
    SELECT record_id, label AS topic FROM raw_metadata JOIN paper_vectors USING (record_id)
    WHERE label IS NOT NULL),
sizes AS (SELECT topic, count(*) AS n_papers FROM labelled GROUP BY topic),
counts AS (
    SELECT topic, term, count(*) AS f FROM {occurrences} JOIN labelled USING (record_id)
    GROUP BY ALL),
weights AS (
    SELECT *, f / sum(f) OVER (PARTITION BY topic) * ln(
        1 + floor(sum(f) OVER () / (SELECT count(*) FROM sizes)) / sum(f) OVER (PARTITION BY term)
    ) AS weight FROM counts),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS place
    FROM weights),
scaled AS (
    SELECT topic, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY topic)) AS weight
    FROM weights WHERE topic <> -1),
shared AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_shared,
           sum(a.weight * b.weight) AS cosine
    FROM scaled a JOIN scaled b USING (term) GROUP BY ALL)"""


_WEIGHTS = _weights(PAPER_NGRAMS)

TOPIC_COHERENCE = f"""{_weights(PAPER_TERMS)},
leaders AS (
    SELECT topic, place, list(DISTINCT record_id) AS papers
    FROM ranked JOIN {PAPER_TERMS} USING (term) WHERE place <= 10 GROUP BY ALL),
chances AS (
    SELECT topic, len(list_intersect(a.papers, b.papers)) / total AS together,
           len(a.papers) / total * len(b.papers) / total AS by_chance
    FROM (SELECT *, (SELECT count(*) FROM raw_metadata) AS total FROM leaders) a
    JOIN leaders b USING (topic) WHERE a.place < b.place)
SELECT topic, count(*) AS n_pairs,
       avg(CASE together WHEN 0 THEN -1 WHEN 1 THEN 1
                         ELSE ln(together / by_chance) / -ln(together) END) AS coherence
FROM chances GROUP BY topic
"""

TOPIC_TERM_WEIGHTS = f"""{_WEIGHTS}
SELECT topic, place, term, f, weight FROM ranked WHERE place <= 10
"""

TOPIC_INFO = f"""{_WEIGHTS}
SELECT topic, n_papers,
       concat_ws('_', topic, string_agg(term, '_' ORDER BY place) FILTER (place <= 4))
           AS topic_name,
       coalesce(string_agg(term, ', ' ORDER BY place) FILTER (place <= 5), '') AS top_words
FROM sizes LEFT JOIN ranked USING (topic) GROUP BY topic, n_papers
"""

TITLES_BY_TOPIC = f"""
SELECT record_id, title, topic, topic_name
FROM raw_metadata LEFT JOIN paper_vectors USING (record_id)
LEFT JOIN ({TOPIC_INFO}) ON label = topic
"""

TOPIC_SIMILARITY = f"""{_WEIGHTS}
SELECT topic_a, topic_b, coalesce(n_shared, 0) AS n_shared, coalesce(cosine, 0) AS cosine
FROM (SELECT a.topic AS topic_a, b.topic AS topic_b FROM sizes a JOIN sizes b ON a.topic < b.topic)
LEFT JOIN shared USING (topic_a, topic_b)
WHERE -1 NOT IN (topic_a, topic_b)
"""

TOPIC_MERGE = f"""{_WEIGHTS},
reached(topic, fellow) AS (
    SELECT topic, topic FROM sizes
    UNION SELECT topic, topic_b FROM reached JOIN shared ON fellow = topic_a AND cosine >= 0.35),
grouped AS (
    SELECT topic, smallest, (sum(n_papers) OVER (PARTITION BY smallest))::BIGINT AS merged_size
    FROM (SELECT topic, min(fellow) AS smallest FROM reached GROUP BY topic)
    JOIN sizes USING (topic))
SELECT topic, CASE WHEN topic = -1 THEN -1
                   ELSE dense_rank() OVER (ORDER BY topic = -1, merged_size DESC, smallest) - 1
              END AS merged_topic, merged_size
FROM grouped
"""

TOPIC_DISTRIBUTION = """
SELECT label AS topic, count(*) AS n_papers,
       100 * count(*) / (SELECT count(label) FROM paper_vectors) AS percentage,
       count(*) OVER () AS n_topics,
       (SELECT count(*) FROM paper_vectors WHERE label = -1) AS n_outliers
FROM paper_vectors WHERE label <> -1 GROUP BY label
"""

TOPIC_SHARE_BY_YEAR = f"""
SELECT published AS pub_year, label AS topic, count(*) AS n_papers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY published) AS percentage
FROM (SELECT record_id, {year("pub_year")} AS published FROM raw_metadata)
JOIN paper_vectors USING (record_id)
WHERE published IS NOT NULL AND label IS NOT NULL
GROUP BY published, label QUALIFY label <> -1
"""

TOPIC_CENTROIDS = f"""
SELECT *, coalesce(
    mean_value / nullif(sqrt(sum(mean_value * mean_value) OVER (PARTITION BY topic)), 0), 0
) AS unit_value
FROM (SELECT label AS topic, dim, count(*) AS n_papers, avg(cell) AS mean_value
      FROM {NORMALIZED_COMPONENTS} WHERE label <> -1 GROUP BY ALL)
"""

_CENTROID_COSINES = f"""(
    SELECT record_id, topic, sum(cell * unit_value) AS cosine
    FROM {NORMALIZED_COMPONENTS} JOIN ({TOPIC_CENTROIDS}) USING (dim) GROUP BY ALL)"""

_IS_NEAREST = """
    row_number() OVER (PARTITION BY record_id ORDER BY round(cosine, 12) DESC, topic) = 1"""

TOPIC_REPRESENTATIVES = f"""
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY round(cosine, 12) DESC, record_id) AS place,
       record_id, cosine, title
FROM {_CENTROID_COSINES} JOIN paper_vectors USING (record_id)
LEFT JOIN raw_metadata USING (record_id)
WHERE label = topic QUALIFY place <= 3
"""

TOPIC_PROBABILITIES = f"""
SELECT record_id, topic,
       exp(cosine) / sum(exp(cosine)) OVER (PARTITION BY record_id) AS probability,
       {_IS_NEAREST} AS is_top
FROM {_CENTROID_COSINES}
"""

NEW_PAPER_TOPICS = f"""
SELECT record_id, CASE WHEN cosine >= 0.5 THEN topic ELSE -1 END AS topic, cosine
FROM paper_vectors
LEFT JOIN (SELECT * FROM {_CENTROID_COSINES} QUALIFY {_IS_NEAREST}) USING (record_id)
WHERE label IS NULL
"""
