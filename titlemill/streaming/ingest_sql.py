"""DuckDB SQL for the expected output of the ingest streams after all input is processed."""

from titlemill.plans.cleaning_sql import CLEANED_METADATA
from titlemill.plans.collection_sql import PAPER_RESPONSES
from titlemill.plans.shared_sql import (
    is_valid_vector,
    explode_with_position,
    explode_terms,
    title_key,
)
from titlemill.plans.topics_sql import TOPIC_CENTROIDS

DISTINCT_TITLES = f"""
SELECT title_key, coalesce(authors, '') AS byline, count(*) AS n_seen, min(row_id) AS first_row_id,
       min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at
FROM (SELECT *, {title_key("title")} AS title_key FROM raw_titles)
WHERE title_key IS NOT NULL GROUP BY ALL
"""

CLEANED_CONTENT = f"""
SELECT record_id, saved_at, cleaned_title, cleaned_authors, cleaned_abstract,
       cleaned_title || ' ' || cleaned_abstract AS content
FROM ({CLEANED_METADATA}) JOIN raw_metadata USING (record_id)
"""

PAPER_CATALOG = f"""
SELECT paper_id, response_id, fetched_at, count(*) OVER (PARTITION BY paper_id) AS n_answers,
       title, abstract, authors, venue, publisher, pub_year, doi
FROM ({PAPER_RESPONSES})
QUALIFY row_number() OVER (
    PARTITION BY paper_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""

_TOKEN_VECTOR_COMPONENTS = explode_with_position(
    f"token_vectors WHERE {is_valid_vector('weights')}",
    "token",
    "weights::DOUBLE[]",
    "cell",
)

TITLE_TOPICS = f"""
WITH sums AS (
    SELECT row_id, cells.pos AS dim, sum(cell) AS cell
    FROM {explode_terms("raw_titles", "row_id", "title", drop_stop_words=False)}
    JOIN {_TOKEN_VECTOR_COMPONENTS} AS cells ON term = token GROUP BY ALL),
cosines AS (
    SELECT row_id, topic, sum(cell * unit_value) / sqrt(sum(cell * cell)) AS cosine
    FROM sums JOIN ({TOPIC_CENTROIDS}) USING (dim) GROUP BY row_id, topic
    HAVING sum(cell * cell) > 0 AND sum(unit_value * unit_value) > 0)
SELECT row_id, CASE WHEN cosine >= 0.5 THEN topic ELSE -1 END AS topic, cosine
FROM raw_titles LEFT JOIN (
    SELECT * FROM cosines
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(cosine, 12) DESC, topic) = 1
) USING (row_id)
"""
