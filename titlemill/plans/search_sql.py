"""DuckDB reference query for the title search job."""

from titlemill.plans.collection_sql import QUERY_LIST
from titlemill.plans.shared_sql import cleaned, explode_terms


def _weights(source: str, key: str, text_col: str) -> str:
    return f"""(
    SELECT {key}, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key})) AS weight
    FROM (SELECT {key}, term, count(*) AS tf
          FROM {explode_terms(source, key, text_col, drop_stop_words=False)} GROUP BY ALL)
    JOIN idfs USING (term))"""


BEST_TITLE_MATCHES = f"""
WITH hits AS {cleaned("raw_titles", "row_id", "title")},
titles AS (SELECT cleaned_title, min(row_id) AS row_id, count(*) AS n_rows FROM hits GROUP BY ALL),
asked AS (SELECT DISTINCT search_query FROM ({QUERY_LIST})),
queries AS {cleaned("asked", "search_query", "search_query")},
idfs AS (
    SELECT term, ln((1 + (SELECT count(*) FROM hits)) / (1 + count(DISTINCT row_id))) + 1 AS idf
    FROM {explode_terms("hits", "row_id", "cleaned_title", drop_stop_words=False)} GROUP BY term),
scores AS (
    SELECT search_query, row_id, sum(one.weight * other.weight) AS score
    FROM {_weights("queries", "search_query", "cleaned_search_query")} AS one
    JOIN {_weights("titles", "row_id", "cleaned_title")} AS other USING (term) GROUP BY ALL)
SELECT search_query,
       row_number() OVER (PARTITION BY search_query ORDER BY round(score, 9) DESC, row_id) AS place,
       row_id, cleaned_title, n_rows, score
FROM scores JOIN titles USING (row_id)
QUALIFY place <= 10
"""
