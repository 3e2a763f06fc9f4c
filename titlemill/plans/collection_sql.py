"""DuckDB SQL equivalents of the collection jobs."""

from titlemill.plans.shared_sql import SPACE, explode_with_position


def _explode_json_objects(table: str, condition: str, keys: str, json_path: str) -> str:
    source = f"{table} WHERE {condition} AND http_status = 200"
    elements = (
        f"json_extract(CASE WHEN json_valid(body) THEN body END, '{json_path}[*]')"
    )
    return f"""(
        SELECT * FROM {explode_with_position(source, keys, elements, "item")}
        WHERE json_type(item) = 'OBJECT')"""


JSON_TITLES = f"""
SELECT page_id, pos, run_id, item ->> '$.title' AS title,
       item ->> '$.publication_info.summary' AS authors, item ->> '$.link' AS link
FROM {_explode_json_objects("result_pages", "body_format = 'json'", "page_id, run_id", "$.organic_results")}
"""

_SPLIT_QUERIES = f"""list_filter(
    list_transform(
        string_split(query_text, CASE WHEN contains(query_text, chr(10)) THEN chr(10) ELSE ',' END),
        lambda piece: regexp_replace(piece, '^{SPACE}+|{SPACE}+$', '', 'g')),
    lambda piece: piece <> '')"""

_METADATA_RUNS = "collect_runs WHERE collector = 'metadata'"

QUERY_LIST = f"""
SELECT *
FROM {explode_with_position(_METADATA_RUNS, "run_id", _SPLIT_QUERIES, "search_query")}
"""

PAGE_PLAN = """
SELECT run_id, page_no, 10 * page_no AS start_offset,
       'q=' || replace(coalesce(query_text, 'research OR review OR paper'), ' ', '+')
       || CASE WHEN collector = 'html' AND page_no = 0 THEN '' ELSE '&start=' || 10 * page_no END
       AS url_query
FROM (SELECT *, unnest(range(coalesce(max_pages, 50))) AS page_no
      FROM collect_runs WHERE collector IN ('html', 'json'))
"""

PAGES_TO_RESUME = f"""
SELECT run_id, page_no, count(page_id) AS n_attempts,
       first(http_status ORDER BY fetched_at DESC, page_id DESC) AS last_status,
       max(fetched_at) AS last_attempt_at
FROM ({PAGE_PLAN}) LEFT JOIN result_pages USING (run_id, page_no)
WHERE run_id IN (SELECT run_id FROM collect_runs WHERE keeps_raw)
GROUP BY run_id, page_no
HAVING count(*) FILTER (http_status = 200 AND body IS NOT NULL) = 0
"""

_FOUND_IDS = f"""(
    SELECT DISTINCT run_id, search_query, item ->> '$.paperId' AS paper_id
    FROM {_explode_json_objects("api_responses", "request_type = 'fetch_id'", "run_id, search_query", "$.data")}
    WHERE (item ->> '$.paperId') <> '')"""

PAPER_ID_UNION = f"""
SELECT run_id, paper_id, count(*) AS n_queries
FROM (SELECT run_id, paper_id FROM {_FOUND_IDS} LEFT JOIN collect_runs USING (run_id)
      QUALIFY row_number() OVER (PARTITION BY run_id, search_query ORDER BY paper_id)
              <= coalesce(id_limit, 10000))
GROUP BY ALL
"""

PAPER_ID_BATCHES = f"""
SELECT batch_no, count(*) AS n_ids, list(paper_id ORDER BY paper_id) AS paper_ids
FROM (SELECT paper_id, (row_number() OVER (ORDER BY paper_id) - 1) // 100 AS batch_no
      FROM (SELECT DISTINCT paper_id FROM {_FOUND_IDS}))
GROUP BY batch_no
"""

_RESPONSE_KEYS = "run_id, response_id, fetched_at"

PAPER_RESPONSES = f"""
SELECT {_RESPONSE_KEYS}, pos, item ->> '$.paperId' AS paper_id,
       coalesce(item ->> '$.title', 'N/A') AS title,
       coalesce(item ->> '$.abstract', 'N/A') AS abstract,
       coalesce(array_to_string(item ->> '$.authors[*].name', '; '), '') AS authors,
       coalesce(nullif(item ->> '$.venue', ''), item ->> '$.journal.name', 'N/A') AS venue,
       coalesce(item ->> '$.journal.publisher', 'N/A') AS publisher,
       try_cast(item ->> '$.year' AS INTEGER) AS pub_year,
       coalesce(item ->> '$.externalIds.DOI', 'N/A') AS doi
FROM {_explode_json_objects("api_responses", "request_type = 'fetch_metadata'", _RESPONSE_KEYS, "$")}
WHERE (item ->> '$.paperId') <> ''
"""

PAPER_METADATA = f"""
SELECT run_id, paper_id, title, abstract, authors, venue, publisher, pub_year, doi
FROM ({PAPER_RESPONSES}) JOIN ({PAPER_ID_UNION}) USING (run_id, paper_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id, paper_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""

UNRESOLVED_PAPER_IDS = f"""
WITH answers AS ({PAPER_RESPONSES})
SELECT run_id, paper_id, paper_id IN (SELECT paper_id FROM answers) AS answered_elsewhere
FROM ({PAPER_ID_UNION}) ANTI JOIN answers USING (run_id, paper_id)
"""
