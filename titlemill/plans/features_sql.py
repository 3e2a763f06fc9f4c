"""DuckDB reference queries for the TF-IDF and embedding jobs."""

from titlemill.plans.shared_sql import (
    PAPER_TERMS,
    cleaned,
    is_valid_vector,
    explode_with_position,
    explode_terms,
)

_CLEANED_TITLES = cleaned("raw_titles", "row_id", "title")


def _vocabulary(table: str, key: str) -> str:
    return f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx, n, df,
           ln((1 + (SELECT count(*) FROM {table})) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*) AS n, count(DISTINCT {key}) AS df
          FROM occurrences GROUP BY term ORDER BY n DESC, term LIMIT 1000)"""


def _weights(table: str, key: str, occurrences: str) -> str:
    return f"""(
    WITH occurrences AS {occurrences}
    SELECT {key}, term, idx, tf, df,
           tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key})) AS weight
    FROM (SELECT {key}, term, count(*) AS tf FROM occurrences GROUP BY ALL)
    JOIN ({_vocabulary(table, key)}) USING (term))"""


_TITLE_TERMS = explode_terms(
    _CLEANED_TITLES, "row_id", "cleaned_title", drop_stop_words=False
)
_PAPER_WEIGHTS = _weights("raw_metadata", "record_id", PAPER_TERMS)

TITLE_WEIGHTS = f"""
SELECT row_id, term, idx, weight FROM {_weights("raw_titles", "row_id", _TITLE_TERMS)}
"""

TITLE_VOCABULARY = f"""
WITH occurrences AS {explode_terms("raw_titles", "row_id", "title", drop_stop_words=False)}
{_vocabulary("raw_titles", "row_id")}
"""

CONTENT_WEIGHTS = f"SELECT record_id, term, tf, weight FROM {_PAPER_WEIGHTS}"

TOP_WEIGHTED_TERMS = f"""
SELECT row_number() OVER (ORDER BY round(total_weight, 6) DESC, term) AS place, *
FROM (SELECT term, df, sum(weight) AS total_weight FROM {_PAPER_WEIGHTS} GROUP BY ALL)
QUALIFY place <= 20
"""

_TITLE_TOKENS = explode_with_position(
    "titles", "row_id", "regexp_extract_all(cleaned_title, '[^ ]+')", "token"
)

TITLE_EMBEDDINGS = f"""
WITH titles AS {_CLEANED_TITLES},
known AS (SELECT token, weights::DOUBLE[] AS weights FROM token_vectors
          WHERE {is_valid_vector("weights")}),
found AS (SELECT row_id, token, weights IS NULL AS is_unknown,
                 coalesce(weights, (SELECT weights FROM known WHERE token = '[UNK]')) AS cells
          FROM {_TITLE_TOKENS} LEFT JOIN known USING (token)),
means AS (
    SELECT row_id, dim, count(token) AS n_tokens, count(token) FILTER (is_unknown) AS n_unknown,
           avg(coalesce(cells[dim], 0)) AS mean
    FROM (SELECT *, unnest(range(1, 33)) AS dim FROM titles LEFT JOIN found USING (row_id))
    GROUP BY row_id, dim)
SELECT row_id, n_tokens, n_unknown, list(mean ORDER BY dim) AS embedding FROM means GROUP BY ALL
"""

PADDED_TITLE_EMBEDDINGS = f"""
SELECT row_id, n_tokens, n_unknown,
       list_transform(embedding, lambda cell, dim:
           (n_tokens * cell + (longest - n_tokens) * coalesce(pad[dim], 0)) / longest) AS embedding
FROM (SELECT *, greatest(max(n_tokens) OVER (), 1) AS longest,
             (SELECT weights::DOUBLE[] FROM token_vectors
              WHERE token = '[PAD]' AND {is_valid_vector("weights")}) AS pad
      FROM ({TITLE_EMBEDDINGS}))
"""

EMBEDDING_STATS = f"""
WITH usable AS (SELECT * FROM paper_vectors WHERE {is_valid_vector("embedding")})
SELECT (SELECT count(*) FROM paper_vectors) AS n_rows, (SELECT count(*) FROM usable) AS n_usable,
       (SELECT max(len(embedding)) FROM paper_vectors) AS max_dimension,
       (SELECT count(DISTINCT label) FROM usable) AS n_classes,
       avg(cell) AS cell_mean, stddev_samp(cell) AS cell_std
FROM (SELECT unnest(embedding)::DOUBLE AS cell FROM usable)
"""

UNIT_EMBEDDINGS = f"""
SELECT record_id,
       CASE WHEN cells IS NULL THEN 'missing' WHEN len(cells) <> 32 THEN 'wrong_length'
            WHEN norm IS NULL THEN 'not_finite' WHEN norm = 0 THEN 'zero' ELSE 'ok' END AS verdict,
       norm,
       CASE WHEN norm = 0 THEN cells
            WHEN norm > 0 THEN list_transform(cells, lambda cell: cell / norm) END AS unit_embedding
FROM (SELECT *, CASE WHEN {is_valid_vector("cells")}
                     THEN sqrt(list_sum(list_transform(cells, lambda cell: cell * cell)))
                END AS norm
      FROM (SELECT record_id, embedding::DOUBLE[] AS cells FROM paper_vectors))
"""
