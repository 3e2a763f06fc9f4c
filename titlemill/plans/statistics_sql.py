"""DuckDB SQL equivalents of the corpus statistics jobs."""

from collections.abc import Callable

from titlemill.plans.shared_sql import (
    PAPER_NGRAMS,
    SPACE_CHARACTERS,
    STOP_WORDS,
    byline,
    cleaned,
    explode_with_position,
    null_if_missing,
    normalize_whitespace,
    explode_terms,
    title_key,
    year,
)


def _union_corpus_results(build_query: Callable[[str, str], str]) -> str:
    return f"""
SELECT 'titles' AS corpus, * FROM ({build_query("raw_titles", "row_id")})
UNION ALL
SELECT 'metadata', * FROM ({build_query("raw_metadata", "record_id")})
"""


def _profile_query(table: str, key: str) -> str:
    return f"""
    SELECT count(*) AS n_rows, count(DISTINCT nullif(cleaned_title, '')) AS n_titles,
           count(DISTINCT nullif({byline("authors")}, '')) AS n_authors,
           avg(len(regexp_extract_all(cleaned_title, '[^ ]+'))) AS avg_words
    FROM {table} JOIN {cleaned(table, key, "title")} USING ({key})"""


def _tokenize_without_stop_words(source: str, key: str, text: str) -> str:
    """Build a query with one row per non-stop word; adjacent words have consecutive ``pos``."""
    words = rf"""list_filter(
        list_transform(regexp_extract_all(lower({text}), '[\pL\pN_'']+'),
                       lambda run: regexp_replace(ltrim(run, ''''), '''s$', '')),
        lambda run: NOT regexp_full_match(run, '[0-9]*'))"""
    return f"""
    SELECT {key} AS id, pos, spelling FROM {explode_with_position(source, key, words, "spelling")}
    WHERE spelling NOT IN {STOP_WORDS}"""


def _log_likelihood(successes: str, trials: str, probability: str) -> str:
    return f"""(({successes}) * ln(greatest({probability}, 1e-10))
                + (({trials}) - ({successes})) * ln(greatest(1 - {probability}, 1e-10)))"""


_WORD_COLLOCATIONS = f"""
    SELECT * FROM (
        SELECT word1, word2, n, CASE WHEN total IN (c1, c2) THEN 0 ELSE -2 * (
            {_log_likelihood("n", "c1", "c2 / total")}
            + {_log_likelihood("c2 - n", "total - c1", "c2 / total")}
            - {_log_likelihood("n", "c1", "n / c1")}
            - {_log_likelihood("c2 - n", "total - c1", "(c2 - n) / (total - c1)")}) END AS score
        FROM (SELECT a.spelling AS word1, b.spelling AS word2, count(*) AS n,
                     (SELECT count(*) FROM words) AS total
              FROM words a JOIN words b ON a.id = b.id AND a.pos + 1 = b.pos GROUP BY 1, 2)
        JOIN (SELECT spelling AS word1, count(*) AS c1 FROM words GROUP BY 1) USING (word1)
        JOIN (SELECT spelling AS word2, count(*) AS c2 FROM words GROUP BY 1) USING (word2))
    WHERE score > 30"""


def _word_cloud_query(table: str, key: str) -> str:
    return f"""
    WITH unfolded AS ({_tokenize_without_stop_words(cleaned(table, key, "title"), key, "cleaned_title")}),
    words AS (
        SELECT id, pos, CASE WHEN spelling LIKE '%s' AND spelling NOT LIKE '%ss'
                                  AND left(spelling, -1) IN (SELECT spelling FROM unfolded)
                             THEN left(spelling, -1) ELSE spelling END AS spelling
        FROM unfolded),
    phrases AS ({_WORD_COLLOCATIONS}),
    entries AS (
        SELECT entry, sum(n)::BIGINT AS n
        FROM (SELECT spelling AS entry, 1 AS n FROM words
              UNION ALL SELECT word1 || ' ' || word2, n FROM phrases
              UNION ALL SELECT word1, -n FROM phrases
              UNION ALL SELECT word2, -n FROM phrases)
        GROUP BY entry)
    SELECT entry, n, n / max(n) OVER () AS weight
    FROM entries WHERE n > 0 ORDER BY n DESC, entry LIMIT 200"""


def _token_length_query(table: str, key: str) -> str:
    tokens = f"regexp_extract_all(lower(title), '[^{SPACE_CHARACTERS}]+')"
    return f"""
    SELECT count(*) AS n_rows, avg(n) AS avg_tokens, max(n) AS padded_length,
           1 - avg(n) / nullif(max(n), 0) AS padding_share,
           sum(n - n_known) / nullif(sum(n), 0) AS unknown_share
    FROM (SELECT count(token) AS n, count(weights) AS n_known
          FROM {table} LEFT JOIN {explode_with_position(table, key, tokens, "token")} USING ({key})
          LEFT JOIN token_vectors USING (token) GROUP BY {key})"""


CORPUS_PROFILE = _union_corpus_results(_profile_query)
WORD_CLOUD_WEIGHTS = _union_corpus_results(_word_cloud_query)
TOKEN_LENGTH_STATS = _union_corpus_results(_token_length_query)

TITLE_COLLOCATIONS = f"""
WITH words AS ({_tokenize_without_stop_words("raw_titles", "row_id", "title")}) {_WORD_COLLOCATIONS}
"""

COMBINED_CORPUS = f"""
SELECT 'metadata' AS corpus, record_id AS source_id, {null_if_missing("title")} AS title,
       {null_if_missing("authors")} AS authors, {null_if_missing("abstract")} AS abstract,
       {null_if_missing("venue")} AS venue, {year("pub_year")} AS pub_year, {null_if_missing("doi")} AS doi,
       NULL AS link, saved_at
FROM raw_metadata
UNION ALL
SELECT 'titles', row_id, {null_if_missing("title")}, {null_if_missing("authors")}, NULL, NULL, NULL, NULL,
       {null_if_missing("link")}, saved_at
FROM raw_titles
"""

_KEYED_TITLES = f"(SELECT *, {title_key('title')} AS title_key FROM raw_titles)"

DUPLICATE_TITLES = f"""
SELECT title_key, count(*) AS n_rows, count(DISTINCT title) AS n_spellings,
       count(DISTINCT run_id) AS n_runs, min(row_id) AS first_row_id,
       arg_min(title, row_id) AS first_title
FROM {_KEYED_TITLES} WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(*) > 1
"""

QUERY_YIELD = f"""
SELECT search_query, count(DISTINCT run_id) AS n_runs, count(*) AS n_rows,
       count(*) - count(title_key) AS n_untitled, count(DISTINCT title_key) AS n_titles,
       count(DISTINCT title_key) FILTER (n_queries = 1) AS n_exclusive
FROM (SELECT *, count(DISTINCT search_query) OVER (PARTITION BY title_key) AS n_queries
      FROM {_KEYED_TITLES})
GROUP BY search_query
"""

TITLE_MATCHES = f"""
SELECT row_id, coalesce(n_matches, 0) AS n_matches, record_id, {null_if_missing("doi")} AS doi
FROM {_KEYED_TITLES} LEFT JOIN (
    SELECT title_key, record_id, doi, count(*) OVER (PARTITION BY title_key) AS n_matches
    FROM (SELECT *, {title_key("title")} AS title_key FROM raw_metadata)
    QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY saved_at DESC, record_id DESC) = 1
) USING (title_key)
"""

_AUTHOR_NAMES = f"""list_filter(
    list_transform(string_split({null_if_missing("authors")}, ';'), lambda piece: {normalize_whitespace("piece")}),
    lambda piece: piece <> '')"""

AUTHOR_PAPER_COUNTS = f"""
SELECT author, count(DISTINCT record_id) AS n_papers, count(*) FILTER (pos = 0) AS n_first,
       min({year("pub_year")}) AS first_year, max({year("pub_year")}) AS last_year
FROM {explode_with_position("raw_metadata", "record_id, pub_year", _AUTHOR_NAMES, "author")} GROUP BY author
"""

TERM_FREQUENCY = f"""
SELECT term, count(*) AS n, count(DISTINCT row_id) AS n_titles,
       count(*) / sum(count(*)) OVER () AS share
FROM {explode_terms("raw_titles", "row_id", "title", drop_stop_words=True)} GROUP BY term
"""

CONTENT_NGRAMS = f"""
SELECT term AS ngram, len(string_split(term, ' ')) AS n_words, count(*) AS n,
       count(DISTINCT record_id) AS n_papers
FROM {PAPER_NGRAMS} GROUP BY term
"""
