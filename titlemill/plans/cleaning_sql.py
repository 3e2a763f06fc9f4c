"""DuckDB SQL equivalents of the cleaning jobs."""

from titlemill.plans.shared_sql import (
    IS_PUNCTUATION,
    PAPER_TEXT,
    byline,
    cleaned,
    lemmatize_tokens,
    explode_with_position,
    null_if_missing,
    normalize_whitespace,
    explode_terms,
    tokens,
    year,
)

CLEANED_TITLES = f"""
SELECT row_id, {null_if_missing("title")} AS title, {null_if_missing("raw.authors")} AS authors, cleaned_title,
       {byline("raw.authors")} AS cleaned_authors
FROM raw_titles AS raw JOIN {cleaned("raw_titles", "row_id", "title")} USING (row_id)
"""

CLEANED_METADATA = f"""
SELECT record_id, {null_if_missing("title")} AS title, {null_if_missing("raw.authors")} AS authors, cleaned_title,
       {byline("raw.authors")} AS cleaned_authors, cleaned_abstract, {null_if_missing("venue")} AS venue,
       {null_if_missing("publisher")} AS publisher, {year("pub_year")} AS pub_year, {null_if_missing("doi")} AS doi
FROM raw_metadata AS raw
JOIN {cleaned("raw_metadata", "record_id", "title")} USING (record_id)
JOIN {cleaned("raw_metadata", "record_id", "abstract")} USING (record_id)
"""

TITLE_RECORDS = f"""
SELECT row_id, json_object(
    'Title', title, 'Authors', authors, 'CleanedTitle', nullif(cleaned_title, ''),
    'CleanedAuthors', nullif(cleaned_authors, ''))::VARCHAR AS record
FROM ({CLEANED_TITLES})
"""

TITLE_TOKENS = f"SELECT * FROM {explode_with_position('raw_titles', 'row_id', tokens('title'), 'token')}"

TOKEN_LEMMAS = f"""
WITH counted AS (
    SELECT term AS token, count(*) AS n
    FROM {explode_terms("raw_metadata", "record_id", PAPER_TEXT, drop_stop_words=False)} GROUP BY term)
SELECT token, lemma, n FROM counted JOIN {lemmatize_tokens("counted")} USING (token)
"""

CLEANED_AUTHORS = f"""
SELECT row_id, {byline("authors")} AS cleaned, {byline("authors", strict=True)} AS cleaned_strict
FROM raw_titles
"""

CLEANED_DOCUMENTS = f"""
WITH judged AS (
    SELECT doc_id, pos, token, word IS NULL AND NOT {IS_PUNCTUATION} AS is_kept
    FROM {explode_with_position("documents", "doc_id, lang", tokens("text"), "token")}
    LEFT JOIN (SELECT DISTINCT word, list_name FROM word_lists)
        ON word = token AND list_name = 'stop_' || coalesce(lang, 'en'))
SELECT doc_id, count(token) AS n_tokens, count(token) FILTER (is_kept) AS n_kept,
       coalesce(string_agg(token, ' ' ORDER BY pos) FILTER (is_kept), '') AS cleaned
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BYLINE_FIELDS = rf"""
WITH pieces AS (
    SELECT row_id, string_split({normalize_whitespace(null_if_missing("authors"))}, ' -') AS parts,
           len(parts) > 1 AND regexp_full_match(parts[-1], ' [^ .]+(\.[^ .]+)+')
           OR len(parts) > 2 AND regexp_matches(parts[-2], '(^|,) [0-9]{{4}}$')
              AND parts[-1] LIKE ' _%' AS has_host,
           trim(array_to_string(parts[2:len(parts) - has_host::INTEGER], ' -'), ' ') AS source
    FROM raw_titles)
SELECT row_id,
       [trim(name, ' ') FOR name IN string_split(regexp_replace(parts[1], '…|\.\.+', '', 'g'), ',')
        IF trim(name, ' ') <> ''] AS author_names,
       regexp_matches(parts[1], '…|\.\.') AS more_authors,
       nullif(trim(regexp_replace(source, '(^|, )[0-9]{{4}}$|…|\.\.+', '', 'g'), ' '), '') AS venue,
       try_cast(regexp_extract(source, '(^|, )([0-9]{{4}})$', 2) AS INTEGER) AS pub_year,
       CASE WHEN has_host THEN parts[-1][2:] END AS host
FROM pieces
"""
