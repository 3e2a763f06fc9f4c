"""DuckDB SQL fragments shared by the queries of several jobs."""

from __future__ import annotations

from titlemill.functions.missing import MISSING_MARKERS

SPACE_CHARACTERS = r"\t-\r\x{85}\p{Z}"
SPACE = f"[{SPACE_CHARACTERS}]"
STOP_WORDS = "(SELECT word FROM word_lists WHERE list_name = 'stop_en')"
PAPER_TEXT = "concat(title, ' ', abstract)"
IS_PUNCTUATION = "regexp_full_match(token, '[[:punct:]]')"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _apply_replacements(text: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, {_quote_literal(pattern)}, {_quote_literal(replacement)}, 'g')"
    return text


def null_if_missing(text: str) -> str:
    """Build an expression that replaces missing-value markers with NULL."""
    return f"(CASE WHEN {text} NOT IN ({', '.join(map(_quote_literal, MISSING_MARKERS))}) THEN {text} END)"


def year(text: str) -> str:
    """Build an expression that parses a publication year from text."""
    return (
        rf"try_cast(regexp_extract({text}, '^ *([0-9]{{4}})(\.0)? *$', 1) AS INTEGER)"
    )


def normalize_whitespace(text: str) -> str:
    """Build an expression that trims text and collapses whitespace to single spaces."""
    return f"trim({_apply_replacements(text, (SPACE + '+', ' '))}, ' ')"


def title_key(title: str) -> str:
    """Build an expression that normalizes a title's case and whitespace into a match key."""
    return f"nullif({normalize_whitespace(f'lower({null_if_missing(title)})')}, '')"


def byline(text: str, *, strict: bool = False) -> str:
    """Build an expression that cleans an author byline."""
    suffix_pattern = f",?{SPACE}{'+' if strict else '*'}-{SPACE}*[^,]+"
    return normalize_whitespace(
        _apply_replacements(
            f"coalesce({null_if_missing(text)}, '')",
            (suffix_pattern, ""),
            (r"\.\.+", ""),
        )
    )


def terms(text: str) -> str:
    """Build an expression that extracts a list of lowercase terms from text."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN_]{{2,}}')"


def tokens(text: str) -> str:
    """Build an expression that splits text into a list of tokens.

    DuckDB regexes do not support lookarounds, so periods, commas, colons and quotes are first
    classified by context and replaced with private-use placeholder characters.
    """
    period, comma, colon, open_quote = map(chr, range(0xE000, 0xE004))
    punctuation_split = _apply_replacements(
        text,
        (rf"""(^|[^.])\.([{SPACE_CHARACTERS})\]}}>"']*)$""", rf"\1{period}\2"),
        *[(rf"(\pL\pL)\.({SPACE}+\p{{Lu}})", rf"\1{period}\2")] * 2,
        (rf'(^|[{SPACE_CHARACTERS}(\[{{<])"', rf"\1{open_quote}"),
        (",([0-9])", rf"{comma}\1"),
        (":([0-9])", rf"{colon}\1"),
        (r"\.\.\.|--|[,:;@#$%&?!\[\](){}<>]", r" \0 "),
        ('"', " '' "),
        (open_quote, " `` "),
        (period, " . "),
        (comma, ","),
        (colon, ":"),
        (SPACE, " "),
    )
    contractions_split = _apply_replacements(
        f"lower({punctuation_split})",
        ("([^ ])(n't|'s|'m|'re|'ve|'ll|'d)( |$)", r"\1 \2 "),
    )
    return f"regexp_extract_all({contractions_split}, '[^ ]+')"


def explode_with_position(source: str, keys: str, list_expr: str, alias: str) -> str:
    """Build a subquery with one row per list element and its zero-based index ``pos``."""
    return f"""(
        SELECT {keys}, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS {alias}
        FROM (SELECT {keys}, {list_expr} AS items FROM {source}))"""


def lemmatize_tokens(source: str) -> str:
    """Build a subquery mapping each distinct ``token`` to its ``lemma`` using suffix rules."""
    return f"""(
        WITH seen AS (SELECT DISTINCT token FROM {source}),
        irregular AS (SELECT word, base_form FROM word_lists WHERE list_name = 'irregular'),
        endings(plural, singular) AS (VALUES
            ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
            ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
        candidates AS (
            SELECT token, token AS form FROM seen
            UNION SELECT token, base_form FROM seen JOIN irregular ON token = word
            UNION SELECT token, left(token, length(token) - length(plural)) || singular
            FROM seen JOIN endings ON ends_with(token, plural)
            WHERE token NOT IN (SELECT word FROM irregular)),
        chosen AS (
            SELECT token, first(form ORDER BY length(form), form <> token, form) AS form
            FROM candidates WHERE form IN (SELECT word FROM word_lists WHERE list_name = 'noun')
            GROUP BY token)
        SELECT token, coalesce(form, token) AS lemma FROM seen LEFT JOIN chosen USING (token))"""


def cleaned(source: str, keys: str, column: str) -> str:
    """Build a subquery that returns the keys and ``cleaned_<column>`` for every row."""
    return f"""(
        WITH kept AS (
            SELECT * FROM {explode_with_position(source, keys, tokens(null_if_missing(column)), "token")}
            WHERE token NOT IN {STOP_WORDS} AND NOT {IS_PUNCTUATION}),
        joined AS (
            SELECT {keys}, string_agg(lemma, ' ' ORDER BY pos) AS words
            FROM kept JOIN {lemmatize_tokens("kept")} USING (token) GROUP BY ALL)
        SELECT {keys}, coalesce(words, '') AS cleaned_{column}
        FROM {source} LEFT JOIN joined USING ({keys}))"""


def explode_terms(source: str, keys: str, text: str, *, drop_stop_words: bool) -> str:
    """Build a subquery with one row per ``term`` occurrence."""
    stop_word_filter = f"WHERE term NOT IN {STOP_WORDS}" if drop_stop_words else ""
    return f"(SELECT * FROM {explode_with_position(source, keys, terms(text), 'term')} {stop_word_filter})"


def is_valid_vector(vector: str) -> str:
    """Build a predicate that checks that a vector has exactly 32 components, all finite."""
    finite_count = f"len(list_filter({vector}, lambda cell: isfinite(cell)))"
    return f"coalesce(len({vector}) = 32 AND {finite_count} = 32, false)"


def parse_decimal(text: str) -> str:
    """Build an expression that parses a decimal string, or is NULL if invalid or non-finite."""
    number = f"try_cast({text} AS DOUBLE)"
    is_numeric = f"regexp_full_match({text}, '[-+.0-9eE]+')"
    return f"(CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END)"


PAPER_TERMS = explode_terms(
    "raw_metadata", "record_id", PAPER_TEXT, drop_stop_words=True
)

PAPER_NGRAMS = f"""(
    SELECT * FROM (
        SELECT record_id, unnest([term, term || ' ' || following]) AS term
        FROM (SELECT *, lead(term) OVER (PARTITION BY record_id ORDER BY pos) AS following
              FROM {PAPER_TERMS}))
    WHERE term IS NOT NULL)"""

NORMALIZED_COMPONENTS = f"""(
    SELECT record_id, label, pos AS dim, cell / norm AS cell
    FROM (SELECT *, sqrt(sum(cell * cell) OVER (PARTITION BY record_id)) AS norm
          FROM {explode_with_position(f"paper_vectors WHERE {is_valid_vector('embedding')}",
                         "record_id, label", "embedding::DOUBLE[]", "cell")})
    WHERE norm > 0)"""
