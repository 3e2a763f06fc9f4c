"""Normalisation of titles, bylines and names. Whitespace matching is Unicode-aware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from titlemill.functions.missing import null_if_missing

# Matches a byline's venue and host: a dash and everything up to the next comma.
_DASH_SUFFIX_PATTERN = r"(?U),?\s*-\s*[^,]+"
_SPACED_DASH_SUFFIX_PATTERN = r"(?U),?\s+-\s*[^,]+"
_REPEATED_PERIODS_PATTERN = r"\.{2,}"

# The last part of a byline is its host if it follows the year, or if it is a dotted name.
_HOST_SUFFIX_PATTERN = r" - (?:(?<=(?:,| -) [0-9]{4} - )|(?=[^ .]++(?:\.[^ .]++)++\z))((?!-)(?:(?! -).)++)\z"
_YEAR_SUFFIX_PATTERN = r"(?:\A|, )([0-9]{4})\z"
_ELLIPSIS_PATTERN = r"\N{HORIZONTAL ELLIPSIS}|\.{2,}"

_EXTENSION_PATTERN = r"\.[^.]*\z"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_spaces(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalise_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return trim(regexp_replace(text, r"(?U)\s(?:\s++|(?<! ))", " "))


def has_title(title: Column) -> Column:
    """Check that the title is neither a missing-value marker nor whitespace-only."""
    return null_if_missing(title).rlike(r"(?U)\S")


def title_key(title: Column) -> Column:
    """Build a lowercase, whitespace-normalised matching key; return null for a missing title."""
    return when(has_title(title), normalise_whitespace(lower(title)))


def clean_byline(byline: Column, *, strict: bool = False) -> Column:
    """Remove the venue, host and repeated periods from a byline; return ``''`` for null.

    By default any hyphen is a separator, so ``A Bex-Cor`` becomes ``A Bex``. With ``strict``, the
    hyphen must follow whitespace, which preserves hyphenated names.
    """
    names = regexp_replace(
        null_to_empty(byline),
        _SPACED_DASH_SUFFIX_PATTERN if strict else _DASH_SUFFIX_PATTERN,
        "",
    )
    return normalise_whitespace(regexp_replace(names, _REPEATED_PERIODS_PATTERN, ""))


def parse_byline(byline: Column) -> dict[str, Column]:
    """Parse a whitespace-normalised byline of the form ``names - venue, year - host``.

    Missing parts are null. Search pages truncate long parts with an ellipsis, which is removed;
    ``more_authors`` indicates whether the author list was truncated.
    """

    def strip_ellipsis(part: Column) -> Column:
        return trim(regexp_replace(part, _ELLIPSIS_PATTERN, ""))

    before_host = regexp_replace(byline, _HOST_SUFFIX_PATTERN, "")
    names = substring_index(byline, " -", 1)
    venue_and_year = trim(substr(before_host, length(names) + len(" -") + 1))
    return {
        "author_names": array_remove(split(strip_ellipsis(names), " *, *"), ""),
        "more_authors": names.rlike(_ELLIPSIS_PATTERN),
        "venue": nullif(
            strip_ellipsis(regexp_replace(venue_and_year, _YEAR_SUFFIX_PATTERN, "")),
            lit(""),
        ),
        "pub_year": regexp_extract(venue_and_year, _YEAR_SUFFIX_PATTERN, 1).try_cast(
            "int"
        ),
        "host": nullif(regexp_extract(byline, _HOST_SUFFIX_PATTERN, 1), lit("")),
    }


def split_author_names(authors: Column) -> Column:
    """Split a semicolon-separated author list and deduplicate it, preserving order."""
    names = split(normalise_whitespace(authors), " ?; ?")
    return array_distinct(array_remove(names, ""))


def content(title: Column, abstract: Column) -> Column:
    """Concatenate title and abstract with a space, without trimming; treat null as empty."""
    return concat(null_to_empty(title), lit(" "), null_to_empty(abstract))


def word_count(cleaned_text: Column) -> Column:
    """Count the words in cleaned text, assuming they are separated by single spaces."""
    n_spaces = octet_length(cleaned_text) - octet_length(
        replace(cleaned_text, lit(" "))
    )
    return when(cleaned_text == "", 0).otherwise(n_spaces + 1)


def log_key(name: Column) -> Column:
    """Build a run log key by replacing spaces with underscores and removing parentheses."""
    return translate(name, " ()", "_")


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension, if any."""
    return regexp_replace(file_name, _EXTENSION_PATTERN, "")


def file_extension(file_name: Column) -> Column:
    """Return the last file extension, including the period, or ``''`` if there is none."""
    return regexp_extract(file_name, _EXTENSION_PATTERN, 0)
