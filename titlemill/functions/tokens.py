"""Tokenizers for text cleaning, term weighting and word clouds."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
    zip_with,
)

from titlemill.functions.text import null_to_empty

PUNCTUATION = tuple(string.punctuation)

_CLOSING_QUOTE_PATTERN = r'(?U)"(?<=[^\s(\[{<]")'
_STANDALONE_PATTERNS = (
    r"\.\.\.",
    r"--",
    r"[;@#$%&?!\[\](){}<>]",
    r"[,:](?![0-9])",
    # Period at the end of the text.
    r"""(?<!\.)\.(?=[\s)\]}>"']*+\z)""",
    # Period at the end of a sentence. Two letters take up to four UTF-16 code units.
    r"(?<=\p{L}{2,4})\.(?=\s++\p{Lu})",
)
# The lookahead lets the regex engine skip ordinary characters without trying every alternative.
_STANDALONE_OR_SPACE_PATTERN = rf"(?![\w ])(?U:({'|'.join(_STANDALONE_PATTERNS)})|\s)"
_CONTRACTION_PATTERN = r"(?<=[^ ])(?:n't|'(?:s|m|re|ve|ll|d))(?![^ ])"

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
# Listing a-z first avoids a Unicode category lookup for the most common letters.
_TERM_PATTERN = r"[a-z\p{L}\p{N}_]{2,}"
_WORD_END_PATTERN = rf"(?:'s)?(?!{_WORD_CHAR_PATTERN}|')"
# Digit-only tokens match the first alternative, which leaves the capture group empty.
_WORD_CLOUD_PATTERN = rf"[0-9]++{_WORD_END_PATTERN}|({_WORD_CHAR_PATTERN}++(?:(?!{_WORD_END_PATTERN})'{_WORD_CHAR_PATTERN}*+)*+){_WORD_END_PATTERN}"


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def split_on_whitespace(text: Column) -> Column:
    """Split on Unicode whitespace into non-empty tokens; return an empty array for null."""
    return _extract_all(null_to_empty(text), r"(?U)\S+")


def tokenize_to_string(text: Column) -> Column:
    """Lowercase the text and separate its Penn Treebank tokens with one or more spaces.

    Brackets, ellipses, most punctuation and sentence-ending periods become separate tokens. Double
    quotes become opening and closing tokens, and contractions are split (``don't`` becomes ``do``
    and ``n't``). Hyphens, slashes, decimals and initials are not split. Null becomes ``''``.
    """

    def replace_if_contains(
        column: Column, required_char: str, pattern: str, replacement: str
    ) -> Column:
        # Most texts lack the required character, and a substring check is far cheaper than a regex.
        replaced = regexp_replace(column, pattern, replacement)
        return when(text.contains(required_char), replaced).otherwise(column)

    with_closing_quotes = replace_if_contains(
        null_to_empty(text), '"', _CLOSING_QUOTE_PATTERN, " '' "
    )
    padded = regexp_replace(with_closing_quotes, _STANDALONE_OR_SPACE_PATTERN, " $1 ")
    with_opening_quotes = replace(padded, lit('"'), lit(" `` "))
    return replace_if_contains(
        lower(with_opening_quotes), "'", _CONTRACTION_PATTERN, " $0"
    )


def word_tokens(text: Column) -> Column:
    """Return the tokens from ``tokenize_to_string`` as an array, which is empty for null."""
    return array_remove(split(tokenize_to_string(text), " "), "")


def remove_words(words: Column, stop_words: Collection[str]) -> Column:
    """Filter out ``stop_words``, preserving order and duplicates."""
    return (
        F.filter(words, lambda word: ~word.isin(*stop_words)) if stop_words else words
    )


def terms(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase terms of two or more alphanumerics or underscores, excluding stop words."""
    return remove_words(
        _extract_all(lower(null_to_empty(text)), _TERM_PATTERN), stop_words
    )


def cloud_words(text: Column) -> Column:
    """Extract lowercase words, keeping inner apostrophes but dropping ``'s`` and bare numbers."""
    return array_remove(
        _extract_all(lower(null_to_empty(text)), _WORD_CLOUD_PATTERN, 1), ""
    )


def adjacent_word_pairs(words: Column) -> Column:
    """Pair each word (``word1``) with the next (``word2``, null for the last word).

    Pass a column reference rather than an expression, as ``words`` is evaluated more than once.
    """
    return arrays_zip(
        words.alias("word1"), F.slice(words, 2, size(words)).alias("word2")
    )


def bigrams(words: Column) -> Column:
    """Join each pair of adjacent words with a space.

    Pass a column reference rather than an expression, as ``words`` is evaluated more than once.
    """
    n_bigrams = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda first, second: concat(first, lit(" "), second),
    )
