"""Stop words and noun lemmas from a ``word_lists`` table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from titlemill.runtime import collect_bounded

MAX_STOP_WORDS = 100_000
LANGUAGE_CODES = {"english": "en", "french": "fr", "german": "de", "spanish": "es"}

# English noun suffixes, as (plural, singular) pairs.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

_STOP_PREFIX = "stop_"


def collect_stop_words(word_lists_df: DataFrame) -> dict[str, list[str]]:
    """Return sorted stop word lists, keyed by language code."""
    stop_words_df = word_lists_df.filter(col("list_name").startswith(_STOP_PREFIX))
    entries = collect_bounded(
        stop_words_df.select("list_name", "word"), MAX_STOP_WORDS, "stop words"
    )
    words_by_language = defaultdict(set)
    for entry in entries.to_pylist():
        words_by_language[entry["list_name"].removeprefix(_STOP_PREFIX)].add(
            entry["word"]
        )
    return {code: sorted(words_by_language[code]) for code in sorted(words_by_language)}


def stop_words(word_lists_df: DataFrame, language: str = "english") -> list[str]:
    """Return the stop words for a language, given by name or code.

    Raise ``ValueError`` if the language is in neither ``LANGUAGE_CODES`` nor the table, since it
    is most likely a typo.
    """
    words_by_language = collect_stop_words(word_lists_df)
    code = LANGUAGE_CODES.get(language.lower(), language)
    if code not in words_by_language and code not in LANGUAGE_CODES.values():
        raise ValueError(
            f"No stop words for {language!r}; there are lists for {list(words_by_language)}."
        )
    return words_by_language.get(code, [])


def build_lemma_table(word_lists_df: DataFrame) -> DataFrame:
    """Build a lookup table from ``token`` to noun ``lemma``, omitting unchanged tokens.

    A token's candidates are itself and its irregular base forms or, if it has none, its singular
    forms under ``NOUN_SUFFIX_RULES``. The lemma is the shortest candidate that is a dictionary noun;
    ties prefer the token itself, then code point order. The rules are applied in reverse to the
    nouns, so the table depends only on the dictionary and does not grow with the corpus.
    """
    word = col("word")
    list_name = col("list_name")
    nouns_df = word_lists_df.filter(list_name == "noun").select(word.alias("lemma"))
    irregular_df = word_lists_df.filter(list_name == "irregular").select(
        word.alias("token"), col("base_form").alias("lemma")
    )
    token, lemma = col("token"), col("lemma")
    plurals = [
        when(
            lemma.endswith(singular),
            concat(left(lemma, length(lemma) - len(singular)), lit(plural)),
        )
        for plural, singular in NOUN_SUFFIX_RULES
    ]
    regular_df = nouns_df.select(explode(array(*plurals)).alias("token"), "lemma")
    candidates_df = (
        nouns_df.select(lemma.alias("token"), "lemma")
        .unionByName(
            regular_df.filter(token.isNotNull()).join(
                irregular_df, "token", "left_anti"
            )
        )
        .unionByName(irregular_df.join(nouns_df, "lemma", "left_semi"))
    )
    sort_key = struct(length(lemma), lemma != token, lemma)
    lemmas_df = candidates_df.groupBy("token").agg(
        F.min(sort_key)["lemma"].alias("lemma")
    )
    return lemmas_df.filter(lemma != token)


def with_lemma(tokens_df: DataFrame, lemmas_df: DataFrame) -> DataFrame:
    """Add each ``token``'s ``lemma`` from ``build_lemma_table`` output, defaulting to the token."""
    return tokens_df.join(lemmas_df, "token", "left").withColumn(
        "lemma", coalesce("lemma", "token")
    )
