"""Collocation detection and word-cloud weights based on bigram counts."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    ln,
    regexp_replace,
    stack,
    transform,
    try_divide,
    when,
)

from titlemill.functions import tokens
from titlemill.operators.joins import fits_broadcast, lookup
from titlemill.runtime import materialize

MIN_SCORE = 30.0
CLOUD_ENTRIES = 200

_MIN_PROBABILITY = 1e-10


def count_bigrams(
    texts: DataFrame, column: str, stop_words: Collection[str]
) -> DataFrame:
    """Return the count ``n`` of each (``word1``, ``word2``) bigram, excluding stop words.

    ``word2`` is null when ``word1`` precedes a stop word or ends the text, so word counts can be
    derived from the same table.
    """
    words = tokens.cloud_words(col(column))
    if stop_words:
        words = transform(words, lambda word: when(~word.isin(*stop_words), word))
    bigrams = texts.select(words.alias("words")).select(
        inline(tokens.adjacent_word_pairs(col("words")))
    )
    grouped = bigrams.filter(col("word1").isNotNull()).groupBy("word1", "word2")
    return materialize(grouped.agg(count("*").alias("n")))


def _word_counts(bigram_counts: DataFrame, *, fold_plurals: bool) -> DataFrame:
    """Return each ``word`` with its normalised ``form`` and that form's count ``n``.

    With ``fold_plurals``, a word ending in a single ``s`` maps to its singular if that also occurs.
    """
    word_counts = bigram_counts.groupBy(col("word1").alias("word")).agg(
        F.sum("n").alias("n")
    )
    form, n = col("word"), col("n")
    if fold_plurals:
        stem_window = Window.partitionBy(regexp_replace("word", r"(?<!s)s\z", ""))
        form = F.min(form).over(stem_window)
        n = F.sum(n).over(stem_window)
    return materialize(word_counts.select("word", form.alias("form"), n.alias("n")))


def _form_counts(word_counts: DataFrame) -> DataFrame:
    return word_counts.filter(col("word") == col("form")).select("form", "n")


def _join_form_counts(bigram_counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Join each bigram to its normalised forms (``form1``, ``form2``) and their counts."""
    bigrams = bigram_counts.filter(col("word2").isNotNull())
    join = partial(lookup, is_small=fits_broadcast(word_counts))
    bigrams = join(
        bigrams, word_counts.toDF("word1", "form1", "n1"), "word1", row_id="word2"
    )
    return join(
        bigrams, word_counts.toDF("word2", "form2", "n2"), "word2", row_id="word1"
    )


def _log_likelihood(successes: Column, trials: Column, p: Column) -> Column:
    min_p = lit(_MIN_PROBABILITY)
    failures = trials - successes
    return successes * ln(greatest(p, min_p)) + failures * ln(greatest(1 - p, min_p))


def _likelihood_ratio(
    n_bigram: Column, n_word1: Column, n_word2: Column, total: Column
) -> Column:
    """Compute Dunning's log-likelihood ratio for the association between two words."""
    samples = ((n_bigram, n_word1), (n_word2 - n_bigram, total - n_word1))
    independent_ll = sum(_log_likelihood(k, n, n_word2 / total) for k, n in samples)
    dependent_ll = sum(_log_likelihood(k, n, try_divide(k, n)) for k, n in samples)
    is_degenerate = (n_word1 == total) | (n_word2 == total)
    return when(is_degenerate, 0.0).otherwise(2 * (dependent_ll - independent_ll))


def _filter_significant_bigrams(
    bigrams: DataFrame, word_counts: DataFrame, min_score: float
) -> DataFrame:
    total = lit(_form_counts(word_counts).agg(F.sum("n")).first()[0])
    score = _likelihood_ratio(col("n"), col("n1"), col("n2"), total)
    return bigrams.withColumn("score", score).filter(col("score") > min_score)


def find_collocations(
    bigram_counts: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the bigrams whose log-likelihood ``score`` exceeds ``min_score``."""
    word_counts = _word_counts(bigram_counts, fold_plurals=False)
    scored = _filter_significant_bigrams(
        _join_form_counts(bigram_counts, word_counts), word_counts, min_score
    )
    return scored.select("word1", "word2", "n", "score")


def compute_word_cloud_weights(
    texts: DataFrame,
    column: str,
    stop_words: Collection[str],
    max_entries: int = CLOUD_ENTRIES,
) -> DataFrame:
    """Return the most frequent words and collocations, with ``weight`` relative to the top count.

    Each collocation's count is subtracted from the counts of its two words.
    """
    bigram_counts = count_bigrams(texts, column, stop_words)
    word_counts = _word_counts(bigram_counts, fold_plurals=True)
    n = col("n")
    by_form = _join_form_counts(bigram_counts, word_counts).groupBy(
        "form1", "form2", "n1", "n2"
    )
    collocations = _filter_significant_bigrams(
        by_form.agg(F.sum(n).alias("n")), word_counts, MIN_SCORE
    )
    phrase = concat_ws(" ", "form1", "form2")
    count_deltas = collocations.select(
        stack(lit(3), phrase, n, "form1", -n, "form2", -n)
    )
    counts = _form_counts(word_counts).union(count_deltas).toDF("entry", "n")
    totals = counts.groupBy("entry").agg(F.sum(n).alias("n")).filter(n > 0)
    top_entries = totals.orderBy(n.desc(), "entry").limit(max_entries)
    return top_entries.withColumn("weight", n / F.max(n).over(Window.partitionBy()))
