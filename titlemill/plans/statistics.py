"""Corpus statistics jobs: sizes, duplicates, overlaps, authors, terms and collocations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode_outer, lit

from titlemill.functions.text import word_count
from titlemill.functions.tokens import bigrams
from titlemill.operators import collocations, lexicon, profiles, term_counts
from titlemill.operators.cleaning import with_missing_as_null
from titlemill.plans.corpora import CORPORA, METADATA, TITLES, Cleaning, Corpus
from titlemill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    repartition_across_cores,
)
from titlemill.sources.formats import write_table
from titlemill.sources.tables import read_table, read_tables, require_tables

__all__ = [
    "approx_corpus_profile",
    "approx_frequent_terms",
    "author_paper_counts",
    "combined_corpus",
    "content_ngrams",
    "corpus_profile",
    "duplicate_titles",
    "match_titles_to_metadata",
    "query_yield",
    "term_frequency",
    "title_collocations",
    "token_length_stats",
    "word_cloud_weights",
]

COMBINED_COLUMNS = (
    "corpus",
    "source_id",
    "title",
    "authors",
    "abstract",
    "venue",
    "pub_year",
    "doi",
    "link",
    "saved_at",
)


def _union_corpus_results(
    spark: SparkSession, describe: Callable[[Corpus], DataFrame]
) -> DataFrame:
    """Run ``describe`` on both corpora and union the results with a leading ``corpus`` column."""
    results = run_concurrently(
        spark, *(partial(describe, corpus) for corpus in CORPORA)
    )
    tagged_results = (
        result.select(lit(corpus.name).alias("corpus"), "*")
        for corpus, result in zip(CORPORA, results)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_results
    )


def corpus_profile(
    spark: SparkSession, data_dir: str, *, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute the row count, distinct title and author list counts, and mean title length.

    Returns one row per cleaned corpus. The counts are exact; the difference between ``n_rows``
    and ``n_titles`` is the number of rows with a duplicate or missing title.
    """
    cleaned_corpora = cleaning.open(spark, data_dir, TITLES.table, METADATA.table)
    return _union_corpus_results(
        spark, lambda corpus: profiles.profile(cleaned_corpora.table(corpus))
    )


def word_cloud_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: int = collocations.CLOUD_ENTRIES,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Compute the word and bigram weights for each corpus's word cloud.

    Plurals count towards their singular form, and each collocation becomes a single entry.
    Returns each corpus's most frequent ``entries``, with ``weight`` scaled to a maximum of 1.
    """
    cleaned_corpora = cleaning.open(spark, data_dir, TITLES.table, METADATA.table)

    def compute_weights(corpus: Corpus) -> DataFrame:
        titles = cleaned_corpora.titles(corpus)
        stop_words = cleaned_corpora.cleaner.stop_words
        return collocations.compute_word_cloud_weights(
            titles, "cleaned_title", stop_words, entries
        )

    return _union_corpus_results(spark, compute_weights)


def token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile encoder input: token counts, padding overhead and out-of-vocabulary rate.

    Returns one row per corpus. ``padding_share`` is the fraction of encoder work wasted by padding
    to the longest title, and ``unknown_share`` is the fraction of tokens that the encoder has no
    vector for.
    """
    *_, token_vectors = read_tables(
        spark, data_dir, TITLES.table, METADATA.table, "token_vectors"
    )
    return _union_corpus_results(
        spark,
        lambda corpus: profiles.encoder_input_sizes(
            corpus.read(spark, data_dir), token_vectors
        ),
    )


def combined_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both corpora into a common schema without deduplicating.

    Returns every row of both, keyed by ``corpus`` and ``source_id``, with missing values as null.

    Writes the table ``combined``, partitioned by corpus so that either can be read alone.
    """
    require_tables(spark, data_dir, TITLES.table, METADATA.table)

    def read_normalized(corpus: Corpus) -> DataFrame:
        raw = read_table(spark, data_dir, corpus.table)
        return with_missing_as_null(raw.withColumnRenamed(corpus.key, "source_id"))

    combined = _union_corpus_results(spark, read_normalized).select(*COMBINED_COLUMNS)
    folder = resolve_output_folder(spark, output_dir, "combined_corpus")
    return write_table(combined, f"{folder}/combined", "corpus")


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct titles and bylines, and cumulative distinct titles, using sketches.

    Returns one row per UTC day on which hits were saved, with estimates that are usually within 2%.
    When ``n_titles_so_far`` levels off, further collection adds few new titles.
    """
    return profiles.daily_distinct_estimates(read_table(spark, data_dir, TITLES.table))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate titles, ignoring case and whitespace differences.

    Returns one row per duplicated title, with its hit, spelling and run counts and its first hit.
    The corpus is not deduplicated, because the models count duplicates.
    """
    return profiles.find_duplicate_titles(TITLES.read(spark, data_dir))


def query_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search query's results and the titles that no other query returned.

    Returns one row per query. A query with few ``n_exclusive`` titles can be dropped from the next
    collection run with little loss of coverage.
    """
    return profiles.yield_per_query(TITLES.read(spark, data_dir))


def match_titles_to_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to the latest paper with the same title to measure corpus overlap.

    Titles match if they differ only in case and whitespace. Returns every hit with its
    ``n_matches`` and, if matched, the latest paper's ``record_id`` and ``doi``.
    """
    hits, papers = read_tables(spark, data_dir, TITLES.table, METADATA.table)
    return profiles.match_by_title(repartition_across_cores(hits, TITLES.key), papers)


def author_paper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split author lists into names and aggregate paper counts and years per name.

    Returns one row per spelling of a name, with its paper count, first-author count and first and
    last year. Authors who share a name are not disambiguated.
    """
    return profiles.papers_per_author(METADATA.read(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title term's frequency, document frequency and share of all occurrences.

    Returns one row per term, excluding stop words and with no minimum frequency: ``n`` occurrences
    in ``n_titles`` hits.
    """
    counts = materialize(term_counts.count_terms(TITLES.terms(spark, data_dir)))
    share = col("n") / counts.agg(F.sum("n")).scalar()
    return counts.select("term", "n", col("df").alias("n_titles"), share.alias("share"))


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    tolerance: float = 0.0002,
) -> DataFrame:
    """Find the frequent title terms with a bounded error, without counting the long tail.

    Returns every term with at least ``min_share`` of all ``n_total`` occurrences. ``n_estimate``
    overestimates by at most ``tolerance`` of that total, so terms just below the threshold may
    also appear.
    """
    occurrences = TITLES.terms(spark, data_dir).select(
        explode_outer("terms").alias("term")
    )
    return term_counts.frequent_terms(occurrences.dropna(), min_share, tolerance)


def content_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in titles and abstracts, which are used to describe topics.

    Bigrams are formed after stop word removal. Returns one row per ``ngram``, with no minimum
    frequency, giving its occurrence count ``n`` and document frequency ``n_papers``.
    """
    unigrams = col("terms")
    ngrams = METADATA.terms(spark, data_dir).select(
        concat(unigrams, bigrams(unigrams)).alias("ngrams")
    )
    return term_counts.count_terms(ngrams, "ngrams").select(
        col("term").alias("ngram"),
        word_count(col("term")).alias("n_words"),
        "n",
        col("df").alias("n_papers"),
    )


def title_collocations(
    spark: SparkSession, data_dir: str, *, min_score: float = collocations.MIN_SCORE
) -> DataFrame:
    """Find collocations: bigrams whose frequency in titles deviates strongly from chance.

    Returns the bigrams whose log-likelihood ``score`` is above ``min_score``. These are the
    phrases that a word cloud treats as single entries.
    """
    hits, word_lists = read_tables(spark, data_dir, TITLES.table, "word_lists")
    bigram_counts = collocations.count_bigrams(
        repartition_across_cores(hits, TITLES.key),
        "title",
        lexicon.stop_words(word_lists),
    )
    return collocations.find_collocations(bigram_counts, min_score)
