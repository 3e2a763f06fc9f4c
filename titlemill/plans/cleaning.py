"""Jobs that tokenise and clean titles, abstracts, bylines and long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    size,
)

from titlemill.functions.missing import null_if_missing
from titlemill.functions.payloads import to_json_record
from titlemill.functions.text import (
    parse_byline,
    clean_byline,
    content,
    normalise_whitespace,
)
from titlemill.functions.tokens import terms, word_tokens
from titlemill.operators import lexicon
from titlemill.operators.cleaning import clean_papers, remove_stop_words_by_language
from titlemill.plans.corpora import METADATA, TITLES, Cleaning, Corpus
from titlemill.runtime import resolve_output_folder, repartition_across_cores
from titlemill.sources.formats import HEADERS, write_csv, write_table
from titlemill.sources.tables import read_with_inferred_schema, read_tables, table_path

__all__ = [
    "byline_fields",
    "clean_authors",
    "clean_metadata",
    "clean_text_by_language",
    "clean_titles",
    "title_records_json",
    "title_tokens",
    "token_lemmas",
]


def _clean_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    corpus: Corpus,
    language: str,
) -> DataFrame:
    cleaner = Cleaning(language).open(spark, data_dir, corpus.table).cleaner
    raw_df = repartition_across_cores(
        read_with_inferred_schema(spark, data_dir, corpus.table), corpus.key
    )
    cleaned_df = clean_papers(raw_df, [corpus.key], cleaner)
    folder = resolve_output_folder(spark, output_dir, f"clean_{corpus.name}")
    saved_df = write_table(cleaned_df, table_path(folder, corpus.cleaned_table))
    write_csv(saved_df, f"{folder}/{corpus.cleaned_table}", quote_all=True)
    return saved_df


def clean_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    language: str = "english",
) -> DataFrame:
    """Clean the titles and bylines of all search hits.

    Titles are lowercased, tokenised and lemmatised; stop words and punctuation tokens are removed.
    Returns every hit with its raw and cleaned text; cleaned text is never null.

    Writes ``titles_cleaned`` twice: as a fully quoted CSV folder, and as a table that downstream
    jobs read when their ``cleaned_dir`` is set to this ``output_dir``.
    """
    return _clean_corpus(spark, data_dir, output_dir, TITLES, language)


def clean_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    language: str = "english",
) -> DataFrame:
    """Clean the titles, abstracts and author lists of all papers, passing other columns through.

    Abstracts are cleaned like titles. Returns every paper, with missing-value markers replaced by
    null and the year parsed as a number.

    Writes ``metadata_cleaned`` twice: as a fully quoted CSV folder, and as a table that downstream
    jobs read when their ``cleaned_dir`` is set to this ``output_dir``. Optional columns missing
    from the input are skipped.
    """
    return _clean_corpus(spark, data_dir, output_dir, METADATA, language)


def title_records_json(
    spark: SparkSession, data_dir: str, *, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Serialise each cleaned search hit as a JSON record that a service can return.

    Returns each hit's ``record`` with the keys Title, Authors, CleanedTitle and CleanedAuthors.
    Empty values are JSON null, so all records have the same keys.
    """
    cleaned_df = cleaning.open(spark, data_dir, TITLES.table).table(TITLES)
    fields = {
        HEADERS[name]: col(name) for name in cleaned_df.columns if name != TITLES.key
    }
    return cleaned_df.select(TITLES.key, to_json_record(fields).alias("record"))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every title into the word and punctuation tokens that the cleaner takes as input.

    Returns one row per hit and lowercase ``token``, with its position ``pos``. Useful for debugging
    how a title was cleaned.
    """
    tokens = posexplode(word_tokens(col("title"))).alias("pos", "token")
    return TITLES.read(spark, data_dir).select(TITLES.key, tokens)


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct word in the papers to its noun lemma and count its occurrences.

    Returns one row per ``token``. If the dictionary has no ``lemma`` for a word, the word itself is
    used, so frequent plurals that stay unchanged indicate gaps in the dictionary.
    """
    papers, word_lists = read_tables(spark, data_dir, METADATA.table, "word_lists")
    tokens = explode(terms(content(col("title"), col("abstract")))).alias("token")
    token_counts = (
        repartition_across_cores(papers, METADATA.key)
        .select(tokens)
        .groupBy("token")
        .count()
    )
    lemmas = lexicon.with_lemma(token_counts, lexicon.build_lemma_table(word_lists))
    return lemmas.select("token", "lemma", col("count").alias("n"))


def clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the venue and host from bylines using both the default and the strict rule.

    Returns both forms for every hit. ``cleaned`` truncates at any hyphen, as the cleaning jobs do;
    ``cleaned_strict`` truncates only at a hyphen after whitespace, preserving hyphenated names.
    """
    byline = null_if_missing(col("authors"))
    return TITLES.read(spark, data_dir).select(
        TITLES.key,
        clean_byline(byline).alias("cleaned"),
        clean_byline(byline, strict=True).alias("cleaned_strict"),
    )


def byline_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each byline into authors, venue, year and host, so hits can be compared with papers.

    Returns one row per hit, with null for fields missing from its byline. ``more_authors`` is true
    if the search page truncated the author list.
    """
    byline = normalise_whitespace(null_if_missing(col("authors"))).alias("byline")
    bylines = TITLES.read(spark, data_dir).select(TITLES.key, byline)
    return bylines.withColumns(parse_byline(col("byline"))).drop("byline")


def clean_text_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise full documents and remove stop words based on each document's language.

    Returns each document's ``cleaned`` text and its token counts before and after filtering. A null
    language defaults to English. Tokens are not lemmatised because the dictionary is English-only.
    """
    documents, word_lists = read_tables(spark, data_dir, "documents", "word_lists")
    tokenised_df = repartition_across_cores(documents, "doc_id").select(
        "doc_id",
        coalesce("lang", lit("en")).alias("lang"),
        word_tokens(col("text")).alias("tokens"),
    )
    stop_words_by_language = lexicon.collect_stop_words(word_lists)
    filtered_tokens = remove_stop_words_by_language(
        col("tokens"), col("lang"), stop_words_by_language
    )
    return tokenised_df.withColumn("kept", filtered_tokens).select(
        "doc_id",
        size("tokens").alias("n_tokens"),
        size("kept").alias("n_kept"),
        array_join("kept", " ").alias("cleaned"),
    )
