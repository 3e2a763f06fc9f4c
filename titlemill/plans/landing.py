"""Ingestion jobs that create the input tables for all other jobs.

Each writes tables to ``output_dir``, which downstream jobs use as their ``data_dir``. Existing
tables are never overwritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from titlemill.functions.tokens import split_on_whitespace
from titlemill.operators.lexicon import LANGUAGE_CODES
from titlemill.operators.ordering import with_rank
from titlemill.operators.tfidf import MAX_FEATURES
from titlemill.operators.word_vectors import fit_lsa_word_vectors
from titlemill.plans.corpora import METADATA, TITLES, Cleaning
from titlemill.plans.csv_files import read_csv_input
from titlemill.runtime import run_concurrently, materialize, resolve_output_folder
from titlemill.sources import csv_text, dictionaries, files, search_pages
from titlemill.sources.tables import create_table, table_path

__all__ = [
    "land_csv_corpus",
    "land_result_pages",
    "land_word_lists",
    "learn_token_vectors",
]

logger = logging.getLogger(__name__)


def land_csv_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest CSV files into the ``raw_titles`` and ``raw_metadata`` tables.

    Files with any optional column are treated as paper metadata, and the rest as search hits.
    Returns each record's target ``corpus`` and its ``source_id``, a global sequence number.

    The ``csv_rejects`` table gives the reason for every rejected file and record.
    """
    input_files = read_csv_input(spark, data_dir, csv_path)
    raw_records = materialize(csv_text.split_files(input_files, "landed_at"))
    optional_columns = csv_text.OPTIONAL_COLUMNS
    has_metadata = size(csv_text.missing_headers(optional_columns)) < len(
        optional_columns
    )
    corpus = when(has_metadata, METADATA.name).otherwise(TITLES.name)
    records = (
        csv_text.to_typed_records(raw_records)
        .withColumn("corpus", corpus)
        .drop("header")
    )
    numbered_df = with_rank(records, [], ["file_id", "rec_no"], "source_id")
    output_df = numbered_df.withColumns(
        {
            TITLES.key: col("source_id"),
            METADATA.key: col("source_id"),
            "run_id": col("file_id"),
            "search_query": col("file_name"),
            "saved_at": col("landed_at"),
        }
    )
    folder = resolve_output_folder(spark, output_dir, "tables")
    run_concurrently(
        spark,
        lambda: create_table(
            output_df.filter(col("corpus") == TITLES.name), folder, TITLES.table
        ),
        lambda: create_table(
            output_df.filter(col("corpus") == METADATA.name), folder, METADATA.table
        ),
        lambda: csv_text.get_rejected_records(raw_records).write.parquet(
            table_path(folder, "csv_rejects")
        ),
    )
    return numbered_df.select("corpus", "source_id", "file_id", "rec_no", "title")


def land_result_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of saved ``.html`` and ``.json`` search pages into ``result_pages``."""
    pages = search_pages.read_saved_pages(spark, data_dir)
    return create_table(
        pages, resolve_output_folder(spark, output_dir, "tables"), "result_pages"
    )


def land_word_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``word_lists`` from Spark's stop words and the WordNet files in ``data_dir``.

    Without WordNet's ``index.noun``, only stop words are loaded and cleaning skips lemmatization.
    """
    word_lists = dictionaries.load_default_stop_words(spark, LANGUAGE_CODES)
    if files.exists(spark, f"{data_dir}/{dictionaries.NOUN_INDEX}"):
        word_lists = word_lists.unionByName(
            dictionaries.read_wordnet_nouns(spark, data_dir)
        )
    else:
        logger.warning(
            "No %s in %s: words will keep their form", dictionaries.NOUN_INDEX, data_dir
        )
    return create_table(
        word_lists, resolve_output_folder(spark, output_dir, "tables"), "word_lists"
    )


def learn_token_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_features: int = MAX_FEATURES,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Train ``token_vectors`` on the search hits, for use when pretrained vectors are unavailable.

    Every token with a letter or digit gets a vector. LSA components are fitted on the cleaned
    titles using the ``max_features`` most frequent words, then all words are projected onto them.
    """
    cleaned = cleaning.open(spark, data_dir, TITLES.table).titles(TITLES)
    tokens = split_on_whitespace(col("cleaned_title"))
    words = F.filter(tokens, lambda token: token.rlike(r"[\p{L}\p{N}]"))
    vectors = fit_lsa_word_vectors(
        materialize(cleaned.select(words.alias("terms"))), max_features
    )
    return create_table(
        vectors, resolve_output_folder(spark, output_dir, "tables"), "token_vectors"
    )
