"""Streaming jobs that extract, clean, merge and label incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from titlemill.functions.text import content, has_title, null_to_empty, title_key
from titlemill.functions.tokens import terms
from titlemill.operators.centroids import CentroidModel, compute_centroids
from titlemill.operators.cleaning import add_cleaned, with_missing_as_null
from titlemill.operators.encoders import word_vector_encoder
from titlemill.plans.corpora import METADATA, TITLES, Cleaning
from titlemill.runtime import (
    run_concurrently,
    resolve_output_folder,
    repartition_across_cores,
)
from titlemill.sources import api_answers, files, search_pages
from titlemill.sources.tables import read_tables
from titlemill.streaming import tables
from titlemill.streaming.sinks import Pace, append_to_table

__all__ = [
    "stream_clean_metadata",
    "stream_collect_titles",
    "stream_distinct_titles",
    "stream_paper_catalog",
    "stream_title_topics",
]

ENCODER_BATCH_SIZE = 256


def stream_collect_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Extract title records from incoming HTML and JSON pages into the ``titles`` table.

    Returns the table: one row per page and ``pos``, with the page's run, query and fetch time.
    Unparseable pages produce no rows and do not fail the stream.
    """

    def extract_titles(pages: DataFrame) -> DataFrame:
        parsed_df = search_pages.with_hits(repartition_across_cores(pages, "page_id"))
        return search_pages.explode_hits(
            parsed_df, "run_id", "search_query", "fetched_at"
        )

    path = f"{resolve_output_folder(spark, output_dir, 'collect_titles')}/titles"
    return append_to_table(
        pace.read(spark, data_dir, "result_pages"), extract_titles, path, pace
    )


def stream_distinct_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate search hits into the ``hits`` table, with counts and first/last seen times.

    Counts accumulate in the table itself, so the stream needs no separate state store.

    Returns the table. Two hits are duplicates if their bylines are equal and their titles differ
    only in case and whitespace. Hits without a title are skipped.
    """

    def aggregate_hits(hits: DataFrame) -> DataFrame:
        title = col("title")
        byline = null_to_empty(col("authors"))
        return (
            hits.filter(has_title(title))
            .groupBy(title_key(title).alias("title_key"), byline.alias("byline"))
            .agg(
                count("*").alias("n_seen"),
                F.min("row_id").alias("first_row_id"),
                F.min("saved_at").alias("first_saved_at"),
                F.max("saved_at").alias("last_saved_at"),
            )
        )

    stream_df = pace.read(spark, data_dir, TITLES.table).drop(
        "run_id", "search_query", "link"
    )
    job_dir = resolve_output_folder(spark, output_dir, "distinct_titles")
    return tables.HITS.keep_current(job_dir, stream_df, pace, aggregate_hits)


def stream_clean_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    language: str = "english",
) -> DataFrame:
    """Clean new papers and append them to the ``cleaned`` table, leaving existing rows unchanged.

    Returns the table: each paper's cleaned title, authors and abstract, and the ``content`` used
    as topic model input.
    """
    cleaner = Cleaning(language).open(spark, data_dir, METADATA.table).cleaner

    def clean_papers(papers: DataFrame) -> DataFrame:
        normalized_df = with_missing_as_null(
            repartition_across_cores(papers, METADATA.key)
        )
        return add_cleaned(normalized_df, [METADATA.key], cleaner).select(
            METADATA.key,
            "saved_at",
            "cleaned_title",
            "cleaned_authors",
            "cleaned_abstract",
            content(col("cleaned_title"), col("cleaned_abstract")).alias("content"),
        )

    path = f"{resolve_output_folder(spark, output_dir, 'clean_metadata')}/cleaned"
    return append_to_table(
        pace.read(spark, data_dir, METADATA.table), clean_papers, path, pace
    )


def stream_paper_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest record for each paper into the ``catalog`` table.

    A second stream quarantines responses with invalid JSON bodies in ``unreadable_responses``.

    Returns the table: one row per ``paper_id``. A late-arriving older record only increments
    ``n_answers``.
    """
    responses = pace.read(spark, data_dir, "api_responses")

    def get_latest_records(batch_df: DataFrame) -> DataFrame:
        return (
            api_answers.parse_paper_responses(
                repartition_across_cores(batch_df, "response_id")
            )
            .groupBy("paper_id")
            .agg(F.max("answer").alias("newest"), count("*").alias("n_answers"))
            .select("paper_id", "n_answers", "newest.*")
            .drop("pos")
        )

    def get_invalid_responses(batch_df: DataFrame) -> DataFrame:
        return (
            api_answers.check_json_validity(batch_df)
            .filter(~col("readable"))
            .drop("readable")
        )

    job_dir = resolve_output_folder(spark, output_dir, "paper_catalog")
    return run_concurrently(
        spark,
        lambda: tables.CATALOG.keep_current(
            job_dir, responses, pace, get_latest_records
        ),
        lambda: append_to_table(
            responses, get_invalid_responses, f"{job_dir}/unreadable_responses", pace
        ),
    )[0]


def stream_title_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Assign each incoming title to its nearest topic and append to the ``assignments`` table.

    The first run saves the centroids of the labelled papers as ``model``. Restarts reuse that
    model, so assignments are consistent across runs.

    Returns the table: each hit's ``topic`` and ``cosine``. Titles that are below the similarity
    threshold for every centroid, or have no in-vocabulary words, get topic -1.
    """
    _, token_vectors, papers = read_tables(
        spark, data_dir, TITLES.table, "token_vectors", "paper_vectors"
    )
    job_dir = resolve_output_folder(spark, output_dir, "title_topics")

    def load_or_fit_model() -> CentroidModel:
        if not files.exists(spark, f"{job_dir}/model/_SUCCESS"):
            fitted_model = CentroidModel.from_table(
                compute_centroids(papers)
            ).without_zero_centres()
            fitted_model.save(spark, f"{job_dir}/model")
        return CentroidModel.load(spark, f"{job_dir}/model")

    model, encoder = run_concurrently(
        spark,
        load_or_fit_model,
        lambda: word_vector_encoder(token_vectors, unknown_token=None),
    )

    def assign_topics(titles: DataFrame) -> DataFrame:
        words = array_join(terms(col("title")), " ").alias("words")
        text_df = repartition_across_cores(titles, TITLES.key).select(TITLES.key, words)
        encoded_df = encoder.encode(text_df, [TITLES.key], "words", ENCODER_BATCH_SIZE)
        return model.assign(encoded_df, col("embedding")).select(
            TITLES.key, "topic", "cosine"
        )

    titles = pace.read(spark, data_dir, TITLES.table).select(TITLES.key, "title")
    return append_to_table(titles, assign_topics, f"{job_dir}/assignments", pace)
