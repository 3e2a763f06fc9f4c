"""Jobs that plan collection runs and parse their raw responses into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, unix_seconds, when

from titlemill.operators import collection
from titlemill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    repartition_across_cores,
)
from titlemill.sources import api_answers, search_pages
from titlemill.sources.formats import write_csv, write_table
from titlemill.sources.html_results import ResultSelectors
from titlemill.sources.search_pages import HIT_FIELDS, HTTP_OK
from titlemill.sources.tables import read_table, read_tables
from titlemill.tracking import Experiment

__all__ = [
    "collect_html_titles",
    "collect_json_titles",
    "collect_paper_metadata",
    "page_outcomes",
    "page_plan",
    "pages_to_resume",
    "paper_id_batches",
    "paper_id_union",
    "query_list",
    "unresolved_paper_ids",
]

EXCERPT_LENGTH = 500


def _read_successful_pages(
    spark: SparkSession, data_dir: str, body_format: str
) -> DataFrame:
    pages = repartition_across_cores(
        read_table(spark, data_dir, "result_pages"), "page_id"
    )
    return pages.filter(
        (col("body_format") == body_format) & (col("http_status") == HTTP_OK)
    )


def _save_titles(
    pages: DataFrame, folder: str, report_name: str, report: DataFrame
) -> DataFrame:
    records = search_pages.explode_hits(pages, "run_id")
    run_concurrently(
        pages.sparkSession,
        lambda: write_csv(records.select(*HIT_FIELDS), f"{folder}/titles"),
        lambda: write_table(report, f"{folder}/{report_name}"),
    )
    return records


def collect_html_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: ResultSelectors = ResultSelectors(),
) -> DataFrame:
    """Extract the title, byline and link from raw HTML search pages.

    Returns one row per result that has a title, with its position ``pos`` on the page. Only pages
    with status 200 are read, and results from pages fetched more than once are not deduplicated.

    Writes the CSV folder ``titles``, and ``empty_pages`` with the start of each body that produced
    no records, to help distinguish a blocked request from a layout change.
    """
    folder = resolve_output_folder(spark, output_dir, "html_titles")
    parsed_df = search_pages.with_html_hits(
        _read_successful_pages(spark, data_dir, "html"), layout
    )
    is_empty = search_pages.hit_count() == 0
    excerpt = when(is_empty, substring("body", 1, EXCERPT_LENGTH)).alias("body_start")
    pages = materialize(parsed_df.select("page_id", "run_id", "hits", excerpt))
    return _save_titles(
        pages, folder, "empty_pages", pages.filter(is_empty).drop("hits")
    )


def collect_json_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the title, byline and link from raw JSON search responses.

    Returns one row per result, with its position ``pos`` on the page. Unlike the HTML job, this
    keeps results that have no title.

    Writes the CSV folder ``titles``, and ``unreadable_pages`` for bodies that are not valid JSON.
    """
    folder = resolve_output_folder(spark, output_dir, "json_titles")
    parsed_df = search_pages.with_json_hits(
        _read_successful_pages(spark, data_dir, "json")
    )
    pages = materialize(parsed_df.select("page_id", "run_id", "hits", "readable"))
    malformed_df = pages.filter(~col("readable")).select("page_id", "run_id")
    return _save_titles(pages, folder, "unreadable_pages", malformed_df)


def _read_requested_ids_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs, responses = read_tables(spark, data_dir, "collect_runs", "api_responses")
    requested_ids = collection.select_ids_to_fetch(
        api_answers.extract_paper_ids(responses), runs
    )
    return requested_ids, repartition_across_cores(responses, "response_id")


def read_fetched_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened record for every paper that a run requested and received metadata for."""
    requested_ids, responses = _read_requested_ids_and_responses(spark, data_dir)
    return collection.get_fetched_papers(
        requested_ids, api_answers.parse_paper_responses(responses)
    )


def collect_paper_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each run's paper ids to its metadata responses and save flattened paper records.

    Returns one row per run and paper, from the latest response. Text fields missing from the
    response default to ``N/A``.

    Writes the CSV folder ``papers`` (skipped if empty) and ``unreadable_responses``. Logs the
    number of papers saved and the timestamp of the latest valid response.
    """
    folder = resolve_output_folder(spark, output_dir, "paper_metadata")
    _, responses = read_tables(spark, data_dir, "collect_runs", "api_responses")
    with Experiment.start(spark, folder, "collection").run("collect_metadata") as run:

        def save_papers() -> DataFrame:
            papers = materialize(read_fetched_papers(spark, data_dir))
            n_papers = papers.count()
            if n_papers:
                write_csv(
                    papers.select(*api_answers.PAPER_FIELDS), run.artifact("papers")
                )
            run.metrics(papers_saved=n_papers)
            return papers

        def audit_responses() -> None:
            validated_df = materialize(
                api_answers.check_json_validity(
                    repartition_across_cores(responses, "response_id")
                )
            )
            malformed_df = validated_df.filter(~col("readable")).drop("readable")
            write_table(malformed_df, run.artifact("unreadable_responses"))
            last_success_ts = (
                validated_df.filter("readable")
                .agg(unix_seconds(F.max("fetched_at")))
                .first()[0]
            )
            run.metrics(last_success_unixtime=last_success_ts)

        return run_concurrently(spark, save_papers, audit_responses)[0]


def query_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each metadata run's query argument into individual search queries.

    Multiline arguments are split on newlines, and single-line arguments on commas.
    Returns each run's trimmed, non-empty queries with their position ``pos``.
    """
    return collection.split_queries(read_table(spark, data_dir, "collect_runs"))


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages that each title run has to request.

    Returns one row per run and ``page_no``, with the offset of the page's first result and the
    query string for its URL. A run without settings requests 50 pages of the default query.
    """
    return collection.plan_pages(read_table(spark, data_dir, "collect_runs"))


def pages_to_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the planned pages that interrupted or blocked runs still have to fetch.

    A page is pending until an attempt returns a body with status 200. Returns each pending page
    with its attempt count and the status and time of the last attempt, which distinguish blocked
    pages from pages that were never requested.
    """
    return collection.find_pending_pages(
        *read_tables(spark, data_dir, "collect_runs", "result_pages")
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched page as a success or, if it has no records, a failure with a reason.

    Returns one row per fetched page. The failure ``reason`` is ``no_response``, ``http_error``,
    ``no_body``, ``bad_json`` or ``no_records``; the last often indicates a blocked request or a
    layout change.
    """
    return search_pages.get_page_outcomes(
        repartition_across_cores(read_table(spark, data_dir, "result_pages"), "page_id")
    )


def paper_id_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paper ids across a run's queries, applying the run's id limit to each query.

    Query results overlap, and each paper should be requested only once. A query over the limit
    keeps its smallest ids, so the selection is deterministic. Returns each run's ids with
    ``n_queries``, the number of queries that kept each id.
    """
    return _read_requested_ids_and_responses(spark, data_dir)[0]


def paper_id_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = collection.IDS_PER_REQUEST
) -> DataFrame:
    """Batch the paper ids from all runs into metadata requests.

    Returns one row per batch, numbered from 0, with its sorted ``paper_ids``. Each id is in exactly
    one batch, and only the last batch may be smaller than ``batch_size``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return collection.build_request_batches(
        api_answers.extract_paper_ids(responses), batch_size
    )


def unresolved_paper_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that a run selected but received no metadata for, so they can be retried.

    Returns one row per run and id. If ``answered_elsewhere`` is true, another run already fetched
    the paper and the request can be skipped.
    """
    requested_ids, responses = _read_requested_ids_and_responses(spark, data_dir)
    return collection.find_unfetched_ids(
        requested_ids, api_answers.parse_paper_responses(responses)
    )
