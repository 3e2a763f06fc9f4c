"""Extract paper IDs and paper records from raw metadata API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from titlemill.functions.payloads import parse_payload
from titlemill.functions.text import null_to_empty
from titlemill.sources.search_pages import HTTP_OK

ID_PAYLOAD = "struct<data: array<struct<paperId: string>>>"
METADATA_PAYLOAD = """array<struct<
    paperId: string, title: string, abstract: string, venue: string, year: int,
    authors: array<struct<name: string>>, journal: struct<name: string, publisher: string>,
    externalIds: struct<DOI: string>>>"""

PAPER_FIELDS = ("title", "abstract", "authors", "venue", "publisher", "pub_year", "doi")
NOT_AVAILABLE = "N/A"


def _filter_successful_responses(responses: DataFrame, request_type: str) -> DataFrame:
    condition = (col("request_type") == request_type) & (col("http_status") == HTTP_OK)
    return responses.filter(condition)


def extract_paper_ids(responses: DataFrame) -> DataFrame:
    """Return ``run_id``, ``search_query`` and ``paper_id`` for each ID search result."""
    paper_ids = parse_payload(col("body"), ID_PAYLOAD)["payload"]["data"]["paperId"]
    return (
        _filter_successful_responses(responses, "fetch_id")
        .select("run_id", "search_query", explode(paper_ids).alias("paper_id"))
        .filter(col("paper_id") != "")
    )


def _flatten_paper_fields(paper: Column) -> list[Column]:
    def fill_null(text: Column) -> Column:
        return coalesce(text, lit(NOT_AVAILABLE))

    venue = when(paper["venue"] != "", paper["venue"]).otherwise(
        paper["journal"]["name"]
    )
    return [
        fill_null(paper["title"]).alias("title"),
        fill_null(paper["abstract"]).alias("abstract"),
        null_to_empty(array_join(paper["authors"]["name"], "; ")).alias("authors"),
        fill_null(venue).alias("venue"),
        fill_null(paper["journal"]["publisher"]).alias("publisher"),
        paper["year"].alias("pub_year"),
        fill_null(paper["externalIds"]["DOI"]).alias("doi"),
    ]


def parse_paper_responses(responses: DataFrame) -> DataFrame:
    """Return ``run_id``, ``paper_id`` and an ``answer`` struct for each paper in each response.

    ``answer`` starts with ``fetched_at``, ``response_id`` and ``pos``, so its maximum is the
    latest record. The flattened ``PAPER_FIELDS`` follow.
    """
    papers = parse_payload(col("body"), METADATA_PAYLOAD)["payload"]
    record = struct(
        "fetched_at", "response_id", "pos", *_flatten_paper_fields(col("paper"))
    )
    return (
        _filter_successful_responses(responses, "fetch_metadata")
        .select(
            "run_id",
            "response_id",
            "fetched_at",
            posexplode(papers).alias("pos", "paper"),
        )
        .filter(col("paper.paperId") != "")
        .select(
            "run_id", col("paper.paperId").alias("paper_id"), record.alias("answer")
        )
    )


def check_json_validity(responses: DataFrame) -> DataFrame:
    """Return each HTTP 200 response with a ``readable`` flag, true if its body is valid JSON."""
    is_valid_json = parse_payload(col("body"), "boolean")["readable"].isNotNull()
    return responses.filter(col("http_status") == HTTP_OK).select(
        "response_id",
        "run_id",
        "request_type",
        "fetched_at",
        is_valid_json.alias("readable"),
    )
