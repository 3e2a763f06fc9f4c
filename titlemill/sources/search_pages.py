"""Extract title records from raw HTML and JSON search result pages without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from titlemill.functions.payloads import parse_payload
from titlemill.functions.text import null_to_empty
from titlemill.sources import files
from titlemill.sources.html_results import ResultSelectors, extract_hits

HTTP_OK = 200
HIT_FIELDS = ("title", "authors", "link")
SEARCH_PAYLOAD = """struct<organic_results: array<struct<
    title: string, link: string, publication_info: struct<summary: string>>>>"""

_HITS_SCHEMA = "array<struct<title: string, authors: string, link: string>>"


def read_saved_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``.html`` or ``.json`` file in a directory as a run with one successful page."""
    return files.read_whole_text_files(spark, directory, "*.{html,json}").select(
        col("file_id").alias("page_id"),
        col("file_id").alias("run_id"),
        col("file_name").alias("search_query"),
        lit(0).alias("page_no"),
        substring_index("file_name", ".", -1).alias("body_format"),
        lit(HTTP_OK).alias("http_status"),
        col("text").alias("body"),
        col("landed_at").alias("fetched_at"),
    )


def _successful_body(body_format: str) -> Column:
    condition = (col("http_status") == HTTP_OK) & (col("body_format") == body_format)
    return when(condition, col("body"))


def with_html_hits(
    pages: DataFrame, selectors: ResultSelectors = ResultSelectors()
) -> DataFrame:
    """Add ``hits``: the results with a title for HTTP 200 HTML pages, and null for other pages."""
    hits_type = pa.list_(pa.struct([(name, pa.string()) for name in HIT_FIELDS]))

    @arrow_udf(_HITS_SCHEMA)
    def extract_html_hits(bodies: pa.Array) -> pa.Array:
        hits = [
            extract_hits(body.as_py(), selectors) if body.is_valid else None
            for body in bodies
        ]
        return pa.array(hits, hits_type)

    return pages.withColumn("hits", extract_html_hits(_successful_body("html")))


def with_json_hits(pages: DataFrame) -> DataFrame:
    """Add the ``hits`` parsed from HTTP 200 JSON pages and a ``readable`` flag.

    Results without a title are kept. Non-object elements become null hits, which preserves the
    positions of subsequent results.
    """

    def to_hit(result: Column) -> Column:
        values = (
            result["title"],
            result["publication_info"]["summary"],
            result["link"],
        )
        fields = (value.alias(name) for name, value in zip(HIT_FIELDS, values))
        return when(result.isNotNull(), struct(*fields))

    parsed_df = pages.withColumn(
        "_parsed", parse_payload(_successful_body("json"), SEARCH_PAYLOAD)
    )
    return parsed_df.withColumns(
        {
            "hits": transform("_parsed.payload.organic_results", to_hit),
            "readable": col("_parsed.readable").isNotNull(),
        }
    ).drop("_parsed")


def with_hits(
    pages: DataFrame, selectors: ResultSelectors = ResultSelectors()
) -> DataFrame:
    """Add ``hits`` to pages of either format in one scan, and ``readable`` for JSON pages."""
    html_hits_df = with_html_hits(pages, selectors).withColumnRenamed(
        "hits", "_html_hits"
    )
    parsed_df = with_json_hits(html_hits_df)
    return parsed_df.withColumn("hits", coalesce("_html_hits", "hits")).drop(
        "_html_hits"
    )


def explode_hits(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per hit: ``page_id``, ``pos``, ``passthrough_cols`` and the hit's fields."""
    hits = pages.select(
        "page_id", *passthrough_cols, posexplode_outer("hits").alias("pos", "hit")
    )
    return hits.filter(col("hit").isNotNull()).select(
        "page_id", "pos", *passthrough_cols, "hit.*"
    )


def hit_count() -> Column:
    """Count a page's non-null ``hits``, returning 0 if the array is null."""
    return coalesce(array_size(array_compact("hits")), lit(0))


def get_page_outcomes(pages: DataFrame) -> DataFrame:
    """Return each page's record count, status and first matching failure reason, if any."""
    has_records = col("n_records") > 0
    reason = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(null_to_empty(col("body")) == "", "no_body")
        .when((col("body_format") == "json") & ~col("readable"), "bad_json")
        .when(~has_records, "no_records")
    )
    counts_df = with_hits(pages).withColumn("n_records", hit_count())
    return counts_df.select(
        "page_id",
        "run_id",
        "n_records",
        when(has_records, "success").otherwise("failure").alias("status"),
        reason.alias("reason"),
    )
