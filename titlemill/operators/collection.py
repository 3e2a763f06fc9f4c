"""Track collection runs: planned requests, pending requests and fetched results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    posexplode,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from titlemill.functions.text import strip_spaces
from titlemill.operators.joins import lookup
from titlemill.operators.ordering import first_per_group, with_rank
from titlemill.runtime import materialize
from titlemill.sources.api_answers import PAPER_FIELDS
from titlemill.sources.search_pages import HTTP_OK

# Defaults for run settings that are null.
DEFAULT_QUERY = "research OR review OR paper"
DEFAULT_PAGES = 50
DEFAULT_ID_LIMIT = 10_000

HITS_PER_PAGE = 10
IDS_PER_REQUEST = 100


def split_queries(runs: DataFrame) -> DataFrame:
    """Split each metadata run's query text on newlines, or on commas if it has no newlines."""
    text = col("query_text")
    parts = when(text.contains("\n"), split(text, "\n")).otherwise(split(text, ","))
    queries = array_remove(transform(parts, strip_spaces), "")
    return runs.filter(col("collector") == "metadata").select(
        "run_id", posexplode(queries).alias("pos", "search_query")
    )


def plan_pages(runs: DataFrame) -> DataFrame:
    """Return each page that a title run must request, with its offset and URL query string."""
    n_pages = coalesce("max_pages", lit(DEFAULT_PAGES))
    pages = runs.filter(
        col("collector").isin("html", "json") & (n_pages > 0)
    ).withColumn("page_no", explode(sequence(lit(0), n_pages - 1)))
    offset = col("page_no") * HITS_PER_PAGE
    query = replace(coalesce("query_text", lit(DEFAULT_QUERY)), lit(" "), lit("+"))
    has_start_param = (col("collector") != "html") | (col("page_no") > 0)
    start = when(has_start_param, offset.cast("string"))
    return pages.select(
        "run_id",
        "page_no",
        offset.alias("start_offset"),
        concat_ws("&start=", concat(lit("q="), query), start).alias("url_query"),
    )


def find_pending_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return planned pages with no successful response body, for runs that store raw responses."""
    attempts = pages.groupBy("run_id", "page_no").agg(
        count("*").alias("n_attempts"),
        bool_or((col("http_status") == HTTP_OK) & col("body").isNotNull()).alias(
            "done"
        ),
        F.max(struct("fetched_at", "page_id", "http_status")).alias("last"),
    )
    return (
        plan_pages(runs.filter("keeps_raw"))
        .join(attempts, ["run_id", "page_no"], "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            "run_id",
            "page_no",
            coalesce("n_attempts", lit(0)).alias("n_attempts"),
            col("last.http_status").alias("last_status"),
            col("last.fetched_at").alias("last_attempt_at"),
        )
    )


def select_ids_to_fetch(search_hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's ids with ``n_queries``, keeping each query's smallest up to the limit."""
    quotas = runs.select("run_id", col("id_limit").alias("quota")).dropna()
    selected = first_per_group(
        search_hits.distinct(),
        ["run_id", "search_query"],
        ["paper_id"],
        quotas,
        DEFAULT_ID_LIMIT,
    )
    return selected.groupBy("run_id", "paper_id").agg(count("*").alias("n_queries"))


def build_request_batches(
    ids_df: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Sort the distinct ids in code-point order and split them into consecutive batches."""
    ranked = with_rank(ids_df.select("paper_id").distinct(), [], ["paper_id"], "rank")
    return ranked.groupBy(floor((col("rank") - 1) / batch_size).alias("batch_no")).agg(
        count("*").cast("int").alias("n_ids"),
        sort_array(collect_list("paper_id")).alias("paper_ids"),
    )


def get_fetched_papers(ids_to_fetch: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the flattened fields of the latest response for each selected id within its run."""
    join_keys = ["run_id", "paper_id"]
    latest_responses = responses.groupBy(*join_keys).agg(
        F.max("answer").alias("answer")
    )
    fields = (f"answer.{name}" for name in PAPER_FIELDS)
    return latest_responses.join(ids_to_fetch, join_keys, "left_semi").select(
        *join_keys, *fields
    )


def find_unfetched_ids(ids_to_fetch: DataFrame, responses: DataFrame) -> DataFrame:
    """Return selected ids with no response in their own run, flagging those another run fetched."""
    fetched = materialize(responses.select("run_id", "paper_id").distinct())
    unfetched = ids_to_fetch.join(fetched, ["run_id", "paper_id"], "left_anti")
    known_ids = materialize(
        fetched.select("paper_id", lit(True).alias("known")).distinct()
    )
    return lookup(unfetched, known_ids, "paper_id", row_id="run_id").select(
        "run_id", "paper_id", col("known").isNotNull().alias("answered_elsewhere")
    )
