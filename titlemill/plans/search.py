"""TF-IDF search job over the collected titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from titlemill.functions.missing import null_if_missing
from titlemill.functions.tokens import terms
from titlemill.operators.retrieval import find_top_matches
from titlemill.plans.collection import query_list
from titlemill.plans.corpora import TITLES, Cleaning
from titlemill.runtime import materialize, create_small_dataframe

__all__ = ["search_titles"]

MAX_MATCHES = 10


def search_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: Sequence[str] = (),
    count: int = MAX_MATCHES,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Find each query's top matches across all titles, regardless of which query collected them.

    ``queries`` defaults to those of the metadata runs. Queries are cleaned like titles, and
    ``score`` is the TF-IDF cosine similarity. Hits are deduplicated by cleaned title, keeping
    their minimum ``row_id`` and row count. A query with no matches returns no rows.
    """
    cleaned = cleaning.open(spark, data_dir, TITLES.table)
    terms_col = terms(col("cleaned_title"))
    titles = cleaned.titles(TITLES).groupBy("cleaned_title")
    titles = materialize(
        titles.agg(F.min(TITLES.key).alias("id"), F.count("*").alias("n_rows"))
    )
    if queries:
        queries_df = create_small_dataframe(spark, zip(queries), "query string")
    else:
        queries_df = query_list(spark, data_dir).select(
            col("search_query").alias("query")
        )
    query_as_title = {"cleaned_title": null_if_missing(col("query"))}
    queries_df = materialize(
        cleaned.cleaner.clean(queries_df.distinct(), ["query"], query_as_title)
    )
    matches = find_top_matches(
        *(df.withColumn("terms", terms_col) for df in (titles, queries_df)), count
    )
    return matches.join(titles, "id").select(
        col("query").alias("search_query"),
        "place",
        col("id").alias(TITLES.key),
        "cleaned_title",
        "n_rows",
        "score",
    )
