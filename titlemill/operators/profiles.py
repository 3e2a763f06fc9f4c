"""Corpus profiling: sizes, duplicates and overlap. Hot title keys are aggregated before shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
    xxhash64,
)

from titlemill.functions.missing import null_if_missing, publication_year
from titlemill.functions.text import (
    split_author_names,
    has_title,
    title_key,
    word_count,
)
from titlemill.functions.times import utc_date
from titlemill.functions.tokens import split_on_whitespace
from titlemill.operators.joins import lookup
from titlemill.runtime import limit_aggregation_partitions, materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))


def profile(cleaned: DataFrame) -> DataFrame:
    """Summarise the corpus in one row.

    Reports the row count, distinct non-empty titles and author lists, and mean words per title.
    """
    title = col("cleaned_title")
    authors = col("cleaned_authors")
    return cleaned.agg(
        count("*").alias("n_rows"),
        count_distinct(when(title != "", title)).alias("n_titles"),
        count_distinct(when(authors != "", authors)).alias("n_authors"),
        avg(word_count(title)).alias("avg_words"),
    )


def daily_distinct_estimates(hits: DataFrame) -> DataFrame:
    """Estimate daily distinct titles and author lists, and cumulative titles, with HyperLogLog."""
    title_sketch, authors_sketch = (
        hll_sketch_agg(null_if_missing(col(name)), SKETCH_PRECISION).alias(name)
        for name in ("title", "authors")
    )
    day = utc_date(col("saved_at")).alias("saved_day")
    daily = (
        limit_aggregation_partitions(hits)
        .groupBy(day)
        .agg(count("*").alias("n_rows"), title_sketch, authors_sketch)
    )
    # The unpartitioned window only processes one fixed-size sketch per calendar day.
    cumulative_sketch = hll_union_agg("title").over(Window.orderBy("saved_day"))
    return daily.select(
        "saved_day",
        "n_rows",
        hll_sketch_estimate("title").alias("n_titles"),
        hll_sketch_estimate("authors").alias("n_authors"),
        hll_sketch_estimate(cumulative_sketch).alias("n_titles_so_far"),
    )


def find_duplicate_titles(hits: DataFrame) -> DataFrame:
    """Find title keys shared by multiple hits, with their spelling and run counts and first hit.

    Most titles are unique, so counting hashes first keeps them out of the wide aggregation. That
    aggregation still groups by the full key, so hash collisions do not affect the result.
    """
    key = col("title_key")
    keyed = hits.select(
        "row_id", "run_id", "title", title_key(col("title")).alias("title_key")
    )
    keyed = keyed.filter(has_title(col("title"))).withColumn("digest", xxhash64(key))
    duplicate_hashes = materialize(
        keyed.groupBy("digest").count().filter(col("count") > 1)
    )
    candidates = lookup(keyed, duplicate_hashes, "digest", row_id="row_id").filter(
        col("count").isNotNull()
    )
    groups = candidates.groupBy(key).agg(
        count("*").alias("n_rows"),
        count_distinct("title").alias("n_spellings"),
        count_distinct("run_id").alias("n_runs"),
        F.min("row_id").alias("first_row_id"),
        min_by("title", "row_id").alias("first_title"),
    )
    return groups.filter(col("n_rows") > 1)


def yield_per_query(hits: DataFrame) -> DataFrame:
    """Count each search query's runs, hits, distinct titles and titles no other query found."""
    query = col("search_query")
    key = col("title_key")
    hit_counts = materialize(
        hits.groupBy(query, title_key(col("title")).alias("title_key")).count()
    )
    totals = hit_counts.groupBy(query).agg(
        F.sum("count").alias("n_rows"),
        _sum_or_zero(when(key.isNull(), col("count"))).alias("n_untitled"),
        count(key).alias("n_titles"),
    )
    queries_per_title = (
        hit_counts.filter(key.isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_queries"), F.min(query).alias("search_query"))
    )
    exclusive_counts = (
        queries_per_title.filter(col("n_queries") == 1).groupBy(query).count()
    )
    run_counts = hits.groupBy(query).agg(count_distinct("run_id").alias("n_runs"))
    return (
        run_counts.join(totals, "search_query")
        .join(
            exclusive_counts.withColumnRenamed("count", "n_exclusive"),
            "search_query",
            "left",
        )
        .fillna(0, ["n_exclusive"])
    )


def match_by_title(hits: DataFrame, papers: DataFrame) -> DataFrame:
    """Join hits to papers on title key, returning each hit's match count and latest match."""
    join_key = title_key(col("title")).alias("title_key")
    latest = F.max(struct("saved_at", "record_id", "doi")).alias("latest")
    papers_by_title = materialize(
        papers.groupBy(join_key).agg(count("*").alias("n_matches"), latest)
    )
    return lookup(
        hits.select("row_id", join_key), papers_by_title, "title_key", row_id="row_id"
    ).select(
        "row_id",
        coalesce("n_matches", lit(0)).alias("n_matches"),
        "latest.record_id",
        null_if_missing(col("latest.doi")).alias("doi"),
    )


def papers_per_author(papers: DataFrame) -> DataFrame:
    """Return the paper count, first-author count and publication year range per author name."""
    author_names = split_author_names(null_if_missing(col("authors")))
    with_year = papers.withColumn("year", publication_year(col("pub_year")))
    return (
        with_year.select("year", posexplode(author_names).alias("pos", "author"))
        .groupBy("author")
        .agg(
            count("*").alias("n_papers"),
            count_if(col("pos") == 0).alias("n_first"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def encoder_input_sizes(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row with mean and max tokens per title, and padding and out-of-vocabulary rates."""
    title_tokens = split_on_whitespace(lower("title"))
    tokens = df.select(posexplode_outer(title_tokens).alias("pos", "token"))
    prefix_length = coalesce(col("pos") + 1, lit(0))
    token_stats = tokens.groupBy("token").agg(
        count_if(prefix_length <= 1).alias("rows_begun"),
        count("token").alias("uses"),
        F.max(prefix_length).alias("longest"),
    )
    known_tokens = vocabulary.select("token", lit(True).alias("known"))
    n_rows = _sum_or_zero(col("rows_begun"))
    n_tokens = F.sum("uses")
    n_unknown = _sum_or_zero(when(col("known").isNull(), col("uses")))
    mean_length = try_divide(n_tokens, n_rows)
    return token_stats.join(known_tokens, "token", "left").agg(
        n_rows.alias("n_rows"),
        mean_length.alias("avg_tokens"),
        F.max("longest").alias("padded_length"),
        (1 - try_divide(mean_length, F.max("longest"))).alias("padding_share"),
        try_divide(n_unknown, n_tokens).alias("unknown_share"),
    )
