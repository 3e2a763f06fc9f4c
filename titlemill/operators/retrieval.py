"""Exact top-k retrieval for many queries, using TF-IDF cosine similarity over the full vocabulary.

Joining every query to every text that shares a term would scale with the product of their counts.
Instead, the highest-weighted texts for each term first give a lower bound on each query's k-th best
score. Query vectors are L2-normalized, so a text that meets the bound must have a shared term whose
weight is at least the bound times the query's weight for that term. Only those texts are fetched.

A small bitmask per text prunes most candidates: those that share only one term with the query and
miss the bound on that term. The rest are scored, and only those that meet the bound are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    ln,
    map_entries,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from titlemill.operators.joins import broadcast_if_small, lookup
from titlemill.runtime import materialize, get_shuffle_partitions

TIE_DECIMALS = 9

# The weight bucket is part of the join key, so a query skips texts far below its lower bound.
_WEIGHT_STEPS = 16
# Each term sets one bit in a bitmask of this many 64-bit words.
_BITMASK_WORDS = 4


def _step(weight: Column) -> Column:
    return floor(weight * _WEIGHT_STEPS)


def _mark(word_index: int) -> Column:
    """Return the bit for ``term`` if it falls in the given bitmask word, otherwise 0."""
    bit = expr("shiftleft(1L, pmod(hash(term), 64))")
    return when(pmod(xxhash64("term"), _BITMASK_WORDS) == word_index, bit).otherwise(0)


def _unit_vectors(df: DataFrame, key: str, idfs: DataFrame) -> DataFrame:
    """Materialize an L2-normalized TF-IDF vector for each key with an in-vocabulary term.

    ``vector`` maps each term to its weight, and ``marks`` is the bitmask of those terms.
    """
    # Repartition before exploding so that all three groupings by key share one shuffle.
    partitioned = df.select(key, "terms").repartition(
        get_shuffle_partitions(df.sparkSession), key
    )
    term_counts = (
        partitioned.select(key, explode_outer("terms").alias("term"))
        .groupBy(key, "term")
        .count()
    )
    known_terms = lookup(term_counts, idfs, "term", row_id=key).dropna(subset="idf")
    weight = col("count") * col("idf")
    unit_weight = weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    entries = known_terms.select(
        key, "term", struct("term", unit_weight).alias("entry")
    )
    vector = map_from_entries(sort_array(collect_list("entry"))).alias("vector")
    bitmask = array(*(bit_or(_mark(i)) for i in range(_BITMASK_WORDS))).alias("marks")
    return materialize(entries.groupBy(key).agg(vector, bitmask))


def _other_terms_bitmask() -> Column:
    """Return the query's bitmask without ``term``, or the full mask if any of its terms collide."""
    words = [col("marks")[i] for i in range(_BITMASK_WORDS)]
    other_terms_mask = array(
        *(word.bitwiseXOR(_mark(i)) for i, word in enumerate(words))
    )
    return when(sum(map(bit_count, words)) == size("asks"), other_terms_mask).otherwise(
        col("marks")
    )


def _score_lower_bounds(
    postings: DataFrame, query_terms: DataFrame, top_k: int
) -> DataFrame:
    """Return a lower bound (``floor``) on each query's k-th best score.

    Queries with fewer than ``top_k`` known matches are omitted.
    """
    weight_rank = row_number().over(
        Window.partitionBy("term").orderBy(desc("weight"), "id")
    )
    top_postings = postings.withColumn("place", weight_rank).filter(
        col("place") <= top_k
    )
    grouped_matches = top_postings.join(query_terms, "term").groupBy("query", "id")
    partial_scores = grouped_matches.agg(
        F.sum(col("weight") * col("wanted")).alias("score")
    )
    score_rank = row_number().over(Window.partitionBy("query").orderBy(desc("score")))
    lower_bound = greatest(col("score") - 2 * 10**-TIE_DECIMALS, lit(0.0)).alias(
        "floor"
    )
    return (
        partial_scores.withColumn("place", score_rank)
        .filter(col("place") == top_k)
        .select("query", lower_bound)
    )


def _find_candidates(
    text_vectors: DataFrame, query_vectors: DataFrame, top_k: int
) -> DataFrame:
    """Return ``query``, ``id`` and ``score`` for texts that meet the query's lower bound.

    The result may contain duplicates.
    """
    postings = text_vectors.select("*", explode("vector").alias("term", "weight"))
    query_terms = query_vectors.withColumnRenamed("vector", "asks")
    query_terms = query_terms.select("*", explode("asks").alias("term", "wanted"))

    with_bounds = query_terms.join(
        _score_lower_bounds(postings, query_terms, top_k), "query", "left"
    ).fillna(0.0, "floor")
    weight = col("weight")
    query_weight = col("wanted")
    lower_bound = col("floor")
    bucket = explode(
        sequence(_step(lower_bound * query_weight), lit(_WEIGHT_STEPS))
    ).alias("step")
    other_terms_mask = _other_terms_bitmask().alias("others")
    probes = with_bounds.select(
        "query", "asks", "term", query_weight, lower_bound, other_terms_mask, bucket
    )
    candidates = postings.withColumn("step", _step(weight))
    candidates = candidates.join(broadcast_if_small(probes), ["term", "step"])

    overlaps = (
        col("marks")[i].bitwiseAND(col("others")[i]) != 0 for i in range(_BITMASK_WORDS)
    )
    may_meet_bound = (weight >= lower_bound * query_weight) & reduce(
        or_, overlaps, weight * query_weight >= lower_bound
    )
    score = aggregate(
        map_entries("asks"),
        lit(0.0),
        lambda acc, entry: acc
        + entry["value"] * zeroifnull(col("vector")[entry["key"]]),
    )
    matches = candidates.filter(when(may_meet_bound, score) >= lower_bound)
    return matches.select("query", "id", score.alias("score"))


def find_top_matches(texts: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """Return the ``id``, ``score`` and rank (``place``) of the top-k texts for each ``query``.

    Ties are broken by id. Both inputs need a ``terms`` column. ``texts`` must be materialized and
    deduplicated, with ``n_rows`` giving the number of source rows that each text represents.
    """
    n_rows = texts.agg(F.sum("n_rows")).first()[0] or 0
    text_terms = texts.select(explode(array_distinct("terms")).alias("term"), "n_rows")
    idf = ln((1 + n_rows) / (1 + F.sum("n_rows"))) + 1
    idfs = materialize(text_terms.groupBy("term").agg(idf.alias("idf")))
    vectors = _unit_vectors(texts, "id", idfs), _unit_vectors(queries, "query", idfs)
    rank_window = Window.partitionBy("query").orderBy(
        F.round("score", TIE_DECIMALS).desc(), "id"
    )
    scored = _find_candidates(*vectors, top_k).distinct()
    ranked = scored.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_k)
