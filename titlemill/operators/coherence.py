"""Topic coherence, measured by the co-occurrence of each topic's top terms."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    ln,
    when,
)

from titlemill.functions.literals import array_literal
from titlemill.operators.joins import broadcast_if_small

# Term ranks are used as bit positions in a 64-bit mask.
MAX_TERMS = 62


def _normalised_pmi(
    n_both: Column, n_first: Column, n_second: Column, n_docs: int
) -> Column:
    """Compute NPMI: -1 if the terms never co-occur, 0 if independent, 1 if they always co-occur."""
    pmi = ln(n_both / n_first * n_docs / n_second)
    return (
        when(n_both == 0, -1.0)
        .when(n_both == n_docs, 1.0)
        .otherwise(pmi / ln(n_docs / n_both))
    )


def compute_coherence(
    documents: DataFrame, key: str, top_terms: DataFrame, top_n: int
) -> DataFrame:
    """Compute the mean normalised pointwise mutual information of each topic's ``top_n`` terms.

    Two terms co-occur when a document's ``terms`` contain both. Documents are counted by a bitmask
    of the topic terms they contain, which avoids exploding term pairs per document.
    """
    if not 2 <= top_n <= MAX_TERMS:
        raise ValueError(
            f"Coherence takes from 2 to {MAX_TERMS} terms per topic, not {top_n}."
        )
    mask_counts = (
        documents.select(key, explode(array_distinct("terms")).alias("term"))
        .join(broadcast_if_small(top_terms.select("topic", "place", "term")), "term")
        .groupBy(key, "topic")
        .agg(expr("bit_or(shiftleft(1L, place))").alias("held"))
        .groupBy("topic", "held")
        .count()
    )
    rank_pairs = (
        {"one": i, "other": j} for i, j in combinations(range(1, top_n + 1), 2)
    )
    has_first, has_second = (getbit("held", rank_col) for rank_col in ("one", "other"))
    pair_counts = (
        mask_counts.select(
            "*", inline(array_literal(rank_pairs, "struct<one: int, other: int>"))
        )
        .groupBy("topic", "one", "other")
        .agg(
            F.sum(col("count") * has_first * has_second).alias("both"),
            F.sum(col("count") * has_first).alias("first"),
            F.sum(col("count") * has_second).alias("second"),
        )
        .filter(col("second") > 0)
    )
    npmi = _normalised_pmi(col("both"), col("first"), col("second"), documents.count())
    return pair_counts.groupBy("topic").agg(
        count("*").alias("n_pairs"), avg(npmi).alias("coherence")
    )
