"""Exact deduplication that avoids skew by keeping the most frequent digests out of the shuffle.

Misra-Gries summaries identify candidate heavy hitters. An exact count verifies them and selects the
row to keep for each. The result is broadcast, so large groups are resolved map-side. All other rows
are shuffled by digest; none of their groups is large enough to cause skew.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated
as empty. Each group keeps the row with the smallest id, with nulls last. Exactly one row per group
is kept, even if that row is duplicated. Empty input returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    nth_value,
    regexp_replace,
    replace,
    sha2,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from titlemill.llm.groups import first_row_per_key, dedup_sort_key, row_struct
from titlemill.runtime import materialize

# A heavy hitter occurs in more than 1 / MAX_HEAVY_HITTERS of rows. This bounds the broadcast size.
MAX_HEAVY_HITTERS = 4096
# A summary covers at most 2 ** 18 consecutive rows.
_BLOCK_BITS = 18


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text after normalising its whitespace."""
    text = coalesce(text, lit(""))
    # Literal replacements are several times faster than a regex, and are enough for most texts.
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    normalised = when(
        text.contains("  "), regexp_replace(text, " {2,}", " ")
    ).otherwise(text)
    return sha2(normalised, 256)


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute each row's ``digest`` and sort key (``claim``), with a unique tie-breaker."""
    sort_key = dedup_sort_key(docs[id_col], monotonically_increasing_id())
    digest = text_digest(docs[text_col])
    return materialize(docs.select(digest.alias("digest"), sort_key.alias("claim")))


def misra_gries(df: DataFrame, block_id: Column, n_counters: int) -> DataFrame:
    """Return a lower-bound ``count`` per ``digest``, with error at most rows / (n_counters + 1).

    Each block keeps its top ``n_counters`` counts, subtracts the next largest count from them, and
    drops those that reach zero. Summaries are merged by addition, so their errors add up too.
    """
    counts = df.select(block_id.alias("block"), "digest").repartition("block")
    counts = counts.groupBy("block", "digest").count()
    by_count = Window.partitionBy("block").orderBy(desc("count"))
    block_window = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(nth_value("count", n_counters + 1).over(block_window))
    counters = counts.withColumn("count", col("count") - decrement).filter("count > 0")
    return counters.groupBy("digest").agg(F.sum("count").alias("count"))


def _aggregate_heavy_hitters(digests: DataFrame, max_heavy: int) -> DataFrame:
    """Return each heavy hitter's exact ``group_size`` and ``winner`` (under ``max_heavy`` rows)."""
    threshold = max(digests.count() / max_heavy, 1)
    # A 64-bit hash is enough for the summaries. False positives from collisions are filtered below.
    short_hash = xxhash64("digest")
    block_id = shiftright("claim.tie", _BLOCK_BITS)
    summary = misra_gries(
        digests.withColumn("digest", short_hash), block_id, 2 * max_heavy
    )
    # The undercount is below half the threshold, so every heavy hitter passes this filter.
    # Fewer than 2 * max_heavy candidates pass in total.
    candidates = summary.filter(col("count") > threshold / 2).withColumnRenamed(
        "digest", "short"
    )
    return materialize(
        digests.join(broadcast(candidates), short_hash == col("short"), "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > threshold)
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_heavy: int = MAX_HEAVY_HITTERS,
) -> DataFrame:
    """Return each row's id, its group's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null text is treated as empty, null ids sort last, and one copy of a duplicated row is kept.
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy_hitters = broadcast(_aggregate_heavy_hitters(digests, max_heavy))
    by_digest = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        col("claim.id").alias(id_col),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("claim.tie") == col("winner.tie")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_heavy: int = MAX_HEAVY_HITTERS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns unchanged."""
    heavy_hitters = _aggregate_heavy_hitters(
        _compute_digests(docs, id_col, text_col), max_heavy
    )
    digest = text_digest(docs[text_col])
    nested = docs.select(row_struct(), docs[id_col].alias("id"), digest.alias("digest"))
    is_duplicate = (nested.digest == heavy_hitters.digest) & ~nested.id.eqNullSafe(
        heavy_hitters["winner.id"]
    )
    remaining = nested.join(broadcast(heavy_hitters), is_duplicate, "left_anti")
    return first_row_per_key(remaining, "digest", asc_nulls_last("id"))
