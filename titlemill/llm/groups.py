"""Deduplication helpers: group linked rows into connected components and keep one row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from titlemill.operators.components import connected_components
from titlemill.operators.joins import lookup
from titlemill.runtime import materialize


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unnest(nested: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing columns of the same name."""
    row = col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return nested.select(row.alias("row")).select("row.*")


def _row_hash() -> Column:
    return xxhash64(col("row").cast("string"))


def dedup_sort_key(row_id: Column, tie_breaker: Column) -> Column:
    """Build a sort key that orders by ascending id with nulls last, then by ``tie_breaker``."""
    return struct(
        row_id.isNull().alias("no_id"), row_id.alias("id"), tie_breaker.alias("tie")
    )


def first_row_per_key(nested: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first ``row`` per key, unnested. A row hash breaks ties deterministically.

    Spark applies the limit before the shuffle as well, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, _row_hash())
    )
    return unnest(nested.withColumn("place", row_number).filter("place = 1"))


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``group`` and ``component_id``, the smallest row id in that group.

    A node has the id ``node`` and represents ``n_rows`` rows with identical content, whose smallest
    id is ``first_id``. ``edges`` holds pairs of node ids. Both inputs should be materialized.
    Single-row nodes without edges are omitted, so the result scales with the number of duplicates.
    """
    components = connected_components(edges)
    roots = components.select(col("component").alias("node"), "component").distinct()
    members = materialize(
        nodes.join(components.union(roots), "node", "left")
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select(*nodes.columns, coalesce("component", "node").alias("group"))
    )
    min_ids = materialize(
        members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    return materialize(lookup(members, min_ids, "group", row_id="node"))


def keep_one_per_group(
    df: DataFrame, identity: Column, members: DataFrame
) -> DataFrame:
    """Keep the row with the smallest ``identity`` in each group, plus all ungrouped rows.

    ``members`` holds the ``identity`` and ``group`` of every grouped row. Rows with the same
    identity are treated as duplicates, and only one of them is kept.
    """
    representatives = members.groupBy("group").agg(F.min("identity").alias("identity"))
    duplicate_flags = materialize(
        members.groupBy("identity")
        .count()
        .join(representatives, "identity", "left")
        .filter(col("group").isNull() | (col("count") > 1))
        .select("identity", col("group").isNotNull().alias("is_repeated_winner"))
    )
    nested = df.select(row_struct(), identity.alias("identity"))
    flagged = lookup(nested, duplicate_flags, "identity", row_id=_row_hash())
    unique_rows = unnest(flagged.filter(col("is_repeated_winner").isNull()))
    if duplicate_flags.filter("is_repeated_winner").isEmpty():
        return unique_rows
    return unique_rows.union(
        first_row_per_key(flagged.filter("is_repeated_winner"), "identity")
    )
