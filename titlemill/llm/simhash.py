"""SimHash near-duplicate detection, grouping fingerprints transitively by Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single
node. ``covering`` finds the matching pairs among the distinct fingerprints.

Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with null ids
are matched too, and each group is identified by its smallest non-null id. Duplicate rows each get a
result, and empty input produces empty output.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from titlemill.llm.chunks import chunked_udf
from titlemill.llm.covering import find_hamming_pairs
from titlemill.llm.groups import keep_one_per_group, assign_components, dedup_sort_key
from titlemill.operators.joins import lookup
from titlemill.runtime import materialize

SHINGLE_SIZE = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Hashes per batch, small enough that the 16-bit counters cannot overflow.
_VOTE_BATCH_SIZE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    ngrams = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def simhash(text: Column, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute a ``bigint`` SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    A shingle is a space-joined word n-gram with ASCII letters lowercased. Repeated shingles count
    each time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return chunked_udf(compute_fingerprints, "bigint")(text)


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return dedup_sort_key(docs[id_col], xxhash64(docs[text_col]))


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), fingerprint (``node``) and duplicate group, if any."""
    row_key = _row_key(docs, id_col, text_col).alias("identity")
    rows = materialize(
        docs.select(row_key, simhash(docs[text_col], shingle_words).alias("node"))
    )
    first_id = F.min("identity.id").alias("first_id")
    n_rows = count("*").alias("n_rows")
    nodes = materialize(rows.groupBy("node").agg(first_id, n_rows))
    edges = find_hamming_pairs(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    groups = assign_components(nodes, materialize(edges)).select(
        "node", "group", "component_id"
    )
    return lookup(rows, groups, "node", row_id="identity")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, and is null only if every
    id in the component is null. Null texts are treated as empty.
    """
    return _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        col("identity.id").alias(id_col),
        col("node").alias("fingerprint"),
        coalesce("component_id", "identity.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, unchanged, choosing the smallest id (nulls last)."""
    grouped = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    members = grouped.filter(col("group").isNotNull())
    return keep_one_per_group(docs, _row_key(docs, id_col, text_col), members)
