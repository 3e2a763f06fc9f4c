"""Word vectors for the full vocabulary, derived from LSA on the most frequent words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    get,
    ln,
    posexplode,
    sort_array,
    transform,
    unwrap_udt,
    when,
)

from titlemill.functions.matrices import sum_by_group, to_vectors
from titlemill.functions.vectors import DIMENSION, is_zero
from titlemill.operators.lsa import LsaModel
from titlemill.operators.tfidf import TfidfModel

# Maximum element magnitude in a hash-based fallback vector, far below that of learned vectors.
_NEAR_ZERO_TOLERANCE = 1e-5


def fit_lsa_word_vectors(
    documents: DataFrame, max_features: int, dimension: int = DIMENSION
) -> DataFrame:
    """Return ``token`` and ``weights`` for every word in the materialized ``terms`` column.

    A word's loadings are the sum of the projections of the documents that contain it, each scaled
    by its weight in that document, divided by the squared singular values. This identity holds for
    the frequent words used to fit the components, and extends to all others in one aggregation.
    Each vector is the loadings times the IDF, so a text's mean vector aligns with its projection.

    A word that never co-occurs with a frequent word gets a near-zero hash-based vector, so texts
    that contain only such words remain distinguishable.
    """
    tfidf = TfidfModel.fit(documents, max_features)
    lsa = LsaModel.fit(
        tfidf.with_features(documents), tfidf.n_documents, tfidf.width, dimension
    )
    eigenvalues = np.square(lsa.singular_values)
    loadings = lsa.components.T / np.where(eigenvalues > 0, eigenvalues, 1)
    idfs = np.array([entry.idf for entry in tfidf.entries])

    @arrow_udf("array<double>")
    def compute_occurrence_contribution(
        indices: pa.Array, counts: pa.Array
    ) -> pa.Array:
        row_indices = pc.list_parent_indices(indices).to_numpy()
        term_indices = indices.flatten().to_numpy()
        weights = counts.flatten().to_numpy() * idfs[term_indices]
        sums = sum_by_group(
            weights[:, None] * loadings[term_indices], row_indices, len(indices)
        )
        # Weights are at least 1, so clipping only avoids division by zero for featureless documents.
        squared_norms = np.bincount(row_indices, weights**2, len(indices)).clip(1)
        return to_vectors(sums / squared_norms[:, None])

    sparse_counts = unwrap_udt("counts")
    contributions = tfidf.with_counts(documents).select(
        sort_array("terms").alias("terms"),
        compute_occurrence_contribution(
            sparse_counts["indices"], sparse_counts["values"]
        ).alias("share"),
    )
    occurrences = contributions.select("*", posexplode("terms").alias("pos", "token"))
    is_first_occurrence = ~col("token").eqNullSafe(get("terms", col("pos") - 1))
    sums = array(*(F.sum(col("share")[dim]) for dim in range(dimension)))
    token_stats = occurrences.groupBy("token").agg(
        count_if(is_first_occurrence).alias("df"), sums.alias("sums")
    )
    idf = ln((1 + tfidf.n_documents) / (1 + col("df"))) + 1
    learned_vector = transform("sums", lambda total: total * idf * idf)
    fallback_vector = transform(
        "sums", lambda _, dim: F.hash("token", dim) * (_NEAR_ZERO_TOLERANCE / 2**31)
    )
    weights = when(is_zero(col("sums")), fallback_vector).otherwise(learned_vector)
    return token_stats.select("token", weights.cast("array<float>").alias("weights"))
