"""Latent semantic analysis: the top two singular vectors of an uncentred sparse matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg.distributed import CoordinateMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, hypot, lit, unwrap_udt, when, zip_with

from titlemill.functions.literals import array_literal
from titlemill.functions.matrices import row_batch_slices, to_matrix, to_vectors
from titlemill.operators.points import sum_over_batches
from titlemill.runtime import limit_aggregation_partitions, materialize

N_COMPONENTS = 2
# A projection with a norm below this has no meaningful direction.
MIN_NORM = 1e-6
# A square matrix of up to this width is decomposed in one process.
MAX_LOCAL_WIDTH = 2048

_ROUNDING_TOLERANCE = 1e-12


def _normalise_sign(vector: np.ndarray) -> np.ndarray:
    return vector * np.sign(vector[np.abs(vector).argmax()])


def truncated_svd(
    gram: np.ndarray, n_components: int = N_COMPONENTS
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a matrix's top singular values and right singular vectors from its Gram matrix.

    Each vector is a row whose largest-magnitude entry is positive. Values and vectors beyond the
    rank of the matrix are zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    singular_values = np.zeros(n_components)
    components = np.zeros((n_components, len(gram)))
    top_eigenpairs = zip(eigenvalues[::-1][:n_components], eigenvectors.T[::-1])
    for idx, (eigenvalue, eigenvector) in enumerate(top_eigenpairs):
        if eigenvalue > _ROUNDING_TOLERANCE * eigenvalues[-1]:
            singular_values[idx] = np.sqrt(eigenvalue)
            components[idx] = _normalise_sign(eigenvector)
    return singular_values, components


def _decompose_on_executor(
    entries_df: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    def decompose(upper_triangle: pa.Table) -> pa.Table:
        row, column, value = (array.to_numpy() for array in upper_triangle.columns)
        gram = np.zeros((n_features, n_features))
        gram[row, column] = gram[column, row] = value
        singular_values, components = truncated_svd(gram)
        return pa.table({"value": singular_values, "direction": to_vectors(components)})

    schema = "value double, direction array<double>"
    svd = entries_df.groupBy().applyInArrow(decompose, schema).toArrow()
    if not svd.num_rows:
        return np.zeros(N_COMPONENTS), np.zeros((N_COMPONENTS, n_features))
    return svd["value"].to_numpy(), to_matrix(svd["direction"])


def truncated_svd_from_entries(
    entries_df: DataFrame, n_features: int, max_local_width: int = MAX_LOCAL_WIDTH
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``truncated_svd`` from the upper triangle of a Gram matrix in coordinate format.

    ``entries_df`` holds ``row``, ``column`` and ``value``, with ``row <= column``. The number of
    entries is quadratic in ``n_features``, so they always stay on the cluster.
    """
    if n_features <= max_local_width:
        return _decompose_on_executor(entries_df, n_features)
    lower_df = entries_df.filter(col("row") < col("column")).select(
        "column", "row", "value"
    )
    matrix = CoordinateMatrix(
        materialize(entries_df.union(lower_df)).rdd.map(tuple), n_features, n_features
    )
    svd = matrix.toRowMatrix().computeSVD(N_COMPONENTS)
    rank = len(svd.s)
    singular_values = np.zeros(N_COMPONENTS)
    components = np.zeros((N_COMPONENTS, n_features))
    singular_values[:rank] = np.sqrt(svd.s.toArray())
    components[:rank] = [_normalise_sign(vector) for vector in svd.V.toArray().T]
    return singular_values, components


def compute_gram_and_sums(
    documents_df: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix and column sums of the sparse ``features`` vectors in one scan."""
    n_products = n_features * (n_features + 1) // 2

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        """Return the lower triangle in row-major order, followed by the column sums.

        Vectors with the same number of stored entries are processed together.
        """
        totals = np.zeros(n_products + n_features)
        lengths = batch["indices"].value_lengths().to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            group = batch.filter(lengths == length)
            indices = to_matrix(group["indices"], np.int64)
            values = to_matrix(group["values"])
            row_starts, (tril_rows, tril_cols) = indices * (
                indices + 1
            ) // 2, np.tril_indices(length)
            np.add.at(totals, n_products + indices.ravel(), values.ravel())
            for rows in row_batch_slices(len(group), len(tril_rows)):
                flat_indices = row_starts[rows, tril_rows] + indices[rows, tril_cols]
                products = values[rows, tril_rows] * values[rows, tril_cols]
                np.add.at(totals, flat_indices.ravel(), products.ravel())
        return totals

    vectors_df = documents_df.select(unwrap_udt("features").alias("cells"))
    vectors_df = limit_aggregation_partitions(
        vectors_df.select("cells.indices", "cells.values")
    )
    totals = sum_over_batches(
        vectors_df, compute_batch_totals, (n_products + n_features,)
    )
    gram = np.zeros((n_features, n_features))
    lower_indices = np.tril_indices(n_features)
    gram[lower_indices] = gram.T[lower_indices] = totals[:n_products]
    return gram, totals[n_products:]


@dataclass(frozen=True)
class LsaModel:
    """LSA components of the sparse ``features`` column and their explained variance ratios."""

    components: np.ndarray
    singular_values: list[float]
    explained_ratios: list[float | None]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        n_documents: int,
        n_features: int,
        n_components: int = N_COMPONENTS,
    ) -> LsaModel:
        """Aggregate the Gram matrix on the cluster and decompose it on the driver.

        The driver holds all ``n_features ** 2`` entries.
        """
        if n_documents == 0:
            return cls(
                np.zeros((n_components, n_features)),
                [0.0] * n_components,
                [None] * n_components,
            )
        gram, sums = compute_gram_and_sums(documents_df, n_features)
        mean = sums / n_documents
        singular_values, components = truncated_svd(gram, n_components)
        variances = np.maximum(
            singular_values**2 / n_documents - (components @ mean) ** 2, 0
        )
        total_variance = np.trace(gram) / n_documents - mean @ mean
        ratios = (
            (variances / total_variance).tolist()
            if total_variance > _ROUNDING_TOLERANCE
            else [None] * n_components
        )
        return cls(components, singular_values.tolist(), ratios)

    @property
    def explained_variance(self) -> float | None:
        """The fraction of the variance explained by all components together."""
        return None if None in self.explained_ratios else sum(self.explained_ratios)

    def project(self, documents_df: DataFrame) -> DataFrame:
        """Add the coordinates ``c1`` and ``c2`` and their L2-normalised values ``x`` and ``y``."""

        def dot(component: np.ndarray) -> Column:
            loadings = array_literal(component.tolist(), "double")
            products = zip_with(
                "_cells.indices",
                "_cells.values",
                lambda idx, weight: weight * loadings[idx],
            )
            return aggregate(products, lit(0.0), lambda acc, x: acc + x)

        def normalise(coordinate: str) -> Column:
            norm = hypot("c1", "c2")
            return when(norm >= MIN_NORM, col(coordinate) / norm).otherwise(0.0)

        return (
            documents_df.withColumn("_cells", unwrap_udt("features"))
            .withColumns({"c1": dot(self.components[0]), "c2": dot(self.components[1])})
            .withColumns({"x": normalise("c1"), "y": normalise("c2")})
            .drop("_cells")
        )
