"""Validation and normalisation of embeddings stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from titlemill.functions.missing import is_finite

DIMENSION = 32


def is_complete(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite and non-null."""
    return (
        vector.isNotNull()
        & (size(vector) == dimension)
        # array_contains never returns false if an element is null, so nulls fail just like NaNs.
        & array_contains(vector, lit(float("nan")).cast("float")).eqNullSafe(False)
        & is_finite(array_min(vector))
        & is_finite(array_max(vector))
    )


def is_zero(vector: Column) -> Column:
    """Check whether all elements of a complete vector are 0."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def has_direction(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check that the vector is complete and non-zero, so cosine similarity is defined."""
    return is_complete(vector, dimension) & ~is_zero(vector)


def vector_status(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return ``ok`` or the first failure: ``missing``, ``wrong_length``, ``not_finite``, ``zero``."""
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != dimension, "wrong_length")
        .when(~is_complete(vector, dimension), "not_finite")
        .when(is_zero(vector), "zero")
        .otherwise("ok")
    )


def norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    elements = vector.cast("array<double>")
    return sqrt(aggregate(elements, lit(0.0), lambda acc, x: acc + x * x))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of the same dimension in double precision."""
    products = zip_with(left.cast("array<double>"), right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def l2_normalise(vector: Column) -> Column:
    """Scale the vector to unit L2 norm in double precision; a zero vector stays zero."""
    # array_repeat computes the norm once per row; inside the lambda it would run once per element.
    norms = array_repeat(norm(vector), size(vector))
    return zip_with(
        vector, norms, lambda x, l2_norm: when(l2_norm > 0, x / l2_norm).otherwise(0.0)
    )
