"""Arrow/NumPy conversions and matrix operations for use on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

# Keep intermediate matrices small enough to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 1 << 17
# Matrix products of this shape are small enough to compute without repacking the operands.
STRIP_ROWS, PANEL_COLUMNS = 480, 64
TILE_CELLS = STRIP_ROWS * PANEL_COLUMNS
BLOCK_COLUMNS = 256


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length, non-null vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))[:, None]
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def row_batch_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split rows into batches sized for intermediate matrices with ``n_columns`` columns."""
    batch_size = max(MAX_BATCH_ELEMENTS // max(n_columns, 1), 16)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def float32_cosine_tolerance(unit_vectors: np.ndarray) -> float:
    """Return the float32 rounding error bound for cosine similarities of these unit vectors."""
    return (unit_vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)


def centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid; the nearest centroid scores highest.

    The difference of two scores is half the difference of the squared distances.
    """
    scores = points @ centroids.T
    scores -= squared_norms(centroids) / 2
    return scores


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    assignments = np.empty(len(points), np.int32)
    for batch in row_batch_slices(len(points), len(centroids)):
        assignments[batch] = centroid_scores(points[batch], centroids).argmax(axis=1)
    return assignments


def weighted_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each point's weight, weighted squared norm and weighted coordinates, in that order."""
    return np.column_stack(
        [weights, weights * squared_norms(points), points * weights[:, None]]
    )


def sum_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` for each group from 0 to ``n_groups - 1``."""
    if n_groups < values.shape[1]:
        return (groups == np.arange(n_groups)[:, None]).astype(np.float64) @ values
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )


def _sparse_gram(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute each column pair's co-occurrence count and dot product from row-sorted entries."""
    rows = np.unique(rows, return_inverse=True)[1]
    products = np.zeros((2, n_columns, n_columns))
    for batch in row_batch_slices(rows.max(initial=-1) + 1, n_columns):
        entries = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
        indicator, dense = np.zeros((2, batch.stop - batch.start, n_columns))
        indices = rows[entries] - batch.start, columns[entries]
        indicator[indices], dense[indices] = 1, values[entries]
        products += indicator.T @ indicator, dense.T @ dense
    return products


def column_products(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    block_size: int = BLOCK_COLUMNS,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(a, b, shared row count, dot product)`` arrays for co-occurring columns ``a <= b``.

    Columns are multiplied two blocks at a time, so the sparse matrix can be arbitrarily wide.
    """
    column_ids, columns = np.unique(columns, return_inverse=True)
    yield column_ids, column_ids, np.bincount(columns), np.bincount(
        columns, values**2
    ).astype(np.float64)
    row_order = np.argsort(rows, kind="stable")
    block_ids = columns[row_order] // block_size
    for block_a, block_b in combinations_with_replacement(np.unique(block_ids), 2):
        entries = row_order[(block_ids == block_a) | (block_ids == block_b)]
        entries = entries[np.bincount(rows[entries])[rows[entries]] > 1]
        active_cols, local_indices = np.unique(columns[entries], return_inverse=True)
        counts, dots = _sparse_gram(
            rows[entries], local_indices, values[entries], len(active_cols)
        )
        in_block_pair = (active_cols // block_size == block_a)[:, None] & (
            active_cols // block_size == block_b
        )
        a, b = np.nonzero(np.triu(counts * in_block_pair, 1))
        yield column_ids[active_cols[a]], column_ids[active_cols[b]], counts[
            a, b
        ].astype(np.int64), dots[a, b]
