"""A small nearest-centroid topic model over embeddings, applied in a single scan."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
)

from titlemill.functions import scans, vectors
from titlemill.functions.literals import array_literal
from titlemill.functions.matrices import to_matrix, to_vectors, normalise_rows
from titlemill.operators.joins import lookup
from titlemill.operators.points import sum_over_batches
from titlemill.runtime import collect_bounded, materialize, create_small_dataframe
from titlemill.sources.formats import write_table

OUTLIER = -1
MIN_COSINE = 0.5
MAX_CENTRES = 200_000

_MODEL_SCHEMA = "topic int, centre array<double>, min_cosine double"
# Scores within this tolerance are treated as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-13


def _filter_assigned_papers(papers: DataFrame) -> DataFrame:
    assigned = papers.filter(
        vectors.has_direction(col("embedding")) & (col("label") != OUTLIER)
    )
    return assigned.withColumnRenamed("label", "topic")


def compute_centroids(papers: DataFrame) -> DataFrame:
    """Return ``topic``, ``n_papers`` and ``centre`` (mean unit vector) per non-outlier ``label``."""
    with_norm = _filter_assigned_papers(papers).withColumn(
        "norm", vectors.norm(col("embedding"))
    )
    exploded = with_norm.select(
        "topic", "norm", posexplode("embedding").alias("dim", "cell")
    )
    means = exploded.groupBy("topic", "dim").agg(
        F.count("*").alias("n_papers"), avg(col("cell") / col("norm")).alias("mean")
    )
    centre = sort_array(collect_list(struct("dim", "mean")))["mean"]
    return means.groupBy("topic", "n_papers").agg(centre.alias("centre"))


def select_representatives(papers: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return each topic's ``top_n`` papers by ``cosine`` to its centroid, breaking ties by key."""
    centres = compute_centroids(papers).select(
        "topic", vectors.l2_normalise(col("centre")).alias("centre")
    )
    members = lookup(
        _filter_assigned_papers(papers), materialize(centres), "topic", row_id=key
    )
    cosine = vectors.dot(col("embedding"), col("centre")) / vectors.norm(
        col("embedding")
    )
    # Spark applies the top-N limit within each partition before it shuffles for this window.
    rank_window = Window.partitionBy("topic").orderBy(F.round("cosine", 12).desc(), key)
    return (
        members.withColumn("cosine", cosine)
        .select("topic", row_number().over(rank_window).alias("place"), key, "cosine")
        .filter(col("place") <= top_n)
    )


def _stable_argmax(scores: np.ndarray) -> np.ndarray:
    return (scores >= scores.max(axis=1, keepdims=True) - _TIE_TOLERANCE).argmax(axis=1)


def _to_unit_matrix(vector_array: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalised rows. Null and zero vectors become zero rows."""
    matrix = np.zeros((len(vector_array), dimension))
    if len(non_null := vector_array.drop_null()):
        matrix[vector_array.is_valid().to_numpy(zero_copy_only=False)] = to_matrix(
            non_null
        )
    return normalise_rows(matrix)


@dataclass(frozen=True)
class CentroidModel:
    """L2-normalised centroids sorted by topic. A topic may have several centroids."""

    topics: np.ndarray
    centres: np.ndarray
    min_cosine: float

    @classmethod
    def of(
        cls, topics: np.ndarray, centres: np.ndarray, min_cosine: float
    ) -> CentroidModel:
        """Build a model by normalising the centroids and sorting them by topic."""
        order = np.argsort(topics, kind="stable")
        return cls(
            topics[order].astype(np.int32), normalise_rows(centres[order]), min_cosine
        )

    @classmethod
    def from_table(
        cls, centroids: DataFrame, min_cosine: float = MIN_COSINE
    ) -> CentroidModel:
        """Build a model from ``topic`` and ``centre`` rows, preferring a stored ``min_cosine``."""
        table = collect_bounded(centroids, MAX_CENTRES, "topic centres")
        if "min_cosine" in table.column_names and table.num_rows:
            min_cosine = table["min_cosine"][0].as_py()
        return cls.of(table["topic"].to_numpy(), to_matrix(table["centre"]), min_cosine)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidModel:
        """Read a model written by ``save``, or the stored output of ``compute_centroids``."""
        return cls.from_table(spark.read.parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per centroid."""
        centres = zip(self.topics.tolist(), self.centres.tolist())
        rows = [(topic, centre, self.min_cosine) for topic, centre in centres]
        write_table(
            create_small_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1), path
        )

    def without_zero_centres(self) -> CentroidModel:
        """Return a copy without zero centroids, which occur when member vectors cancel out."""
        is_nonzero = self.centres.any(axis=1)
        return CentroidModel(
            self.topics[is_nonzero], self.centres[is_nonzero], self.min_cosine
        )

    def assign(self, df: DataFrame, vector: Column) -> DataFrame:
        """Add the nearest centroid's ``topic`` (the smallest on ties) and ``cosine`` similarity.

        Vectors whose best similarity is below ``min_cosine`` are outliers. Null and zero vectors
        are also outliers, with a null cosine.
        """
        if not len(self.topics):
            return df.withColumns(
                {"topic": lit(OUTLIER), "cosine": lit(None).cast("double")}
            )

        @arrow_udf("topic int, cosine double")
        def nearest_topic(vector_array: pa.Array) -> pa.Array:
            matrix = _to_unit_matrix(vector_array, self.centres.shape[1])
            topics = np.full(len(matrix), OUTLIER, np.int32)
            cosines = np.zeros(len(matrix))
            is_nonzero = matrix.any(axis=1)
            nearest, cosines[is_nonzero] = scans.closest(
                matrix[is_nonzero], self.centres, _TIE_TOLERANCE
            )
            topics[is_nonzero] = np.where(
                cosines[is_nonzero] < self.min_cosine, OUTLIER, self.topics[nearest]
            )
            fields = [pa.array(topics), pa.array(cosines, mask=~is_nonzero)]
            return pa.StructArray.from_arrays(fields, ["topic", "cosine"])

        return df.withColumn("_match", nearest_topic(vector)).select(
            *df.columns, "_match.*"
        )

    def memberships(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the softmax of each unit vector's best cosine per non-outlier topic."""
        is_inlier = self.topics != OUTLIER
        _, starts = np.unique(self.topics[is_inlier], return_index=True)
        exp_scores = np.exp(
            np.maximum.reduceat(
                unit_vectors @ self.centres[is_inlier].T, starts, axis=1
            )
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def mean_top_probability(self, df: DataFrame, vector_col: str) -> float | None:
        """Average each row's top probability in one scan. Return None without topics or rows."""
        is_inlier = self.topics != OUTLIER
        if not is_inlier.any():
            return None
        centres = self.centres[is_inlier]
        topics = self.topics[is_inlier]

        def sum_and_count(batch: pa.RecordBatch) -> np.ndarray:
            top_probs = scans.top_shares(
                normalise_rows(to_matrix(batch[vector_col])), centres, topics
            )
            return np.array([top_probs.sum(), len(top_probs)])

        total, count = sum_over_batches(df.select(vector_col), sum_and_count, (2,))
        return float(total / count) if count else None

    def probabilities(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Return one row per input row and ``topic``, with ``probability`` and ``is_top``."""
        topics = np.unique(self.topics[self.topics != OUTLIER]).tolist()

        @arrow_udf("shares array<double>, top bigint")
        def score_topics(vector_array: pa.Array) -> pa.Array:
            probs = self.memberships(
                _to_unit_matrix(vector_array, self.centres.shape[1])
            )
            fields = [to_vectors(probs), _stable_argmax(probs)]
            return pa.StructArray.from_arrays(fields, ["shares", "top"])

        other_cols = [column for column in df.columns if column != vector_col]
        scored = df.filter(lit(bool(topics))).select(
            *other_cols, score_topics(vector_col).alias("_weighed")
        )
        probs = posexplode_outer("_weighed.shares").alias("_place", "probability")
        return scored.select(*other_cols, "_weighed.top", probs).select(
            *other_cols,
            array_literal(topics, "int")[col("_place")].alias("topic"),
            "probability",
            (col("_place") == col("top")).alias("is_top"),
        )
