"""Spark ML random forest for arbitrary integer labels, trained as small subforests.

Between tree levels, a single process works on all trees while the cluster is idle. Because trees
are independent, fitting several subforests concurrently gives an equivalent ensemble, improves
cluster utilisation, and lets a larger forest reuse the trees of a smaller one.
"""

from __future__ import annotations

import math
import random
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, concat, lit, zip_with

from titlemill.functions.literals import array_literal
from titlemill.functions.text import log_key
from titlemill.operators.evaluation import MAX_CLASSES
from titlemill.operators.points import SEED, random_draw
from titlemill.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from titlemill.sources.formats import write_table

N_TREES = 100
DEFAULT_DEPTH = 10
MAX_BINS = 32
TREES_PER_SUBFOREST = 10
# Spark's maximum tree depth, used when no depth limit is requested.
MAX_SUPPORTED_DEPTH = 30

# Each task builds a histogram per active node, so it needs many rows to amortise the cost.
# Bootstrap samples are drawn per task, so partitioning must depend on the data, not the cluster.
_ROWS_PER_TASK = 50_000
_SAMPLE_SEED = SEED + 1


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``features`` and class indices, partitioned for reuse across fits."""

    rows: DataFrame
    classes: list[int]
    n_rows: int
    n_tasks: int

    @classmethod
    def of(
        cls, labelled: DataFrame, key: str, max_rows: int | None = None
    ) -> TrainingSet:
        """Partition and sort rows of ``features`` and ``label`` by ``key`` for reproducible fits.

        Inputs larger than ``max_rows`` are deterministically sampled to about that many rows.
        """
        if max_rows is not None:
            labelled = labelled.filter(
                random_draw(_SAMPLE_SEED, key) * labelled.count() <= max_rows
            )
        counts = collect_bounded(
            labelled.groupBy("label").count(), MAX_CLASSES, "classes"
        )
        classes = sorted(counts["label"].to_pylist())
        n_rows = sum(counts["count"].to_pylist())
        if not classes:
            raise ValueError("There are no labelled rows to train on.")
        n_tasks = math.ceil(n_rows / _ROWS_PER_TASK)
        class_index = array_position(array_literal(classes, "int"), col("label")) - 1
        # Declaring the number of classes saves Spark a scan to find it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        sorted_df = labelled.repartition(n_tasks, key).sortWithinPartitions(key)
        indexed_df = sorted_df.select(
            "features",
            class_index.cast("double").alias("label", metadata=label_metadata),
        )
        return cls(materialize(indexed_df), classes, n_rows, n_tasks)


def write_index(
    spark: SparkSession,
    path: str,
    n_subforests: int,
    classes: list[int],
    n_features: int,
) -> None:
    """Finalise a saved forest by writing the metadata table that ``Forest.load`` reads first."""
    schema = "n_groves int, classes array<int>, n_features int"
    write_table(
        create_small_dataframe(spark, [(n_subforests, classes, n_features)], schema),
        f"{path}/forest",
    )


def importance_table(
    spark: SparkSession, names: Sequence[str], totals: np.ndarray
) -> DataFrame:
    """Normalise ``totals`` into feature importances and rank them in descending order."""
    importances = (totals / (totals.sum() or 1)).tolist()
    ranked = sorted(range(len(names)), key=lambda dim: -importances[dim])
    rows = [
        (dim, names[dim], importances[dim], rank)
        for rank, dim in enumerate(ranked, start=1)
    ]
    df = create_small_dataframe(
        spark, rows, "dim int, feature string, importance double, place int"
    )
    metric_key = concat(lit("importance_"), log_key(col("feature"))).alias("metric_key")
    return df.select("dim", "feature", metric_key, "importance", "place")


def _add_votes(some: Column, more: Column) -> Column:
    return zip_with(some, more, lambda x, y: x + y)


@dataclass(frozen=True)
class Forest:
    """An ensemble of subforests over ``features``, with the original label of each class index."""

    groves: Sequence[RandomForestClassificationModel]
    classes: list[int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Read a forest written by ``save``."""
        n_subforests, classes, *_ = spark.read.parquet(f"{path}/forest").first()
        load = RandomForestClassificationModel.load
        load_jobs = (
            partial(load, f"{path}/groves/{index}") for index in range(n_subforests)
        )
        return cls(run_concurrently(spark, *load_jobs), classes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each subforest as a Spark ML model, then write the ``forest`` metadata table."""
        save_jobs = (
            partial(model.write().overwrite().save, f"{path}/groves/{index}")
            for index, model in enumerate(self.groves)
        )
        run_concurrently(spark, *save_jobs)
        write_index(
            spark, path, len(self.groves), self.classes, self.groves[0].numFeatures
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the training label with the highest mean probability across trees."""
        scored = PipelineModel(list(self.groves)).transform(df)
        votes = (vector_to_array(model.getRawPredictionCol()) for model in self.groves)
        totals = scored.select(*df.columns, reduce(_add_votes, votes).alias("_votes"))
        class_index = array_position("_votes", array_max("_votes")) - 1
        label = array_literal(self.classes, "int")[class_index]
        return totals.select(*df.columns, label.alias("prediction"))

    def importances(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return the normalised Gini importance of each feature, in descending order."""
        totals = sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.groves
        )
        return importance_table(spark, names, totals)


def fit_forests(
    train: TrainingSet,
    tree_counts: Collection[int] = (N_TREES,),
    max_depth: int | None = DEFAULT_DEPTH,
    *,
    seed: int = SEED,
) -> dict[int, Forest]:
    """Fit one forest per tree count. Each tree is trained on a bootstrap sample of all rows."""
    if min(tree_counts) < 1:
        raise ValueError("A forest needs at least one tree.")
    boundaries = sorted(
        {*range(0, max(tree_counts), TREES_PER_SUBFOREST), *tree_counts}
    )
    rng = random.Random(seed)
    estimators = [
        RandomForestClassifier(
            numTrees=end - start,
            maxDepth=MAX_SUPPORTED_DEPTH if max_depth is None else max_depth,
            maxBins=MAX_BINS,
            featureSubsetStrategy="sqrt",
            seed=rng.getrandbits(31),
            # Cache node ids per row; Spark recomputes them from lineage if an executor is lost.
            cacheNodeIds=True,
            checkpointInterval=-1,
            rawPredictionCol=f"_votes_{start}",
            probabilityCol="",
            predictionCol="",
        )
        for start, end in pairwise(boundaries)
    ]
    spark = train.rows.sparkSession
    # Each running fit caches the training data, so limit concurrency to roughly saturate the cores.
    concurrency = math.ceil(2 * spark.sparkContext.defaultParallelism / train.n_tasks)
    fit_jobs = (partial(estimator.fit, train.rows) for estimator in estimators)
    subforests = run_concurrently(spark, *fit_jobs, at_once=concurrency)
    return {
        count: Forest(subforests[: boundaries.index(count)], train.classes)
        for count in tree_counts
    }
