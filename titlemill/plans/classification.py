"""Jobs that train random forests on labelled papers and evaluate predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from titlemill.functions.vectors import DIMENSION, is_complete, vector_status
from titlemill.operators import evaluation
from titlemill.operators.forest import (
    DEFAULT_DEPTH,
    N_TREES,
    Forest,
    TrainingSet,
    fit_forests,
)
from titlemill.operators.forest_grid import ForestGrid, GridForest
from titlemill.operators.points import SEED
from titlemill.operators.splits import TEST_FRACTION, with_test_flag
from titlemill.plans.corpora import METADATA
from titlemill.plans.features import fit_paper_tfidf
from titlemill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
    repartition_across_cores,
)
from titlemill.sources.formats import write_csv, write_table
from titlemill.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_tables,
    require_tables,
)
from titlemill.tracking import Experiment, Run

__all__ = [
    "classification_scores",
    "classify_papers_by_text",
    "classify_vector_sets",
    "confusion_matrix",
    "forest_feature_importance",
    "forest_grid_search",
    "forest_train_predict",
    "split_train_test",
]

GRID_TREES = (10, 50, 100)
GRID_DEPTHS = (None, 5, 10)
VECTOR_SETS = ("paper_vectors", "embeddings")

_GRID_SCHEMA = """
    run_name string, n_estimators int, max_depth int, n_train bigint, n_test bigint,
    accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double,
    place int"""


@dataclass(frozen=True)
class _Dataset:
    """Materialized labelled rows with ``features`` and ``is_test``, plus metadata for logging."""

    rows: DataFrame
    train: TrainingSet
    feature_names: Sequence[str]
    size: int
    n_classes: int

    @classmethod
    def split(
        cls,
        labelled_df: DataFrame,
        feature_names: Sequence[str],
        max_rows: int | None = None,
    ) -> _Dataset:
        materialized_df = materialize(
            labelled_df.select(METADATA.key, "label", "features")
        )
        split_df = with_test_flag(materialized_df, METADATA.key)
        train, (size, n_classes) = run_concurrently(
            split_df.sparkSession,
            lambda: TrainingSet.of(
                split_df.filter(~col("is_test")), METADATA.key, max_rows
            ),
            split_df.agg(count("*"), count_distinct("label")).first,
        )
        return cls(split_df, train, feature_names, size, n_classes)

    def log(self, run: Run, n_trees: int, max_depth: int | None) -> None:
        run.params(model_type="RandomForestClassifier", random_state=SEED)
        run.params(n_estimators=n_trees, max_depth=str(max_depth))
        run.metrics(dataset_size=self.size, n_features=len(self.feature_names))
        run.metrics(n_classes=self.n_classes, n_fitted_rows=self.train.n_rows)

    def grow(self, run: Run, n_trees: int, max_depth: int | None) -> Forest:
        self.log(run, n_trees, max_depth)
        return fit_forests(self.train, [n_trees], max_depth)[n_trees]


def _run_name(n_trees: int, max_depth: int | None) -> str:
    return f"rf_n{n_trees}_d{max_depth}"


def _labelled_vectors(papers_df: DataFrame) -> DataFrame:
    return papers_df.filter(is_complete(col("embedding")) & col("label").isNotNull())


def _embedding_feature_names(dimension: int) -> list[str]:
    return [f"embedding (dim {i})" for i in range(dimension)]


def _load_embedding_dataset(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> _Dataset:
    papers_df = _labelled_vectors(
        repartition_across_cores(
            read_table(spark, data_dir, "paper_vectors"), METADATA.key
        )
    )
    features_df = papers_df.withColumn("features", array_to_vector("embedding"))
    return _Dataset.split(features_df, _embedding_feature_names(DIMENSION), max_rows)


def _predict_held_out(forest: Forest, dataset: _Dataset) -> DataFrame:
    # Each task deserializes the whole forest, so cap the partitions at the training task count.
    return forest.predict(
        dataset.rows.filter("is_test").coalesce(dataset.train.n_tasks)
    )


def _score_held_out(run: Run, predictions_df: DataFrame) -> Row:
    counts_df = materialize(evaluation.count_label_predictions(predictions_df))
    write_table(
        evaluation.build_confusion_matrix(counts_df), run.artifact("confusion_matrix")
    )
    scores = evaluation.scores(counts_df).first()
    run.metrics(accuracy=scores.accuracy, precision=scores.weighted_precision)
    run.metrics(recall=scores.weighted_recall, f1_score=scores.weighted_f1)
    return scores


def _save_importances(
    run: Run, forest: Forest | GridForest, dataset: _Dataset
) -> DataFrame:
    importances_df = forest.importances(
        dataset.rows.sparkSession, dataset.feature_names
    )
    sorted_df = importances_df.coalesce(1).sortWithinPartitions("place")
    write_csv(
        sorted_df.select("feature", "importance"), run.artifact("feature_importance")
    )
    run.metrics(**{row.metric_key: row.importance for row in importances_df.collect()})
    return importances_df


def _score_and_save(
    run: Run,
    forest: Forest | GridForest,
    dataset: _Dataset,
    test_predictions_df: DataFrame,
) -> Row:
    spark = dataset.rows.sparkSession
    scores, *_ = run_concurrently(
        spark,
        lambda: _score_held_out(run, test_predictions_df),
        lambda: _save_importances(run, forest, dataset),
        lambda: forest.save(spark, run.artifact("model")),
    )
    return scores


def _data_split() -> Column:
    is_test = col("is_test")
    return (
        when(is_test, "test")
        .when(~is_test, "train")
        .otherwise("new")
        .alias("data_split")
    )


def _start_experiment(spark: SparkSession, output_dir: str | None) -> Experiment:
    return Experiment.start(
        spark, resolve_output_folder(spark, output_dir, "forest"), "forest"
    )


def forest_train_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trees: int = N_TREES,
    max_depth: int | None = DEFAULT_DEPTH,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train a forest on labelled embeddings, evaluate it on a 20% test set and predict all rows.

    Returns every valid paper with its ``label``, ``prediction`` and ``is_test`` flag.
    ``max_training_rows`` caps the training set at roughly that many rows by random sampling.

    Writes ``model``, ``confusion_matrix`` and ``feature_importance``, and logs the test metrics.
    """
    dataset = _load_embedding_dataset(spark, data_dir, max_training_rows)
    with _start_experiment(spark, output_dir).run(_run_name(n_trees, max_depth)) as run:
        forest = dataset.grow(run, n_trees, max_depth)
        _score_and_save(run, forest, dataset, _predict_held_out(forest, dataset))
    return forest.predict(dataset.rows).drop("features")


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tree_counts: Sequence[int] = GRID_TREES,
    depths: Sequence[int | None] = GRID_DEPTHS,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train a forest for each tree count and depth on one split, and rank them by accuracy.

    The forests share their first trees and upper levels, so differences come from the extra trees
    and depth rather than random variation. Each is logged as a separate run with its model, feature
    importances and confusion matrix.

    Returns one row per forest with its test metrics and rank (``place``). A depth of ``None`` means
    unlimited. All training rows are used unless ``max_training_rows`` is set, which caps the
    training set at roughly that many rows by random sampling.
    """
    dataset = _load_embedding_dataset(spark, data_dir, max_training_rows)
    experiment = _start_experiment(spark, output_dir)
    grid = ForestGrid.grow(dataset.train, tree_counts, depths)
    grid_predictions_df = materialize(
        grid.predict(dataset.rows.filter("is_test"), METADATA.key)
    )

    def evaluate_forest(n_trees: int, max_depth: int | None) -> Row:
        run_name = _run_name(n_trees, max_depth)
        forest = grid.forest(n_trees, max_depth)
        predictions_df = grid_predictions_df.select(
            "label", col(forest.name).alias("prediction")
        )
        with experiment.run(run_name, experiment.run_folder(run_name)) as run:
            dataset.log(run, n_trees, max_depth)
            scores = _score_and_save(run, forest, dataset, predictions_df).asDict()
        n_test = scores.pop("n_rows")
        sizes = {"n_train": dataset.size - n_test, "n_test": n_test}
        return Row(
            run_name=run_name,
            n_estimators=n_trees,
            max_depth=max_depth,
            **sizes,
            **scores,
        )

    param_grid = product(grid.tree_counts, depths)
    trials = run_concurrently(
        spark, *(partial(evaluate_forest, *params) for params in param_grid)
    )
    ranked = enumerate(
        sorted(trials, key=lambda trial: (-trial.accuracy, trial.run_name)), start=1
    )
    return create_small_dataframe(
        spark, [(*trial, rank) for rank, trial in ranked], _GRID_SCHEMA
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the embedding dimensions by random forest feature importance.

    Returns one row per dimension with its fraction of the total decrease in Gini impurity, which
    shows the features the forest relies on.

    Writes the CSV folder ``feature_importance`` and logs each importance as a metric.
    """
    dataset = _load_embedding_dataset(spark, data_dir)
    with _start_experiment(spark, output_dir).run(
        _run_name(N_TREES, DEFAULT_DEPTH)
    ) as run:
        return _save_importances(
            run, dataset.grow(run, N_TREES, DEFAULT_DEPTH), dataset
        )


def classify_papers_by_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest on the TF-IDF features of labelled papers and predict every paper's subject.

    Returns every paper with its ``prediction`` and ``data_split``: ``train``, ``test``, or ``new``
    if unlabelled. Papers do not need an embedding.

    Writes ``model`` and the ``vocabulary`` it requires, and logs the test metrics.
    """
    *_, papers_df = read_tables(
        spark, data_dir, METADATA.table, "word_lists", "paper_vectors"
    )
    labels_df = papers_df.select(METADATA.key, "label").filter(col("label").isNotNull())
    documents_df, tfidf = fit_paper_tfidf(spark, data_dir)
    features_df = tfidf.with_features(documents_df).select(METADATA.key, "features")
    dataset = _Dataset.split(features_df.join(labels_df, METADATA.key), tfidf.terms)
    with _start_experiment(spark, output_dir).run("rf_text") as run:
        forest = dataset.grow(run, N_TREES, DEFAULT_DEPTH)
        _score_and_save(run, forest, dataset, _predict_held_out(forest, dataset))
        tfidf.save(spark, run.artifact("vocabulary"))
    return (
        forest.predict(features_df)
        .join(dataset.rows.drop("features"), METADATA.key, "left")
        .select(METADATA.key, "label", _data_split(), "prediction")
    )


def _classify_vector_set(table: DataFrame, run: Run) -> DataFrame:
    key, embedding = METADATA.key, col("embedding")
    vectors_df = table.select(
        col(table.columns[0]).cast("bigint").alias(key), "label", embedding
    )
    dimension_counts_df = (
        vectors_df.groupBy(array_size(embedding).alias("width"))
        .count()
        .filter("width > 0")
    )
    dimension = (
        dimension_counts_df.agg(max_by("width", struct("count", "width"))).first()[0]
        or 1
    )
    status_df = vectors_df.select(
        col(key).alias("source_id"), vector_status(embedding, dimension).alias("reason")
    )
    write_table(
        status_df.filter(~col("reason").isin("ok", "zero")), run.artifact("set_aside")
    )

    valid_df = repartition_across_cores(vectors_df, key).filter(
        is_complete(embedding, dimension)
    )
    valid_df = valid_df.withColumn("features", array_to_vector(embedding)).drop(
        "embedding"
    )
    labelled_df = valid_df.filter("label IS NOT NULL")
    unlabelled_df = valid_df.filter("label IS NULL")
    if labelled_df.limit(2).count() < 2:
        # A single labelled row goes to the test set, leaving no training data.
        is_test = when(col("label").isNotNull(), True)
        predictions_df = valid_df.withColumns(
            {"is_test": is_test, "prediction": lit(None).cast("int")}
        )
    else:
        dataset = _Dataset.split(labelled_df, _embedding_feature_names(dimension))
        trained_forest = dataset.grow(run, N_TREES, DEFAULT_DEPTH)
        _score_and_save(
            run, trained_forest, dataset, _predict_held_out(trained_forest, dataset)
        )
        loaded_forest = Forest.load(table.sparkSession, run.artifact("model"))
        predictions_df = loaded_forest.predict(
            dataset.rows.unionByName(unlabelled_df, allowMissingColumns=True)
        )
    n_features = lit(dimension).alias("n_features")
    return predictions_df.select(key, n_features, "label", _data_split(), "prediction")


def classify_vector_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vector_sets: Sequence[str] = VECTOR_SETS,
) -> DataFrame:
    """Train, evaluate and apply a forest for each table of labelled vectors of any dimension.

    Each table must have an ID as its first column, plus ``embedding`` and ``label``. The expected
    dimension is the most frequent vector length, with ties going to the largest. Returns every
    vector that has this dimension and only finite values, with the saved model's ``prediction``
    and its ``data_split``: ``train``, ``test``, or ``new`` if unlabelled.

    Writes one folder per table with the same artifacts as ``forest_train_predict``, plus
    ``set_aside``, which lists the invalid rows and their rejection reasons.
    """
    require_tables(spark, data_dir, *vector_sets)
    experiment = _start_experiment(spark, output_dir)

    def classify_table(name: str) -> DataFrame:
        with experiment.run(f"rf_{name}", f"{experiment.folder}/{name}") as run:
            predictions_df = _classify_vector_set(
                read_with_inferred_schema(spark, data_dir, name), run
            )
        return predictions_df.select(lit(name).alias("vector_set"), "*")

    results = run_concurrently(
        spark, *(partial(classify_table, name) for name in vector_sets)
    )
    return reduce(DataFrame.union, results).withColumnRenamed(METADATA.key, "source_id")


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled vectors.

    Returns each valid labelled paper with an ``is_test`` flag. The test set size is exactly
    ``test_share`` times the row count, rounded up. The forest jobs use the same test set.
    """
    labelled_df = _labelled_vectors(read_table(spark, data_dir, "paper_vectors"))
    return with_test_flag(
        labelled_df.select(METADATA.key, "label"), METADATA.key, test_share, seed
    )


def _tagger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    papers_df = read_table(spark, data_dir, "paper_vectors")
    return evaluation.count_label_predictions(
        papers_df.withColumnRenamed("tagger_label", "prediction")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the curated labels against the source ``tagger_label``.

    Returns the count ``n`` for every (``label``, ``prediction``) pair, including zero counts, to
    show which subjects are confused with each other.
    """
    return evaluation.build_confusion_matrix(
        materialize(_tagger_counts(spark, data_dir))
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for the source ``tagger_label``.

    Returns one row. Classes are weighted by their support in the curated labels. Papers missing
    either ``label`` or ``tagger_label`` are excluded.
    """
    return evaluation.scores(_tagger_counts(spark, data_dir))
