"""Jobs that cluster titles and embeddings and evaluate cluster separation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from titlemill.functions import vectors
from titlemill.functions.tokens import terms
from titlemill.operators import silhouette
from titlemill.operators.centroids import OUTLIER
from titlemill.operators.kmeans import N_INIT, Clustering, fit_kmeans
from titlemill.operators.lsa import N_COMPONENTS, LsaModel
from titlemill.operators.points import SEED, distinct_points
from titlemill.operators.sweep import MAX_K, Sweep, sweep_cluster_counts
from titlemill.operators.tfidf import MAX_FEATURES, TfidfModel
from titlemill.plans.corpora import (
    CORPORA,
    METADATA,
    TITLES,
    CleanedCorpora,
    Cleaning,
    Corpus,
    get_corpus,
)
from titlemill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
    repartition_across_cores,
)
from titlemill.sources.formats import write_csv, write_table
from titlemill.sources.tables import read_table
from titlemill.tracking import Experiment, Run

__all__ = [
    "cluster_titles",
    "compare_corpus_clusterings",
    "k_sweep_scores",
    "kmeans_embeddings",
    "silhouette_euclidean",
    "silhouette_squared",
]

SAMPLE_TITLES = 5
# Titles with equal coordinates after rounding to this many decimals share one point in the chart.
CHART_DECIMALS = 2


@dataclass(frozen=True)
class _Analysis:
    rows: DataFrame
    tfidf: TfidfModel
    sweep: Sweep


def _log_sweep(run: Run, sweep: Sweep) -> None:
    run.metrics(
        **{f"silhouette_score_k{k}": score for k, score in sweep.scores.items()}
    )
    run.metrics(best_silhouette_score=sweep.best_score)
    run.params(best_k=sweep.best_k, n_init=N_INIT, random_state=SEED)


def _save_clusters(spark: SparkSession, run: Run, clustering: Clustering) -> None:
    for cluster_id, size, percentage in clustering.shares():
        run.metrics(
            **{
                f"cluster_{cluster_id}_size": size,
                f"cluster_{cluster_id}_percentage": percentage,
            }
        )
    run.tags(settled=str(clustering.is_settled))
    write_table(clustering.describe(spark).coalesce(1), run.artifact("centres"))


def _downsample_plot_points(rows: DataFrame) -> DataFrame:
    """Bin points by cluster and rounded coordinates for plotting, counting ``n_titles`` per bin."""
    rounded_coords = (F.round(axis, CHART_DECIMALS).alias(axis) for axis in ("x", "y"))
    return rows.groupBy("cluster", *rounded_coords).agg(count("*").alias("n_titles"))


def _run_clustering_analysis(
    cleaned: CleanedCorpora, corpus: Corpus, run: Run
) -> _Analysis:
    spark = cleaned.spark
    titles = cleaned.titles(corpus)
    title_terms = terms(col("cleaned_title"), cleaned.cleaner.stop_words)
    documents = materialize(titles.withColumn("terms", title_terms))
    tfidf, samples = run_concurrently(
        spark,
        lambda: TfidfModel.fit(documents),
        lambda: documents.drop("terms").orderBy(corpus.key).take(SAMPLE_TITLES),
    )
    features = tfidf.with_features(documents)
    lsa = LsaModel.fit(features, tfidf.n_documents, tfidf.width)
    projected_df = lsa.project(features).select(*titles.columns, "x", "y")
    projected_df = materialize(projected_df).withColumn("vector", array("x", "y"))
    sweep = sweep_cluster_counts(distinct_points(projected_df), tfidf.n_documents)
    clustered_df = sweep.best.assign(projected_df).select(
        *titles.columns, "x", "y", lit(sweep.best_k).alias("best_k"), "cluster"
    )

    run.params(dataset=corpus.name, input=cleaned.source(corpus))
    run.params(n_features=MAX_FEATURES, n_dimensions=N_COMPONENTS)
    run.metrics(n_records=tfidf.n_documents, vocab_size=len(tfidf))
    run.metrics(explained_variance=lsa.explained_variance)
    run.tags(
        **{
            f"sample_title_{n}": row.cleaned_title
            for n, row in enumerate(samples, start=1)
        }
    )
    run.tags(top_terms=tfidf.head())
    _log_sweep(run, sweep)
    run_concurrently(
        spark,
        lambda: _save_clusters(spark, run, sweep.best),
        lambda: write_csv(
            clustered_df.select("cleaned_title", "cluster"), run.artifact("clusters")
        ),
        lambda: write_table(
            _downsample_plot_points(clustered_df), run.artifact("chart")
        ),
    )
    return _Analysis(clustered_df, tfidf, sweep)


def cluster_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus: str = TITLES.name,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Cluster a corpus's cleaned titles on a normalised 2D LSA projection of their TF-IDF vectors.

    The number of clusters is selected by silhouette score. Writes the CSV folder ``clusters`` and
    the scatter plot tables ``chart`` and ``centres``, and logs the run.

    Returns every title with its ``x`` and ``y`` coordinates, its ``cluster`` and ``best_k``.
    """
    selected_corpus = get_corpus(corpus)
    cleaned = cleaning.open(spark, data_dir, selected_corpus.table)
    folder = resolve_output_folder(spark, output_dir, f"cluster_{corpus}")
    with Experiment.start(spark, folder, "clusters").run(f"analysis_{corpus}") as run:
        return _run_clustering_analysis(cleaned, selected_corpus, run).rows


def compare_corpus_clusterings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Cluster the titles of both corpora in one experiment and log which has better separation.

    Corpora are ranked by silhouette score. Ties go to the papers, and a missing score counts as -1.

    Returns one row per corpus with its best cluster count, its score and an ``is_better`` flag.
    """
    cleaned = cleaning.open(spark, data_dir, TITLES.table, METADATA.table)
    experiment = Experiment.start(
        spark, resolve_output_folder(spark, output_dir, "compare"), "clusters"
    )

    def analyse_corpus(corpus: Corpus) -> _Analysis:
        run_name = f"analysis_{corpus.name}"
        with experiment.run(run_name, experiment.run_folder(run_name)) as run:
            return _run_clustering_analysis(cleaned, corpus, run)

    analyses = dict(
        zip(
            CORPORA,
            run_concurrently(spark, *(partial(analyse_corpus, c) for c in CORPORA)),
        )
    )

    def get_best_score(corpus: Corpus) -> float:
        score = analyses[corpus].sweep.best_score
        return -1.0 if score is None else score

    best_corpus = (
        TITLES if get_best_score(TITLES) > get_best_score(METADATA) else METADATA
    )
    rows = []
    with experiment.run("comparison") as run:
        for corpus, analysis in analyses.items():
            sweep, tfidf = analysis.sweep, analysis.tfidf
            run.params(**{f"{corpus.name}_best_k": sweep.best_k})
            run.metrics(**{f"{corpus.name}_silhouette": sweep.best_score})
            sizes = (tfidf.n_documents, len(tfidf))
            rows.append(
                (
                    corpus.name,
                    *sizes,
                    sweep.best_k,
                    sweep.best_score,
                    corpus == best_corpus,
                )
            )
        run.tags(conclusion=f"The {best_corpus.name} corpus clusters better")
    return create_small_dataframe(
        spark,
        rows,
        "corpus string, n_records bigint, vocab_size int, best_k int, best_score double,"
        " is_better boolean",
    )


def _read_normalized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embedding = col("embedding")
    papers = repartition_across_cores(
        read_table(spark, data_dir, "paper_vectors"), METADATA.key
    )
    valid_df = papers.filter(vectors.has_direction(embedding))
    return valid_df.select(
        METADATA.key, vectors.l2_normalise(embedding).alias("vector")
    )


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = MAX_K
) -> DataFrame:
    """Run k-means on the L2-normalised paper embeddings, keeping the best of ten initialisations.

    Returns every paper with a valid embedding, its ``cluster`` and its squared distance to that
    cluster's centroid.

    Writes the table ``centres`` and logs each cluster's size.
    """
    papers = _read_normalized_embeddings(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "kmeans")
    with Experiment.start(spark, folder, "clusters").run("kmeans_embeddings") as run:
        clustering = fit_kmeans(distinct_points(papers), [k])[k]
        run.params(k=k, n_init=N_INIT, random_state=SEED)
        run.metrics(total_cost=clustering.cost)
        _save_clusters(spark, run, clustering)
    return clustering.assign(papers).drop("vector")


def k_sweep_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_k: int = MAX_K,
) -> DataFrame:
    """Score each cluster count on the paper embeddings, flag the best and log the scores.

    Returns one row per ``k`` from 2 to ``max_k``, capped at one cluster per ten papers. ``is_best``
    flags the highest silhouette score; ``total_cost`` can be used for an elbow plot.
    """
    points = distinct_points(_read_normalized_embeddings(spark, data_dir))
    n_points = points.agg(F.sum("weight")).first()[0] or 0
    folder = resolve_output_folder(spark, output_dir, "k_sweep")
    with Experiment.start(spark, folder, "clusters").run("analysis_embeddings") as run:
        sweep = sweep_cluster_counts(points, n_points, max_k)
        _log_sweep(run, sweep)
    best_k = sweep.best_k if sweep.scores else None
    return create_small_dataframe(
        spark,
        [
            (k, n_points, sweep.clusterings[k].cost, sweep.scores.get(k), k == best_k)
            for k in sweep.tried
        ],
        "k int, n_points bigint, total_cost double, silhouette double, is_best boolean",
    )


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = read_table(spark, data_dir, "paper_vectors")
    valid_df = papers.filter(
        vectors.is_complete(col("embedding")) & (col("label") != OUTLIER)
    )
    return distinct_points(valid_df.withColumnRenamed("embedding", "vector"), "label")


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the curated subjects using squared Euclidean distance.

    Returns one row per ``label`` with its mean silhouette score, from -1 to 1, and the ``overall``
    mean. Unlabelled papers and outliers are excluded.
    """
    points = _read_labelled_points(spark, data_dir)
    return silhouette.score_labels(points, vectors.DIMENSION, squared=True)


def silhouette_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Euclidean silhouette scores for the curated subjects to within 0.01.

    Returns one row per ``label`` with its mean silhouette score, from -1 to 1, and the ``overall``
    mean. The clustering jobs use this metric to select the number of clusters.
    """
    return silhouette.score_labels(
        _read_labelled_points(spark, data_dir), vectors.DIMENSION
    )
