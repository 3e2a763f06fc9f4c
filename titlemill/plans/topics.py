"""Jobs that summarize, compare and assign predefined topics (the papers' curated labels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count_if, posexplode, struct, when

from titlemill.functions import vectors
from titlemill.functions.missing import publication_year
from titlemill.operators.centroids import (
    MIN_COSINE,
    OUTLIER,
    CentroidModel,
    compute_centroids,
    select_representatives,
)
from titlemill.operators.coherence import compute_coherence
from titlemill.operators.joins import broadcast_if_small, lookup
from titlemill.operators.topic_terms import TOP_TERMS, TopicTerms
from titlemill.plans.corpora import METADATA
from titlemill.runtime import materialize, resolve_output_folder
from titlemill.sources.formats import write_csv, write_table
from titlemill.sources.tables import read_table, read_tables, require_tables
from titlemill.tracking import Experiment

__all__ = [
    "assign_new_papers",
    "titles_by_topic",
    "topic_centroids",
    "topic_coherence",
    "topic_distribution",
    "topic_info",
    "topic_map",
    "topic_merge",
    "topic_probabilities",
    "topic_representatives",
    "topic_share_by_year",
    "topic_similarity",
    "topic_term_weights",
]

ALL_TOPICS = "all"
MERGE_SIMILARITY_THRESHOLD = 0.35


def parse_topic_query(topic_query: str | int) -> int | None:
    """Parse a topic query into a topic ID, or ``None`` for ``all``."""
    if topic_query == ALL_TOPICS:
        return None
    try:
        return int(topic_query)
    except ValueError:
        raise ValueError(
            f"A topic query is 'all' or one number, not {topic_query!r}."
        ) from None


def filter_by_topic(rows: DataFrame, topic: int | None) -> DataFrame:
    """Filter ``rows`` to one topic, or return all rows if ``topic`` is ``None``."""
    return rows if topic is None else rows.filter(col("topic") == topic)


def compute_yearly_shares(papers: DataFrame) -> DataFrame:
    """Compute each non-outlier topic's paper count and percentage per ``pub_year``."""
    papers_with_year = papers.dropna(subset="pub_year")
    paper_counts = papers_with_year.groupBy("pub_year", "topic").agg(
        F.count("*").alias("n_papers")
    )
    percentage = (
        100 * col("n_papers") / F.sum("n_papers").over(Window.partitionBy("pub_year"))
    )
    return paper_counts.withColumn("percentage", percentage).filter(
        col("topic") != OUTLIER
    )


def _read_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "paper_vectors").filter(
        col("label").isNotNull()
    )
    return labelled.select(METADATA.key, col("label").alias("topic"))


def _count_topic_terms(spark: SparkSession, data_dir: str) -> TopicTerms:
    require_tables(spark, data_dir, METADATA.table, "paper_vectors", "word_lists")
    documents = METADATA.terms(spark, data_dir).join(
        _read_topic_labels(spark, data_dir), METADATA.key
    )
    return TopicTerms.count(documents)


def topic_term_weights(
    spark: SparkSession, data_dir: str, *, count: int = TOP_TERMS
) -> DataFrame:
    """Rank each topic's unigrams and bigrams by class-based TF-IDF.

    A term has a high weight if it is frequent in the topic and rare elsewhere. Returns each topic's
    top ``count`` terms with their rank ``place``, frequency ``f`` and ``weight``.
    """
    return _count_topic_terms(spark, data_dir).top_terms(count)


def topic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic with its size, display name and top words.

    Returns one row per topic, including the outlier topic -1. The name combines the topic ID with
    the four highest-weighted terms, and ``top_words`` lists the top five.
    """
    return _count_topic_terms(spark, data_dir).info()


def topic_coherence(
    spark: SparkSession, data_dir: str, *, count: int = TOP_TERMS
) -> DataFrame:
    """Score each topic's coherence, from -1 to 1, by how often its top words co-occur in papers.

    Returns one row per topic that has at least two words. A score near 0 means that they co-occur
    only by chance, so the topic mixes unrelated subjects.
    """
    require_tables(spark, data_dir, METADATA.table, "paper_vectors", "word_lists")
    papers = materialize(METADATA.terms(spark, data_dir))
    labelled = papers.join(_read_topic_labels(spark, data_dir), METADATA.key)
    top_terms = TopicTerms.count(labelled, with_bigrams=False).top_terms(count)
    return compute_coherence(papers, METADATA.key, top_terms, count)


def titles_by_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic_query: str | int = ALL_TOPICS,
) -> DataFrame:
    """Add the topic name to every paper and export the titles of one topic, or of ``all``.

    Returns the papers matching the query; ``all`` includes unlabelled papers with a null topic.

    Writes the table ``papers``, partitioned by topic, and the CSV folder ``topic_<query>_titles``.
    """
    topic = parse_topic_query(topic_query)
    topic_names = materialize(
        _count_topic_terms(spark, data_dir).info().select("topic", "topic_name")
    )
    titles = read_table(spark, data_dir, METADATA.table).select(METADATA.key, "title")
    labelled = titles.join(_read_topic_labels(spark, data_dir), METADATA.key, "left")
    enriched = lookup(labelled, topic_names, "topic", row_id=METADATA.key)
    enriched = enriched.select(*titles.columns, *topic_names.columns)
    folder = resolve_output_folder(spark, output_dir, "titles_by_topic")
    # Rebalance to coalesce each small topic into one file and split large topics across tasks.
    saved_papers = write_table(
        enriched.hint("rebalance", "topic"), f"{folder}/papers", "topic"
    )
    matching_papers = filter_by_topic(saved_papers, topic)
    write_csv(
        matching_papers.select("title", "topic_name"),
        f"{folder}/topic_{topic_query}_titles",
    )
    return matching_papers


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paper count and percentage per topic; outliers count only towards the total.

    Returns one row per topic, each with the overall ``n_topics`` and ``n_outliers``. The
    percentages sum to 100 minus the outlier percentage.
    """
    paper_counts = (
        _read_topic_labels(spark, data_dir)
        .groupBy("topic")
        .agg(F.count("*").alias("n_papers"))
    )
    is_topic = col("topic") != OUTLIER
    totals = struct(
        F.sum("n_papers").alias("n_rows"),
        count_if(is_topic).alias("n_topics"),
        F.sum(when(is_topic, 0).otherwise(col("n_papers"))).alias("n_outliers"),
    )
    return (
        paper_counts.filter(is_topic)
        .withColumn("overall", paper_counts.agg(totals).scalar())
        .withColumn("percentage", 100 * col("n_papers") / col("overall.n_rows"))
        .select(
            "topic", "n_papers", "percentage", "overall.n_topics", "overall.n_outliers"
        )
    )


def topic_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of papers by publication year.

    Returns one row per year and topic with papers, showing topic trends. Outliers count towards a
    year's total, and papers without a year or label are excluded.
    """
    papers, _ = read_tables(spark, data_dir, METADATA.table, "paper_vectors")
    paper_years = papers.select(
        METADATA.key, publication_year(col("pub_year")).alias("pub_year")
    )
    return compute_yearly_shares(
        paper_years.join(_read_topic_labels(spark, data_dir), METADATA.key)
    )


def topic_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of the topics' term weights.

    Returns one row per pair ``topic_a < topic_b``, excluding outliers, with the number of shared
    terms. Use it to choose the threshold for ``topic_merge``.
    """
    return _count_topic_terms(spark, data_dir).similarities()


def topic_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = MERGE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Reduce the number of topics by merging those whose term weights are similar.

    Merges the connected components formed by pairs with similarity of at least ``min_cosine``.
    Returns each topic's ``merged_topic``, numbered by descending ``merged_size``; outliers stay -1.
    """
    return _count_topic_terms(spark, data_dir).merged(min_cosine)


def topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's 2D coordinates and size for the topic chart.

    Returns one row per topic with terms, excluding outliers. Topics with similar term weights are
    placed close together.
    """
    return _count_topic_terms(spark, data_dir).coordinates()


def topic_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the centroid of each topic's embeddings and write the table ``model``.

    Returns one row per topic and dimension ``dim``, with the mean of the papers' unit vectors and
    its L2-normalized value. ``CentroidModel.load`` reads the model to assign topics to new papers.
    """
    centroids = compute_centroids(read_table(spark, data_dir, "paper_vectors"))
    saved_centroids = write_table(
        centroids, f"{resolve_output_folder(spark, output_dir, 'centroids')}/model"
    )
    centroid = col("centre")
    components = arrays_zip(
        centroid.alias("mean_value"), vectors.l2_normalise(centroid).alias("unit_value")
    )
    exploded = saved_centroids.select(
        "topic", "n_papers", posexplode(components).alias("dim", "cell")
    )
    return exploded.select("topic", "dim", "n_papers", "cell.*")


def topic_representatives(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Select each topic's most representative papers and their titles to complement its top words.

    Returns the ``count`` papers whose embeddings are closest to their topic's centroid, ranked by
    ``place``.
    """
    papers, metadata = read_tables(spark, data_dir, "paper_vectors", METADATA.table)
    representatives = materialize(select_representatives(papers, METADATA.key, count))
    # Semi-join to the few required titles first to avoid shuffling the large metadata table.
    representative_ids = broadcast_if_small(representatives.select(METADATA.key))
    titles = metadata.select(METADATA.key, "title").join(
        representative_ids, METADATA.key, "left_semi"
    )
    return representatives.join(titles, METADATA.key, "left").select(
        *representatives.columns, "title"
    )


def topic_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each paper's topic membership probabilities and log the mean top probability.

    Returns one row per topic for each paper with a valid embedding. The probabilities are the
    softmax of the cosine similarities to the centroids, and ``is_top`` flags the highest.
    """
    papers = read_table(spark, data_dir, "paper_vectors")
    valid_papers = papers.filter(vectors.has_direction(col("embedding")))
    model = CentroidModel.from_table(compute_centroids(papers))
    valid_papers = valid_papers.select(METADATA.key, "embedding")
    folder = resolve_output_folder(spark, output_dir, "topic_probabilities")
    with Experiment.start(spark, folder, "topics").run("topic_probabilities") as run:
        run.metrics(
            mean_top_probability=model.mean_top_probability(valid_papers, "embedding")
        )
    return model.probabilities(valid_papers, "embedding")


def assign_new_papers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Assign each unlabelled paper to its nearest topic, or mark it as an outlier.

    The centroids of the labelled papers are saved as ``model`` and reloaded for the assignment.

    Returns each unlabelled paper's ``topic`` and highest ``cosine`` similarity. The topic is -1 if
    the similarity is below ``min_cosine`` or the embedding is invalid.
    """
    papers = read_table(spark, data_dir, "paper_vectors")
    model_path = f"{resolve_output_folder(spark, output_dir, 'assign_papers')}/model"
    CentroidModel.from_table(compute_centroids(papers), min_cosine).save(
        spark, model_path
    )
    embedding = col("embedding")
    assignments = CentroidModel.load(spark, model_path).assign(
        papers.filter(col("label").isNull()),
        when(vectors.is_complete(embedding), embedding),
    )
    return assignments.select(METADATA.key, "topic", "cosine")
