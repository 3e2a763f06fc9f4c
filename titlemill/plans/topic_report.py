"""Reporting job for learned topics. See ``topics`` for the jobs on predefined topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from titlemill.functions.tokens import terms
from titlemill.operators.coherence import compute_coherence
from titlemill.operators.encoders import Encoder
from titlemill.operators.joins import lookup
from titlemill.operators.topic_model import TopicModel
from titlemill.operators.topic_terms import TOP_TERMS, TopicTerms
from titlemill.plans.corpora import METADATA, Cleaning, get_corpus
from titlemill.plans.topic_stage import TopicStage, with_content
from titlemill.plans.topics import compute_yearly_shares
from titlemill.runtime import run_concurrently, materialize, resolve_output_folder
from titlemill.sources.formats import write_table
from titlemill.tracking import Experiment

__all__ = ["learned_topic_report"]


def _summarize_topics(
    documents: DataFrame, key: str, topic_terms: TopicTerms
) -> DataFrame:
    """Return each topic's size, top ``terms`` and ``weights``, coherence and nearest topic."""
    sorted_terms = sort_array(collect_list(struct("place", "term", "weight"))).alias(
        "leaders"
    )
    top_terms = topic_terms.leading_terms.groupBy("topic").agg(sorted_terms)
    top_unigrams = TopicTerms.count(documents, with_bigrams=False).top_terms()
    return (
        topic_terms.sizes()
        .join(top_terms, "topic", "left")
        .join(
            compute_coherence(documents, key, top_unigrams, TOP_TERMS), "topic", "left"
        )
        .join(topic_terms.nearest(), "topic", "left")
        .withColumn("terms", coalesce("leaders.term", array()))
        .withColumn("weights", coalesce("leaders.weight", array()))
        .drop("leaders", "n_pairs")
    )


def learned_topic_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus: str = METADATA.name,
    model_dir: str | None = None,
    encoder: Encoder | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Report each learned topic's weighted terms, coherence, nearest topic and yearly share.

    Uses the saved model in ``model_dir`` if given; otherwise fits and saves a new model first.
    Returns every row of the corpus with its topic's summary and that topic's percentage of the
    papers in the row's publication year.

    Writes the tables ``topic_report`` and ``year_shares`` (empty if no row has a year).
    """
    selected_corpus = get_corpus(corpus)
    stage = TopicStage.prepare(
        spark, data_dir, selected_corpus.table, encoder=encoder, cleaning=cleaning
    )
    table = stage.cleaned.table(selected_corpus)
    key = selected_corpus.key
    terms_col = terms(col("content"), stage.cleaned.cleaner.stop_words).alias("terms")
    year_col = col("pub_year") if "pub_year" in table.columns else lit(None).cast("int")
    document_cols = (key, "content", "topic", year_col.alias("pub_year"))
    folder = resolve_output_folder(spark, output_dir, "topic_report")
    with Experiment.start(spark, folder, "topics").run(f"topics_{corpus}") as run:
        run.params(input=stage.cleaned.source(selected_corpus))
        if model_dir is None:
            learned_topics = stage.discover(run, with_content(table), [key])
            documents, topic_terms = (
                learned_topics.labelled.select(*document_cols),
                learned_topics.terms,
            )
        else:
            model = TopicModel.load(spark, model_dir)
            documents = model.apply(with_content(table), [key], stage.encoder)
            documents = materialize(documents.select(*document_cols))
            topic_terms = TopicTerms.count(documents.select("topic", terms_col))
        topic_summary = _summarize_topics(
            documents.select(key, "topic", terms_col), key, topic_terms
        )
        topic_summary, yearly_shares = run_concurrently(
            spark,
            lambda: write_table(topic_summary, run.artifact("topic_report")),
            lambda: write_table(
                compute_yearly_shares(documents), run.artifact("year_shares")
            ),
        )
    topic_year = struct("topic", "pub_year").alias("topic_year")
    yearly_shares = yearly_shares.select(
        topic_year, col("percentage").alias("year_percentage")
    )
    documents_with_shares = lookup(
        documents.select("*", topic_year), yearly_shares, "topic_year", row_id=key
    )
    summary_cols = (
        "topic",
        "n_papers",
        "terms",
        "weights",
        "nearest_topic",
        "nearest_cosine",
    )
    report = lookup(documents_with_shares, topic_summary, "topic", row_id=key)
    return report.select(key, "content", *summary_cols, "pub_year", "year_percentage")
