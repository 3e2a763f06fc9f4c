"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact and near duplicates, pseudonymise PII and pack the
remaining documents. Each stage processes the full output of the previous one. Results are written
to Parquet and read back, so executor loss never requires recomputing more than one stage.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty and remains null. Deduplication keeps the smallest id, keeps a null id only if
there is no other, and keeps one of any identical rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.llm import jobs
from titlemill.llm.exact_dedup import drop_exact_duplicates
from titlemill.llm.pii import pseudonymise
from titlemill.llm.simhash import drop_near_duplicates
from titlemill.runtime import resolve_output_folder
from titlemill.sources.tables import read_with_inferred_schema


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with keyed, format-preserving pseudonyms."""
    return pseudonymise(docs, jobs.get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and its position in a packed sequence."""
    return jobs.pack_documents(docs, with_ids=True)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new directory named by stage."""
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
