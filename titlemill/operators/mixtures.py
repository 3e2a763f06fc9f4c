"""Topic modelling with Spark ML's online latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, arrays_zip, col, posexplode

from titlemill.functions.literals import array_literal
from titlemill.operators.points import SEED
from titlemill.operators.topic_terms import TOP_TERMS
from titlemill.runtime import materialize

N_TOPICS = 10
MAX_ITERATIONS = 20
DOCUMENTS_PER_TASK = 25_000


def repartition_evenly(
    documents_df: DataFrame, key: str, n_documents: int
) -> DataFrame:
    """Materialize documents in evenly sized partitions, with an equal partition count per core.

    Each training iteration waits for its slowest task, so keeping the partitioning of the input
    files would leave cores idle in every iteration.
    """
    n_cores = documents_df.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(
        math.ceil(n_documents / (n_cores * DOCUMENTS_PER_TASK)), 1
    )
    return materialize(documents_df.repartition(n_cores * partitions_per_core, key))


def fit_lda(documents_df: DataFrame, k: int = N_TOPICS) -> LDAModel:
    """Fit ``k`` topics to the materialized ``counts`` vectors, using all rows in each iteration."""
    lda = LDA(
        featuresCol="counts",
        k=k,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        subsamplingRate=1.0,
        # With Spark's default of 1024, a short fit barely moves from its random initialisation.
        learningOffset=1.0,
    )
    return lda.fit(documents_df)


def with_topic_distribution(model: LDAModel, documents_df: DataFrame) -> DataFrame:
    """Add each document's topic distribution (``mixture``) and dominant ``topic`` (first on ties)."""
    scored_df = model.transform(documents_df).withColumn(
        "mixture", vector_to_array("topicDistribution")
    )
    topic = (array_position("mixture", array_max("mixture")) - 1).cast("int")
    return scored_df.select(*documents_df.columns, topic.alias("topic"), "mixture")


def get_top_terms(
    model: LDAModel, vocabulary: Sequence[str], n_terms: int = TOP_TERMS
) -> DataFrame:
    """Return each topic's most probable terms with their rank (``place``) and ``probability``."""
    exploded_terms = posexplode(arrays_zip("termIndices", "termWeights")).alias(
        "pos", "cell"
    )
    topic_terms_df = model.describeTopics(n_terms).select("topic", exploded_terms)
    return topic_terms_df.select(
        "topic",
        (col("pos") + 1).alias("place"),
        array_literal(vocabulary, "string")[col("cell.termIndices")].alias("term"),
        col("cell.termWeights").alias("probability"),
    )
