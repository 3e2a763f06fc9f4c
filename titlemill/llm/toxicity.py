"""Toxicity scoring using gradient-boosted trees with isotonic calibration.

The classifier uses only dense features: hit densities from a learned lexicon, proximity of hits to
second-person pronouns, and the rates of uppercase words, punctuation and obfuscated words.
It is trained on three quarters of the examples and calibrated on the held-out quarter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from titlemill.llm.groups import unnest, row_struct
from titlemill.llm.toxic_features import toxicity_features
from titlemill.llm.toxic_lexicon import FULL_VIEW, N_FOLDS, Lexicon, learn_lexicon
from titlemill.runtime import materialize, create_small_dataframe

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5

_GBT_PARAMS = {
    "maxIter": 16,
    "maxDepth": 3,
    "stepSize": 0.25,
    "minInstancesPerNode": 3,
    "seed": 42,
}
# Isotonic calibration has flat regions. Blending in the raw probability preserves ranking there.
_RAW_SCORE_WEIGHT = 0.01


def _features(text: Column, view: Column, lexicon: Lexicon) -> Column:
    return array_to_vector(toxicity_features(text, view, lexicon)).alias("features")


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array(col("probability"))[1]
    return gbt_model.transform(df).select(*df.columns, raw_score.alias("raw"))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. Falls back to ``base_rate`` unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, with ``summary`` last as a completion marker."""
        is_fitted = self.trees is not None
        if is_fitted:
            self.lexicon.save(spark, f"{path}/lexicon")
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        summary = [(self.base_rate, is_fitted)]
        summary = create_small_dataframe(
            spark, summary, "base_rate double, is_fitted boolean"
        )
        summary.coalesce(1).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a model written by ``save``."""
        base_rate, is_fitted = spark.read.parquet(f"{path}/summary").first()
        if not is_fitted:
            return cls(base_rate)
        return cls(
            base_rate,
            Lexicon.load(spark, f"{path}/lexicon"),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is >= 0.5, else 0.

        Scores depend only on the full text, so identical texts get identical scores. Null text is
        treated as empty, and an empty input gives an empty result. No shuffle is required.
        """
        if self.trees is None:
            scored = docs.withColumn("score", lit(self.base_rate))
        else:
            features = _features(docs[text_col], lit(FULL_VIEW), self.lexicon)
            raw_scores = _with_raw_score(
                docs.select(row_struct(), features), self.trees
            )
            score = (1 - _RAW_SCORE_WEIGHT) * col(
                "calibrated"
            ) + _RAW_SCORE_WEIGHT * col("raw")
            scored = unnest(self.calibration.transform(raw_scores), score=score)
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, leaving all columns unchanged."""
        nested = docs.select(row_struct(), docs[text_col].alias("text"))
        return unnest(self.score(nested).filter("predicted = 0"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts by id hash, with their ``label`` and ``fold``."""
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    text = F.min(coalesce("text", lit(""))).alias("text")
    texts = docs.join(broadcast(sampled_labels), "id").groupBy("id", "label").agg(text)
    examples = texts.groupBy("text").agg(F.max("label").alias("label"))
    return materialize(examples.withColumn("fold", pmod(xxhash64("text"), N_FOLDS)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    known_terms: Iterable[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_training_rows`` labelled documents.

    ``known_terms`` are treated as toxic regardless of the labels. Labels that are not 0 or 1, or
    have no matching document, are ignored. Duplicate texts and ids count once, as toxic if any of
    their labels is toxic. If there are too few examples to split, all are used for both training
    and calibration.
    """
    examples = _sample_training_examples(
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
        labels.select(
            labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
        ),
        max_training_rows,
    )
    examples = examples.withColumn("calibrates", crc32("text") % 4 == 0)
    counts = examples.groupBy("label", "calibrates").count().collect()
    n_examples = sum(n for *_, n in counts)
    n_toxic = sum(label * n for label, _, n in counts)
    base_rate = n_toxic / max(n_examples, 1)
    if n_toxic in (0, n_examples):
        return ToxicityModel(base_rate)

    lexicon = learn_lexicon(examples, base_rate, known_terms)
    features = _features(col("text"), col("fold"), lexicon)
    features_df = examples.select(
        features, "label", "calibrates", xxhash64("text").alias("order")
    )
    # The sample is small, so a single partition trains fastest. Sorting makes the fit reproducible.
    features_df = materialize(features_df.repartition(1).sortWithinPartitions("order"))
    train_df = holdout_df = features_df
    if len(counts) == 4:
        train_df = features_df.filter("NOT calibrates")
        holdout_df = features_df.filter("calibrates")
    gbt_model = GBTClassifier(**_GBT_PARAMS).fit(train_df)
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        isotonic.fit(_with_raw_score(holdout_df, gbt_model)),
    )
