"""Build ``word_lists`` rows from Spark's stop words and WordNet's dictionary files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size, split, trim

from titlemill.runtime import create_small_dataframe
from titlemill.sources.tables import SCHEMAS

NOUN_INDEX = "index.noun"
NOUN_EXCEPTIONS = "noun.exc"


def load_default_stop_words(
    spark: SparkSession, language_codes: Mapping[str, str]
) -> DataFrame:
    """Load Spark's default stop words, given a mapping of language names to codes."""
    rows = (
        (word, f"stop_{code}", None)
        for language, code in language_codes.items()
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    return create_small_dataframe(spark, rows, SCHEMAS["word_lists"])


def _fields(spark: SparkSession, path: str) -> DataFrame:
    # Skip the license text, whose lines start with whitespace.
    entries = spark.read.text(path).filter(col("value").rlike(r"\A\S"))
    return entries.select(split(trim("value"), " ").alias("fields"))


def read_wordnet_nouns(spark: SparkSession, directory: str) -> DataFrame:
    """Read nouns and irregular plurals from a WordNet database directory."""
    word = col("fields")[0].alias("word")
    nouns = _fields(spark, f"{directory}/{NOUN_INDEX}").select(
        word, lit("noun").alias("list_name")
    )
    irregular_plurals = _fields(spark, f"{directory}/{NOUN_EXCEPTIONS}").select(
        word,
        lit("irregular").alias("list_name"),
        explode(F.slice("fields", 2, size("fields"))).alias("base_form"),
    )
    return nouns.unionByName(irregular_plurals, allowMissingColumns=True)
