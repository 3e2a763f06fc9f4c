"""Job that analyses previously or externally cleaned CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, transform, unwrap_udt, when

from titlemill.functions.literals import array_literal
from titlemill.functions.missing import null_if_missing
from titlemill.functions.text import content, null_to_empty
from titlemill.functions.tokens import terms
from titlemill.operators.encoders import Encoder
from titlemill.operators.profiles import profile
from titlemill.plans.features import fit_title_tfidf
from titlemill.plans.topic_stage import TopicStage
from titlemill.plans.topics import ALL_TOPICS
from titlemill.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from titlemill.sources import csv_text, files
from titlemill.sources.formats import HEADERS, write_table
from titlemill.tracking import Experiment

__all__ = ["analyze_cleaned_csv"]

MAX_COLUMNS = 1000

_KEY_COLUMNS = ("file_id", "rec_no")
_TEXT_COLUMNS = ("title", "cleaned_title", "cleaned_authors")
_ADDED_COLUMNS = ("content", "topic", "topic_name")


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the materialized records of all files at ``path`` and the union of their headers."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no cleaned CSV file or folder at {path}.")
    files_df = files.read_whole_text_files(
        spark, path, recursive=True
    ).withColumnRenamed("text", "csv_text")
    records = materialize(csv_text.split_files(files_df))
    headers = records.filter(~csv_text.is_data_record() & (size("header") > 0))
    if invalid_row := headers.filter(~csv_text.has_column("cleaned_title")).first():
        raise ValueError(
            f"{invalid_row.file_name} has no column CleanedTitle; columns found: {invalid_row.header}"
        )
    column_names = (
        headers.select(posexplode("header"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    column_names = collect_bounded(
        column_names.orderBy("pos", "col"), MAX_COLUMNS, "columns"
    )
    return records.filter(csv_text.is_data_record()), column_names["col"].to_pylist()


def _text_field(header: str) -> Column:
    return null_to_empty(null_if_missing(csv_text.get_field_by_header(header)))


def analyze_cleaned_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    topic_query: str | int = ALL_TOPICS,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run profiling, TF-IDF and topic modelling on cleaned CSV files without cleaning them again.

    ``csv_path`` is a file or a folder, read recursively, whose files may have different schemas. It
    defaults to the ``cleaned`` folder in ``data_dir``. Returns every record with its topic and the
    TF-IDF ``terms`` and ``weights`` of its cleaned title. Missing values are read as empty strings.

    Writes the ``profile``, the ``vocabulary`` and all outputs of ``topic_model_titles``.
    """
    input_path = str(csv_path or f"{data_dir}/cleaned")
    records, column_names = _read_records(spark, input_path)
    stage = TopicStage.prepare(
        spark, data_dir, topic_query=topic_query, encoder=encoder
    )
    title = col("cleaned_title")
    title_and_abstract = content(title, _text_field(HEADERS["cleaned_abstract"]))
    text = when(csv_text.has_column("cleaned_abstract"), title_and_abstract).otherwise(
        title
    )
    documents = records.withColumns(
        {name: _text_field(HEADERS[name]) for name in _TEXT_COLUMNS}
    )
    documents = documents.withColumn("content", text).drop("file_name")

    def restore_input_columns(df: DataFrame) -> DataFrame:
        input_columns = (
            name
            for name in column_names
            if name not in map(HEADERS.get, _ADDED_COLUMNS)
        )
        return df.select(
            *(_text_field(name).alias(name) for name in input_columns), *_ADDED_COLUMNS
        )

    folder = resolve_output_folder(spark, output_dir, "cleaned_csv")
    with Experiment.start(spark, folder, "analysis").run("analyze_cleaned_csv") as run:
        topic_result, tfidf, _ = run_concurrently(
            spark,
            lambda: stage.discover(run, documents, _KEY_COLUMNS, restore_input_columns),
            lambda: fit_title_tfidf(run, documents, input_path),
            lambda: write_table(profile(documents), run.artifact("profile")),
        )
    features = unwrap_udt("features")
    vocabulary = array_literal(tfidf.terms, "string")
    return tfidf.with_features(
        topic_result.rows.withColumn("terms", terms(title))
    ).select(
        *_TEXT_COLUMNS,
        "content",
        transform(features["indices"], lambda idx: vocabulary[idx]).alias("terms"),
        features["values"].alias("weights"),
        "topic",
        "topic_name",
    )
