"""Schemas and I/O for input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from titlemill.sources import files

SCHEMAS = {
    "collect_runs": """
        run_id bigint, collector string, query_text string, max_pages int, id_limit int,
        keeps_raw boolean, started_at timestamp""",
    "result_pages": """
        page_id bigint, run_id bigint, search_query string, page_no int, body_format string,
        http_status int, body string, fetched_at timestamp""",
    "api_responses": """
        response_id bigint, run_id bigint, request_type string, search_query string,
        http_status int, body string, fetched_at timestamp""",
    "csv_files": "file_id bigint, file_name string, csv_text string, landed_at timestamp",
    "raw_titles": """
        row_id bigint, run_id bigint, search_query string, title string, authors string,
        link string, saved_at timestamp""",
    "raw_metadata": """
        record_id bigint, run_id bigint, title string, abstract string, authors string,
        venue string, publisher string, pub_year string, doi string, saved_at timestamp""",
    "paper_vectors": "record_id bigint, embedding array<float>, label int, tagger_label int",
    "request_events": """
        event_id bigint, run_id bigint, request_type string, status string, raised boolean,
        n_items int, duration_s double, ts timestamp, arrived_at timestamp""",
    "metric_samples": """
        target_host string, metric string, label_value string, ts timestamp,
        sample_value double""",
    "run_log": """
        entry_id bigint, experiment string, tracking_id string, run_name string,
        entry_kind string, entry_key string, entry_value string, ts timestamp""",
    "word_lists": "word string, list_name string, base_form string",
    "token_vectors": "token string, weights array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# By default, a file stream ignores files more than a week older than the latest one. Files moved
# or restored into a table keep their modification time and must still be processed.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast if any tables are missing, listing all of them in one error."""
    missing = [
        name for name in names if not files.exists(spark, table_path(data_dir, name))
    ]
    if missing:
        raise FileNotFoundError(
            f"Input tables absent from {data_dir}: {', '.join(missing)}"
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Check that all named tables exist, then read them with their declared schemas."""
    require_tables(spark, data_dir, *names)
    return [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate the schema."""
    require_tables(spark, data_dir, name)
    return spark.read.parquet(table_path(data_dir, name))


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table with its declared schema, filling columns missing from ``df`` with null."""
    typed_cols = (
        (col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    df.select(*typed_cols).write.mode("errorifexists").parquet(
        table_path(data_dir, name)
    )
    return read_table(df.sparkSession, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing its files in arrival order."""
    require_tables(spark, data_dir, name)
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # File streams require a directory or glob, so convert a single file's path to a glob.
        path = files.escape_glob(path.removesuffix("parquet")) + "{parquet}"
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
