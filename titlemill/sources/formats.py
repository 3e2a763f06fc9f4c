"""I/O helpers for CSV, JSON, text and Parquet. Writes overwrite the target directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit, replace

from titlemill.functions.text import null_to_empty

# Maps column names to the headers used in imported and exported CSV and JSON files.
HEADERS = {
    "title": "Title",
    "abstract": "Abstract",
    "authors": "Authors",
    "venue": "Venue",
    "publisher": "Publisher",
    "pub_year": "Year",
    "doi": "DOI",
    "cleaned_title": "CleanedTitle",
    "cleaned_authors": "CleanedAuthors",
    "cleaned_abstract": "CleanedAbstract",
    "content": "Content",
    "topic": "Topic",
    "topic_name": "TopicName",
    "cluster": "Cluster",
    "feature": "Feature",
    "importance": "Importance",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, regardless of the session's default."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def _rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    return rows.toDF(*(names.get(column, column) for column in rows.columns))


def rename_to_headers(rows: DataFrame) -> DataFrame:
    """Rename columns to their file headers, such as ``pub_year`` to ``Year``."""
    return _rename_columns(rows, HEADERS)


def rename_from_headers(rows: DataFrame) -> DataFrame:
    """Rename file headers to their column names, such as ``Year`` to ``pub_year``."""
    return _rename_columns(rows, {header: column for column, header in HEADERS.items()})


def quote_csv_field(text: Column) -> Column:
    """Quote and escape text as a CSV field, treating null as an empty string."""
    return concat(lit('"'), replace(null_to_empty(text), lit('"'), lit('""')), lit('"'))


def write_csv(rows: DataFrame, path: str, *, quote_all: bool = False) -> None:
    """Write a directory of UTF-8 CSV files, with columns renamed to their file headers."""
    writer = _overwrite_writer(rename_to_headers(rows))
    writer.options(**_CSV_DIALECT, quoteAll=quote_all, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share a schema, allowing multiline fields.

    ``schema`` must match the file headers; if omitted, all columns are read as strings.
    Pass ``line_end`` when known to preserve carriage returns inside fields.
    """
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, enforceSchema=False)
    return rename_from_headers(reader.csv(path, schema=schema, lineSep=line_end))


def write_json_strings(rows: DataFrame, path: str) -> None:
    """Write JSON Lines keyed by file header, with values cast to strings and nulls as ``""``."""
    strings_df = rows.select(
        *(null_to_empty(rows[name].cast("string")).alias(name) for name in rows.columns)
    )
    _overwrite_writer(rename_to_headers(strings_df)).json(path)


def write_lines(lines: DataFrame, path: str, *partition_by: str) -> None:
    """Write the single non-partition column as lines of UTF-8 text."""
    _overwrite_writer(lines, *partition_by).text(path)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputing it downstream."""
    _overwrite_writer(rows, *partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
