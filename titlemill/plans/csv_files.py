"""Jobs that validate, load, clean and convert input CSV files with varying schemas.

They read the ``csv_files`` table or, if ``csv_path`` is set, the files at that path or glob.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from titlemill.functions.text import file_extension, file_stem
from titlemill.operators.cleaning import CLEANED_COLUMNS, add_cleaned
from titlemill.plans.corpora import Cleaning
from titlemill.runtime import run_concurrently, materialize, resolve_output_folder
from titlemill.sources import csv_text, files
from titlemill.sources.formats import (
    HEADERS,
    quote_csv_field,
    write_csv,
    write_lines,
    write_table,
)
from titlemill.sources.tables import read_table
from titlemill.tracking import Experiment

__all__ = ["clean_csv_files", "csv_header_check", "csv_to_json", "load_csv_files"]

_KEYS = ("file_id", "rec_no")
_MAX_REC_NO = 2**31 - 1


def read_csv_input(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    """Read the ``csv_files`` table, or load the files at ``csv_path`` with the same schema."""
    if csv_path is None:
        return read_table(spark, data_dir, "csv_files")
    return files.read_whole_text_files(spark, csv_path).withColumnRenamed(
        "text", "csv_text"
    )


def _read_csv_records(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    return csv_text.split_files(read_csv_input(spark, data_dir, csv_path))


def csv_header_check(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Check each CSV file for missing required or optional columns and malformed records.

    Returns one row per file: its header, its missing columns, and how many records have fewer
    or more fields than the header. A file is ``accepted`` if it has Title and Authors.
    """
    return csv_text.build_header_report(read_csv_input(spark, data_dir, csv_path))


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Load all CSV files into one typed table, converting missing-value markers to null.

    Returns the accepted records, keyed by ``file_id`` and ``rec_no``. Columns are matched by header
    name, and those missing from a file are null.

    Writes the ``records`` and ``rejects`` tables; the latter gives the reason for every rejected
    file and record.
    """
    folder = resolve_output_folder(spark, output_dir, "load_csv")
    records = materialize(_read_csv_records(spark, data_dir, csv_path))
    typed_records = csv_text.to_typed_records(records).drop("file_name", "header")
    return run_concurrently(
        spark,
        lambda: write_table(typed_records, f"{folder}/records"),
        lambda: write_table(
            csv_text.get_rejected_records(records), f"{folder}/rejects"
        ),
    )[0]


def _join_available_fields(field_fn: Callable[[str], Column], separator: str) -> Column:
    """Concatenate one field per cleaned column whose source column is in the file's header."""
    available_fields = (
        when(csv_text.has_column(name.removeprefix("cleaned_")), field_fn(name))
        for name in CLEANED_COLUMNS
    )
    return concat_ws(separator, *available_fields)


def _output_name() -> Column:
    name = col("file_name")
    return concat(file_stem(name), lit("_cleaned"), file_extension(name)).alias(
        "output_name"
    )


def _write_by_layout(cleaned: DataFrame, folder: str) -> None:
    def write_layout(layout: str) -> None:
        layout_df = cleaned.filter(col("layout") == layout)
        write_csv(
            layout_df.select(*layout.split("-")), f"{folder}/{layout}", quote_all=True
        )

    spark = cleaned.sparkSession
    # Safe to collect: five optional columns give at most 32 layouts, regardless of file count.
    layouts = {layout for (layout,) in cleaned.select("layout").distinct().collect()}
    # Also overwrite layouts left by previous runs to clear their stale records.
    existing_dirs = files.folders_holding(spark, folder, "_SUCCESS")
    layouts.update(
        name for name in existing_dirs if set(name.split("-")) <= set(CLEANED_COLUMNS)
    )
    run_concurrently(spark, *(partial(write_layout, layout) for layout in layouts))


def _write_files(lines: DataFrame, name: str, folder: str) -> None:
    """Write each input's ``line`` values, ordered by ``rec_no``, as one file under its name."""
    # Each file was read as a single value, so its lines fit in one task.
    sorted_lines = lines.repartition("file_id").sortWithinPartitions(name, *_KEYS)
    write_lines(sorted_lines.select(name, "file_id", "line"), folder, name, "file_id")


def _write_per_file(cleaned: DataFrame, headers: DataFrame, folder: str) -> None:
    def to_csv_lines(df: DataFrame, field_fn: Callable[[str], Column]) -> DataFrame:
        line = _join_available_fields(lambda name: quote_csv_field(field_fn(name)), ",")
        return df.select(*_KEYS, _output_name(), line.alias("line"))

    header_lines = to_csv_lines(headers, lambda name: lit(HEADERS[name]))
    data_lines = to_csv_lines(cleaned, lambda name: col(name).cast("string"))
    _write_files(header_lines.unionByName(data_lines), "output_name", folder)


def clean_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    language: str = "english",
    per_file: bool = False,
) -> DataFrame:
    """Validate, clean and rewrite CSV files with every field quoted.

    To avoid the small files problem with millions of inputs, ``cleaned`` contains one CSV folder
    per combination of optional columns. With ``per_file``, it contains one file per input
    instead, preserving record order.

    The ``records`` table holds the same rows with typed columns and their source file. Files
    without Title or Authors go to ``rejects`` without failing the job. ``absent_columns`` lists
    the optional columns missing from each file.
    """
    records, cleaner = run_concurrently(
        spark,
        lambda: materialize(_read_csv_records(spark, data_dir, csv_path)),
        lambda: Cleaning(language).open(spark, data_dir).cleaner,
    )
    cleaned = add_cleaned(csv_text.to_typed_records(records), _KEYS, cleaner)
    cleaned = cleaned.drop("abstract").withColumn(
        "layout", _join_available_fields(lit, "-")
    )
    headers = records.filter(
        ~csv_text.is_data_record() & csv_text.has_required_columns()
    )
    absent = explode(csv_text.missing_headers(csv_text.OPTIONAL_COLUMNS)).alias(
        "column"
    )
    absent_columns = headers.select("file_id", "file_name", absent)
    write_cleaned = (
        partial(_write_per_file, headers=headers) if per_file else _write_by_layout
    )
    folder = resolve_output_folder(spark, output_dir, "clean_csv")
    with Experiment.start(spark, folder, "cleaning").run("clean_csv_files") as run:
        cleaned = write_table(cleaned, run.artifact("records"), "layout")
        n_records, *_ = run_concurrently(
            spark,
            cleaned.count,
            lambda: write_cleaned(cleaned, folder=run.artifact("cleaned")),
            lambda: write_table(
                csv_text.get_rejected_records(records), run.artifact("rejects")
            ),
            lambda: write_table(absent_columns, run.artifact("absent_columns")),
        )
        run.params(language=language)
        run.metrics(records_cleaned=n_records)
    abstract = when(csv_text.has_column("abstract"), col("cleaned_abstract"))
    return cleaned.select(
        *_KEYS,
        _output_name(),
        "cleaned_title",
        "cleaned_authors",
        abstract.alias("cleaned_abstract"),
    )


def _json_name() -> Column:
    return concat(file_stem(col("file_name")), lit(".json")).alias("json_name")


def _write_json_arrays(records: DataFrame, folder: str) -> None:
    rec_no = col("rec_no")
    item = concat(
        when(rec_no > 1, ",").otherwise(" "), to_json(csv_text.record_to_map())
    )
    line = when(csv_text.is_data_record(), item).otherwise("[")
    lines = records.select(*_KEYS, _json_name(), line.alias("line"))
    footers = lines.filter(rec_no == 0).withColumns(
        {"rec_no": lit(_MAX_REC_NO), "line": lit("]")}
    )
    _write_files(lines.unionByName(footers), "json_name", folder)


def csv_to_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    per_file: bool = False,
) -> DataFrame:
    """Convert CSV files with any schema to JSON records whose values are all strings.

    Writes the JSON Lines folder ``records``: each line holds its file name and the ``record``,
    with keys in header order. With ``per_file``, also writes one JSON array per input to
    ``arrays``. Returns the written records, one row per field.
    """
    records = _read_csv_records(spark, data_dir, csv_path)
    json_records = records.filter(csv_text.is_data_record()).select(
        *_KEYS, _json_name(), csv_text.record_to_map().alias("record")
    )
    folder = resolve_output_folder(spark, output_dir, "csv_to_json")
    with Experiment.start(spark, folder, "conversion").run("csv_to_json") as run:
        path = run.artifact("records")
        write_lines(json_records.select(to_json(struct("*"))), path)
        run.metrics(records_converted=spark.read.text(path).count())
        if per_file:
            _write_json_arrays(records, run.artifact("arrays"))
    fields = explode("record").alias("field_name", "field_value")
    return (
        spark.read.schema(json_records.schema)
        .json(path)
        .select(*_KEYS, fields, "json_name")
    )
