"""Parse user-supplied CSV files with varying schemas, stored as one ``csv_text`` value per file.

Spark's CSV reader requires a single schema and does not number records, so these files are parsed
with column expressions. Each file is split into records, which are repartitioned before being
split into fields so that a large file does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    greatest,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform,
    when,
)

from titlemill.functions.missing import null_if_missing, publication_year
from titlemill.functions.text import null_to_empty
from titlemill.sources.formats import HEADERS

REQUIRED_COLUMNS = ("title", "authors")
OPTIONAL_COLUMNS = ("abstract", "venue", "publisher", "pub_year", "doi")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_records(text: Column) -> Column:
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(
        regexp_extract_all(null_to_empty(without_bom), lit(_RECORD_PATTERN), 1), ""
    )


def _unquote_field(field: Column) -> Column:
    quoted_content = regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"?', "")
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _fields(record: Column) -> Column:
    return transform(_split_raw_fields(record), _unquote_field)


def _with_records(files: DataFrame) -> DataFrame:
    header = coalesce(_fields(get("records", 0)), array())
    return files.withColumn("records", _split_records(col("csv_text"))).withColumn(
        "header", header
    )


def split_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``file_id``, ``file_name``, ``header``, ``rec_no`` and ``fields`` for each record.

    Data records are numbered from 1. Every file, even an empty one, has a header row numbered 0.
    """
    file_cols = ("file_id", "file_name", *passthrough_cols)
    return (
        _with_records(files)
        .select(
            *file_cols, "header", posexplode_outer("records").alias("pos", "record")
        )
        .repartition("file_id", "pos")
        .select(
            *file_cols,
            "header",
            coalesce("pos", lit(0)).alias("rec_no"),
            _fields(col("record")).alias("fields"),
        )
    )


def is_data_record() -> Column:
    """Check whether a row from ``split_files`` is a data record rather than the header."""
    return col("rec_no") > 0


def has_column(column: str) -> Column:
    """Check whether the file's header contains the column."""
    return array_contains("header", HEADERS[column])


def get_field_by_header(header: str) -> Column:
    """Return the record's field for the first matching header, or null if there is none."""
    return get("fields", (array_position("header", header) - 1).cast("int"))


def missing_headers(columns: Sequence[str]) -> Column:
    """Return the headers of the ``columns`` missing from the file, in the given order."""
    return array_except(lit([HEADERS[column] for column in columns]), "header")


def has_required_columns() -> Column:
    """Check whether the file has all required columns."""
    return size(missing_headers(REQUIRED_COLUMNS)) == 0


def _extra_field_count() -> Column:
    return array_size("fields") - array_size("header")


def build_header_report(files: DataFrame) -> DataFrame:
    """Per file: the columns found and absent, and how many records do not fit the header."""
    field_counts = transform("records", lambda record: size(_split_raw_fields(record)))
    counts = {
        "n_records": greatest(size("widths") - 1, lit(0)),
        "n_short": size(F.filter("widths", lambda n_fields: n_fields < size("header"))),
        "n_long": size(F.filter("widths", lambda n_fields: n_fields > size("header"))),
    }
    parsed_df = _with_records(files).withColumn("widths", field_counts)
    counts_df = parsed_df.withColumns(
        {name: n.cast("bigint") for name, n in counts.items()}
    )
    return counts_df.select(
        "file_id",
        has_required_columns().alias("accepted"),
        col("header").alias("found_columns"),
        missing_headers(REQUIRED_COLUMNS).alias("missing_required"),
        missing_headers(OPTIONAL_COLUMNS).alias("missing_optional"),
        "n_records",
        "n_short",
        "n_long",
    )


def to_typed_records(records: DataFrame) -> DataFrame:
    """Convert valid records to typed columns, using null for missing columns and values."""
    columns = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    raw_cols = {column: get_field_by_header(HEADERS[column]) for column in columns}
    typed_cols = {
        column: (publication_year if column == "pub_year" else null_if_missing)(
            col(column)
        )
        for column in columns
    }
    valid_df = records.filter(
        is_data_record() & has_required_columns() & (_extra_field_count() <= 0)
    )
    return valid_df.withColumns(raw_cols).withColumns(typed_cols).drop("fields")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the files and records that ``to_typed_records`` rejects, with the reason.

    Files are rejected for missing required columns, and records for having too many fields.
    """
    missing_columns_msg = format_string(
        "required columns absent: %s; columns found: %s",
        array_join(missing_headers(REQUIRED_COLUMNS), ", "),
        array_join("header", ", "),
    )
    extra_fields_msg = format_string(
        "record has %d fields, header has %d", size("fields"), size("header")
    )
    reason = when(
        ~has_required_columns() & ~is_data_record(), missing_columns_msg
    ).when(has_required_columns() & (_extra_field_count() > 0), extra_fields_msg)
    checked_df = records.select(
        "file_id", "file_name", "rec_no", reason.alias("reason"), "fields"
    )
    return checked_df.filter(col("reason").isNotNull())


def record_to_map() -> Column:
    """Map header names to field values in header order, keeping the last value for duplicates."""

    def get_value(name: Column) -> Column:
        last_index = size("header") - array_position(reverse("header"), name)
        return null_to_empty(get("fields", last_index.cast("int")))

    names = array_distinct("header")
    return map_from_arrays(names, transform(names, get_value))
