"""Test helpers for building input tables, reading outputs and comparing results."""

import csv
import io
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlemill.sources.tables import SCHEMAS, read_table

BASE_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def write_input_table(data_dir, name, rows, part=None):
    """Write dicts as an input table or one of its part files. Missing keys become nulls."""
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_records(df):
    return df.toArrow().to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(one, other):
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _row_sort_key(row):
    key_values = (
        value for value in row.values() if not isinstance(value, float | list | None)
    )
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in key_values
        ]
    )


def assert_same_rows(actual, expected):
    """Assert that rows and column names match, ignoring row order and float rounding errors."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(map(_values_match, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def read_csv_rows(directory):
    """Read the records of all CSV files under a directory using Python's ``csv`` module."""
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def to_quoted_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def read_text_lines(directory):
    texts = (path.read_text("utf-8") for path in sorted(Path(directory).glob("part-*")))
    return [line for text in texts for line in text.split("\n") if line]


def read_run_log_values(spark, output_dir, run_name=None):
    """Read the run log in an output directory as a mapping from (kind, key) to value."""
    return {
        (entry.entry_kind, entry.entry_key): entry.entry_value
        for entry in read_table(spark, output_dir, "run_log").collect()
        if run_name in (None, entry.run_name)
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
