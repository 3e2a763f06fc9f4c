"""Handle missing values and parse loosely typed string fields that originate from CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, when

# Strings that spreadsheets and pandas use for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_YEAR_PATTERN = r"\A *([0-9]{4})(?:\.0)? *\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def null_if_missing(text: Column) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def publication_year(text: Column) -> Column:
    """Parse a year formatted like ``2019``, `` 2019`` or ``2019.0``; return null otherwise."""
    return regexp_extract(text, _YEAR_PATTERN, 1).try_cast("int")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_finite_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or on overflow."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
