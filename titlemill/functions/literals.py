"""Literal columns for large constants."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array that is sent to the JVM in one call and constant-folded to one literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
