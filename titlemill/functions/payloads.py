"""JSON parsing and serialisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(body: Column, schema: str) -> Column:
    """Parse a JSON body into a struct of ``payload`` (typed by ``schema``) and ``readable``.

    The struct is null unless the entire body is valid JSON. A value of an unexpected type becomes
    null without affecting sibling fields.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body
    # as [body, checksum]: the checksum is at index 1 only if the body is a single, complete value.
    checksum = xxhash64(body).cast("string")
    envelope = concat(lit("["), body, lit(","), checksum, lit("]"))

    def unwrap(parsed: Column) -> Column:
        payload = try_variant_get(parsed, "$[0]", schema).alias("payload")
        checksum_matches = try_variant_get(parsed, "$[1]", "string") == checksum
        return when(checksum_matches, struct(payload, lit(True).alias("readable")))

    # Bind the variant to a lambda argument so the body is parsed once, not once per reference.
    variant_result = get(transform(array(try_parse_json(envelope)), unwrap), 0)

    # try_parse_json rejects duplicate keys although they are valid JSON, so fall back to from_json.
    is_valid = (
        get(from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS), 1) == checksum
    )
    fallback_json = concat(lit('{"readable":true,"payload":'), body, lit("}"))
    fallback_schema = f"struct<payload: {schema}, readable: boolean>"
    return coalesce(
        variant_result, when(is_valid, from_json(fallback_json, fallback_schema))
    )


def to_json_record(fields: Mapping[str, Column]) -> Column:
    """Serialise string fields in order as a compact JSON object; empty values become JSON null."""
    columns = [when(value != "", value).alias(key) for key, value in fields.items()]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
