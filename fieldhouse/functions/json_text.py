"""Strict JSON parsing on top of Spark's permissive ``from_json``.

On its own, ``from_json`` does not distinguish ``null`` from truncated input, ignores anything after
the first value, and accepts an object as a single-element array. To detect these cases, the text is
wrapped in a JSON envelope: only a single, complete value yields a two-element ``content`` array and
lets the parser reach the final ``seal`` field. That field holds a checksum of the text, so the
input cannot pass validation by closing the envelope itself.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    try_parse_json,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_envelope(text: Column, value_type: str) -> Column:
    """Parse the text as ``value_type``, for :func:`is_intact` and :func:`get_envelope_value`."""
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"content":['), text, lit('\n,null],"seal":'), checksum, lit("}")
    )
    schema = f"content array<{value_type}>, seal bigint, error string"
    return struct(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS).alias("read"),
        checksum.alias("seal"),
    )


def is_intact(envelope: Column) -> Column:
    """Check whether the text was exactly one JSON value of the declared type. Never null."""
    parsed = envelope["read"]
    is_single_value = (size(parsed["content"]) == 2) & get(
        parsed["content"], 1
    ).isNull()
    checksum_matches = parsed["seal"] == envelope["seal"]
    return coalesce(
        parsed["error"].isNull() & checksum_matches & is_single_value, lit(False)
    )


def get_envelope_value(envelope: Column) -> Column:
    return get(envelope["read"]["content"], 0)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return is_intact(parse_json_envelope(text, "string"))


def same_json(left: Column, right: Column) -> Column:
    """Compare two JSON strings for null-safe equality, ignoring whitespace and key order."""
    normalized_equal = to_json(try_parse_json(left)) == to_json(try_parse_json(right))
    return left.eqNullSafe(right) | coalesce(normalized_equal, lit(False))


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize an array or struct to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
