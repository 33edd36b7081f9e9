"""Strictly typed JSON accessors for VARIANT fields and flat arrays stored as strings.

Spark's built-in casts are lenient and would coerce ``5`` to ``"5"``. These accessors return null
when a field is missing or has a different JSON type.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    regexp_extract,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_ITEM_PATTERNS = {"STRING": r'"(?:[^"\\]++|\\.)*+"', "BIGINT": r"-?\d++"}


def _get_field(document: Column | str, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def _get_field_type(document: Column | str, path: str) -> Column:
    return schema_of_variant(_get_field(document, path))


def has_field(document: Column | str, path: str) -> Column:
    """Return whether the field is present, even if its value is JSON null."""
    return _get_field(document, path).isNotNull()


def is_string(document: Column | str, path: str) -> Column:
    """Return whether the field is a JSON string. The result is never null."""
    return _get_field_type(document, path).eqNullSafe("STRING")


def get_string_field(document: Column | str, path: str) -> Column:
    """Return the field if it is a JSON string."""
    return when(is_string(document, path), try_variant_get(document, path, "string"))


def get_integer_field(document: Column | str, path: str) -> Column:
    """Return the field if it is a JSON integer that fits in 64 bits."""
    return when(
        _get_field_type(document, path) == "BIGINT",
        try_variant_get(document, path, "bigint"),
    )


def get_number_field(document: Column | str, path: str) -> Column:
    """Return the field as a double if it is any JSON number."""
    base_type = substring_index(_get_field_type(document, path), "(", 1)
    return when(
        base_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
        try_variant_get(document, path, "double"),
    )


def get_timestamp_field(document: Column | str, path: str) -> Column:
    """Return the field as a timestamp if it is a string like 2024-01-31T23:59:59.123Z."""
    text = try_variant_get(document, path, "string")
    return regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 0).try_cast("timestamp")


def parse_json_array(text: Column, item_type: Literal["STRING", "BIGINT"]) -> Column:
    """Parse the text if it is exactly one JSON array whose items are all of ``item_type``."""
    item_pattern = _JSON_ITEM_PATTERNS[item_type] + _JSON_WHITESPACE_PATTERN
    array_pattern = rf"\A{_JSON_WHITESPACE_PATTERN}\[{_JSON_WHITESPACE_PATTERN}(?:{item_pattern}(?:,{_JSON_WHITESPACE_PATTERN}{item_pattern})*+)?\]{_JSON_WHITESPACE_PATTERN}\z"
    return when(text.rlike(array_pattern), from_json(text, f"ARRAY<{item_type}>"))
