"""Extract typed values from semi-structured documents stored as Spark variants.

Spark's casts would coerce the number 5 to the string "5" and the string "true" to a boolean. These functions
return null for a value that is missing, JSON null or of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _type_at(document: Column | str, path: str) -> Column:
    return schema_of_variant(try_variant_get(document, path, "variant"))


def _is_number(document: Column | str, path: str) -> Column:
    return substring_index(_type_at(document, path), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def string_at(document: Column | str, path: str) -> Column:
    return when(
        _type_at(document, path) == "STRING", try_variant_get(document, path, "string")
    )


def boolean_at(document: Column | str, path: str) -> Column:
    return when(
        _type_at(document, path) == "BOOLEAN",
        try_variant_get(document, path, "boolean"),
    )


def number_at(document: Column | str, path: str) -> Column:
    return when(_is_number(document, path), try_variant_get(document, path, "double"))


def array_at(document: Column | str, path: str) -> Column:
    """Extract the value at ``path`` as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def extract_field_strings(document: Column | str, path: str, field_name: str) -> Column:
    """Extract a field from each object in an array. Strings are returned unchanged and other values as JSON text."""
    return try_variant_get(document, path, f"array<struct<{field_name}:string>>")[
        field_name
    ]


def timestamp_at(document: Column | str, path: str) -> Column:
    """Parse a timestamp string in the exact format 2024-03-01T09:30:00, returning null if it is invalid."""
    text = try_variant_get(document, path, "string")
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def amount_at(document: Column | str, path: str) -> Column:
    """Parse a number or plain decimal string, rounding half up to cents. Return null on overflow."""
    text = try_variant_get(document, path, "string")
    return when(
        text.rlike(_DECIMAL_PATTERN) | _is_number(document, path),
        text.try_cast("decimal(12,2)"),
    )
