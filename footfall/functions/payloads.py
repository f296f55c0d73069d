"""Strict parsing of JSON message payloads, without Spark's default type coercion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_json_object(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of variants. Return null for any other payload.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the payload is
    parsed as the first element of an array whose second element is a sentinel the payload cannot
    contain: its own hash. The sentinel ends up at index 1 only if the payload is exactly one JSON value.
    """
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    fields_ddl = "".join(f"`{name}` variant, " for name in field_names)
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}{_SENTINEL_FIELD} variant>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (
        F.try_variant_get(F.get(parsed, 1)[_SENTINEL_FIELD], "$", "bigint") == sentinel
    )
    return F.when(is_single_value, F.get(parsed, 0))


def is_json_null(field: Column) -> Column:
    """Return whether a field is missing or a JSON `null`."""
    return field.isNull() | F.is_variant_null(field)


def json_string(field: Column) -> Column:
    """Return the field's value if it is a JSON string, or null for any other type, including numbers."""
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")
    )


def json_int(field: Column) -> Column:
    """Return the field's value if it is a 32-bit integer with no fraction or exponent, otherwise null."""
    return F.when(
        F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "int")
    )
