"""Strict JSON parsing and field extraction.

Plain ``from_json`` coerces ``7`` to ``"7"`` and returns partial results for truncated documents. Values are
therefore parsed as variants, which preserve the JSON type, and are cast only after that type has been checked.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct; null unless it is exactly one standard JSON object that fully matches ``schema``.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array between two sentinels.
    These contain the input's hash, so it can't forge them. Trailing content corrupts the array or changes its length.
    """
    text_hash = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":[{"_seal":"'),
        text_hash,
        F.lit('"},'),
        text,
        F.lit(',{"_seal":"'),
        text_hash,
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{schema}, _seal string>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(value: Column) -> Column:
        first, payload, last = (F.get(value["items"], index) for index in range(3))
        has_valid_sentinels = (
            (F.size(value["items"]) == 3)
            & (first["_seal"] == text_hash)
            & (last["_seal"] == first["_seal"])
        )
        return F.when(value["_corrupt"].isNull() & has_valid_sentinels, payload)

    # The lambda lets the struct be validated and returned without parsing it twice.
    return F.transform(F.array(parsed), extract_payload)[0]


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` into a struct with one variant per key; null unless it is a JSON object.

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    return parse_strict(text, ", ".join(f"{key} variant" for key in keys))


def is_present(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def fits_string(value: Column) -> Column:
    """Check whether a field is a string, null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def is_integer_or_null(value: Column) -> Column:
    """Check whether a field is a 64-bit integer, null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("BIGINT", "VOID")


def text_or_empty(value: Column) -> Column:
    """Cast a field to string, returning ``''`` if it is null or missing."""
    return F.coalesce(value.try_cast("string"), F.lit(""))


def string_value(value: Column) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return the field if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def float_value(value: Column) -> Column:
    """Return the field if it is a JSON number that fits in a 32-bit float, otherwise null."""
    is_number = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, finite_or_null(value.try_cast("float")))


def json_object(**fields: Column) -> Column:
    """Serialize the fields to compact JSON in the given order, including nulls."""
    fields_struct = F.struct(*(value.alias(key) for key, value in fields.items()))
    return F.to_json(fields_struct, {"ignoreNullFields": "false"})
