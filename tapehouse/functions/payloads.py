"""Strict JSON payload parsing and serialization. These expressions never fail on bad data."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    element_at,
    floor,
    from_json,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

from tapehouse.functions.columns import (
    ColumnOrName,
    as_column,
    finite_or_null,
    evaluate_once,
)
from tapehouse.functions.times import TimeUnit

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_END_SENTINEL = f"end_{secrets.token_hex(16)}"


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(payload).cast("string"))


def encode_json(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one complete JSON value of the schema's top-level type, or return null.

    A field with a type mismatch becomes null without affecting other fields. Plain ``from_json``
    ignores trailing content and returns a struct of nulls for malformed input. To detect both,
    the payload is wrapped in an envelope ending in a sentinel field that the parser must reach.
    The sentinel name is random so that payloads cannot spoof it, and a payload that injects any
    other field into the envelope is rejected.
    """

    def parse_envelope(envelope: Column) -> Column:
        parsed = from_json(
            envelope, f"value {schema}, {_END_SENTINEL} boolean", _STRICT_JSON_OPTIONS
        )
        value = evaluate_once(
            parsed, lambda fields: when(fields[_END_SENTINEL], fields["value"])
        )
        return when(array_size(json_object_keys(envelope)) == 2, value)

    return evaluate_once(
        concat(lit('{"value":'), text, lit(f',"{_END_SENTINEL}":true}}')),
        parse_envelope,
    )


def parse_variant_array(elements: Column, schema: str) -> Column:
    """Parse each element of a variant array independently. Mismatched elements become null."""
    return transform(elements, lambda element: parse_json(to_json(element), schema))


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number literal as a double, returning null if it is invalid or non-finite."""
    return when(
        text.rlike(_JSON_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def millis_to_epoch_seconds(millis: Column) -> Column:
    """Convert epoch milliseconds to exact decimal seconds, the payload timestamp format."""
    return (millis.cast("decimal(19,0)") / 1000).cast("decimal(19,3)")


def parse_epoch_millis(timestamp: Column, unit: TimeUnit = "s") -> Column:
    """Floor a numeric epoch variant to milliseconds using exact decimal arithmetic.

    Returns null for strings and for times outside [0, 1e10) seconds. The decimal precision
    enforces the upper bound, so a timestamp in the wrong unit is rejected when it overflows.
    The unit is never inferred.
    """
    if unit == "s":
        seconds = try_variant_get(timestamp, "$", "decimal(38,28)")
        millis = floor(seconds, 3) * 1000
    elif unit == "ms":
        millis = floor(try_variant_get(timestamp, "$", "decimal(38,25)"))
    else:
        raise ValueError(f"unknown time unit: {unit!r}")
    is_number = ~schema_of_variant(timestamp).isin("STRING", "BOOLEAN")
    return when(is_number & (millis >= 0), millis.cast("bigint"))


def parse_object_fields(text: ColumnOrName) -> Column:
    """Parse a JSON object's top-level fields for ``describe_field``. Other input returns null.

    ``"5"`` and ``5`` are indistinguishable in a string map, so every string is prefixed with a
    marker before parsing. For duplicate keys, the last occurrence is kept.
    """
    marked_json = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    return evaluate_once(
        parse_json(marked_json, "map<string,string>"), _deduplicate_map_entries
    )


def describe_field(field: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of an entry from ``parse_object_fields``."""
    value = field["value"]
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains(".") | ~value.rlike(r"^-?\d+\z"), "float")
        .otherwise("integer")
    )
    name = substr(field["key"], lit(len(_STRING_MARKER) + 1))
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def _deduplicate_map_entries(fields: Column) -> Column:
    """Return the last entry for each key, since a parsed map can contain duplicate keys."""
    distinct_keys = array_distinct(map_keys(fields))
    entries = map_entries(fields)

    def get_last_entry(key: Column) -> Column:
        return element_at(F.filter(entries, lambda entry: entry["key"] == key), -1)

    return when(size(distinct_keys) == size(fields), entries).otherwise(
        transform(distinct_keys, get_last_entry)
    )
