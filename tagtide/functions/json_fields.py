"""Strict parsing of JSON responses against a declared schema.

Plain ``from_json`` coerces numbers in string fields, accepts trailing garbage and cannot
distinguish a missing key from a null. This module first parses each declared key as a VARIANT,
which preserves its JSON type, and casts it only if that type matches the schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tagtide.functions.reuse import bind

WRITE_NULLS = {"ignoreNullFields": "false"}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = r"[ \t\r\n]*"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# The VARIANT types that each declared type accepts.
_ACCEPTED_VARIANT_TYPES = {
    "bigint": ["BIGINT"],
    "int": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    "string": ["STRING"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a record for :func:`extract_typed_fields`.

    Returns null unless ``text`` is exactly one complete JSON object.
    """
    return _parse_strict_json(text, _to_variant_schema(schema))


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse a JSON array's objects into records; null unless ``text`` is one complete array."""
    object_array = _parse_strict_json(text, ArrayType(_to_variant_schema(schema)))
    # In mixed-type arrays, parse each object separately. Prefixing string literals distinguishes
    # real objects from strings that contain a JSON object.
    string_array_type = ArrayType(StringType())
    mixed_array = F.zip_with(
        _parse_strict_json(text, string_array_type),
        _parse_strict_json(_prefix_string_literals(text), string_array_type),
        lambda item, prefixed: F.when(
            prefixed.startswith("{"), parse_json_object(item, schema)
        ),
    )
    return F.array_compact(F.coalesce(object_array, mixed_array))


def extract_field_text(text: Column, name: str) -> Column:
    """Extract a top-level field as text: the content of a string, or the JSON of any other type."""
    return F.from_json(text, StructType().add(name, StringType()), _STANDARD_JSON)[name]


def extract_typed_fields(
    record: Column, schema: StructType, defaults: Mapping[str, object] | None = None
) -> list[Column]:
    """Return one column per schema field; null, mistyped or out-of-range values become null.

    ``defaults`` apply to missing keys only.
    """
    columns = []
    for field in schema:
        value = _cast_variant(record[field.name], field.dataType)
        if defaults and field.name in defaults:
            value = value.when(record[field.name].isNull(), F.lit(defaults[field.name]))
        columns.append(value.alias(field.name))
    return columns


def is_empty_array(text: Column) -> Column:
    """Check whether ``text`` is ``[]``, ignoring whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}\[{_WHITESPACE}\]{_WHITESPACE}\z")


def is_empty_object(text: Column) -> Column:
    """Check whether ``text`` is ``{}``, ignoring whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z")


def infer_key_types(text: Column) -> Column:
    """Return ``(field, json_type)`` per top-level key; null unless ``text`` is one complete object.

    For duplicate keys, the last value is used.
    """
    entries = bind(
        _parse_strict_json(
            _prefix_string_literals(text), MapType(StringType(), StringType())
        ),
        _deduplicate_entries,
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            _infer_json_type(entry["value"]).alias("json_type"),
        ),
    )


def _to_variant_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, VariantType()) for name in schema.names])


def _cast_variant(variant: Column, data_type: DataType) -> Column:
    actual_type = F.schema_of_variant(variant)
    type_name = data_type.simpleString()
    if not isinstance(data_type, StructType):
        return F.when(
            actual_type.isin(_ACCEPTED_VARIANT_TYPES[type_name]),
            F.try_variant_get(variant, "$", type_name),
        )
    fields = [
        _cast_variant(
            F.variant_get(variant, f"$.{field.name}", "variant"), field.dataType
        ).alias(field.name)
        for field in data_type
    ]
    return F.when(actual_type.startswith("OBJECT"), F.struct(*fields))


def _parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the first of two array elements, so that trailing content is rejected.

    The second element is a checksum of ``text``. An input cannot feasibly contain its own checksum,
    so it cannot pass validation by closing the array early.
    """

    def parse(json_text: Column) -> Column:
        checksum, (prefix, suffix) = F.xxhash64(json_text).cast(
            "string"
        ), _checksum_affixes(data_type)
        wrapped = F.concat(
            F.lit("["), json_text, F.lit(f",{prefix}"), checksum, F.lit(f"{suffix}]")
        )
        return bind(
            F.from_json(wrapped, ArrayType(data_type), _STANDARD_JSON),
            lambda values: F.when(
                _extract_checksum(F.get(values, 1), data_type) == checksum,
                F.get(values, 0),
            ),
        )

    return bind(text, parse)


def _checksum_affixes(data_type: DataType) -> tuple[str, str]:
    """Return the JSON prefix and suffix that wrap a checksum as a value of ``data_type``."""
    if isinstance(data_type, ArrayType):
        prefix, suffix = _checksum_affixes(data_type.elementType)
        return f"[{prefix}", f"{suffix}]"
    if isinstance(data_type, StructType):
        return f'{{"{data_type.names[0]}":', "}"
    return ('{"seal":', "}") if isinstance(data_type, MapType) else ("", "")


def _extract_checksum(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _extract_checksum(F.get(value, 0), data_type.elementType)
    if isinstance(data_type, StructType):
        return value[data_type.names[0]].cast("string")
    return value["seal"] if isinstance(data_type, MapType) else value


def _prefix_string_literals(text: Column) -> Column:
    """Prefix each string literal with ``s``, so a value's type can be inferred from its text."""
    return F.regexp_replace(text, _STRING_LITERAL, '"s$1"')


def _deduplicate_entries(members: Column) -> Column:
    keys = F.reverse(F.map_keys(members))
    entries = F.reverse(F.map_entries(members))
    deduped = F.filter(
        entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
    )
    return F.when(F.array_distinct(keys) == keys, entries).otherwise(deduped)


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
