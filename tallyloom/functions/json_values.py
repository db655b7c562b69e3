"""Strict JSON parsing against a declared schema.

``from_json`` coerces the number 7 to the string "7" and ignores trailing content after the first value.
These functions require exactly one JSON value, and set a field of the wrong type to null without affecting
other fields. Schemas may use ``struct``, ``array``, ``map`` and ``string``. Declare numeric or mixed-type
fields as ``variant`` and read them with one of the ``as_`` functions.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyloom.functions import ColumnOrName

_END_SENTINEL = uuid.uuid4().hex


def _strings_to_binary(data_type: DataType) -> DataType:
    match data_type:
        case StringType():
            return BinaryType()
        case ArrayType(elementType=element_type):
            return ArrayType(_strings_to_binary(element_type))
        case MapType(keyType=key_type, valueType=value_type):
            return MapType(key_type, _strings_to_binary(value_type))
        case StructType(fields=fields):
            return StructType(
                [
                    StructField(field.name, _strings_to_binary(field.dataType))
                    for field in fields
                ]
            )
    return data_type


def cast_variant(value: ColumnOrName, schema: str, path: str = "$") -> Column:
    """Cast a variant, or its nested value at ``path``, to ``schema``."""
    # Cast via binary: Spark coerces any JSON value to string, but only JSON strings to binary.
    binary_schema = _strings_to_binary(DataType.fromDDL(schema)).simpleString()
    return try_variant_get(value, path, binary_schema).cast(schema)


def try_parse(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON into a one-element array, or an empty array if the text is not exactly one JSON value.

    Spark also rejects valid JSON that is very large, deeply nested or has duplicate keys. Use
    ``parse_documents`` to handle those cases.
    """
    # The random sentinel is the second array element only if the text contains exactly one value.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    valid = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
    )
    return transform(valid, lambda parsed: cast_variant(parsed, schema, "$[0]"))


def extract_embedded_json(html: ColumnOrName, variable: str) -> Column:
    """Extract the text that a script assigns to ``window.<variable>``, up to a line-ending semicolon."""
    return regexp_extract(html, rf"(?s)window\.\Q{variable}\E = (.*?)(?:;\n|\z)", 1)


def is_missing_or_null(value: ColumnOrName) -> Column:
    """Check whether a variant field is missing or JSON ``null``."""
    return isnull(value) | is_variant_null(value)


def as_string(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return cast_variant(value, "string")


def as_integer(value: ColumnOrName) -> Column:
    """Return the value if it is a 64-bit JSON integer with no fraction or exponent, otherwise null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def as_number(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def as_whole_number(value: ColumnOrName) -> Column:
    """Return an integral JSON number in any notation (``3``, ``3.0`` or ``3e0``) as a bigint, otherwise null."""
    return when(as_number(value) % 1 == 0, try_variant_get(value, "$", "bigint"))
