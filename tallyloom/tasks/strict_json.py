"""A strict JSON parser with no length or depth limits, for input that Spark's parser rejects."""

import json
import re
import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.variant_utils import VariantBuilder

STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
MAX_EXACT_DIGITS = 40


class JsonNumber(NamedTuple):
    """A number's original literal, which determines whether it is treated as an integer."""

    text: str


def _parse_single_level(parts: list[str], children: list):
    """Parse one nesting level, with ``NaN`` as each child's placeholder. A real ``NaN`` raises ``IndexError``."""
    children.reverse()
    return json.loads(
        "".join(parts),
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=lambda _: children.pop(),
    )


def _parse_iteratively(text: str):
    parts, children, stack, offset = [], [], [], 0
    for token in STRING_OR_BRACKET.finditer(text):
        if token[1]:
            parts += text[offset : token.start()], " NaN "
            stack.append((parts, children))
            parts, children, offset = [], [], token.start()
        elif token[2]:
            value = _parse_single_level([*parts, text[offset : token.end()]], children)
            offset = token.end()
            parts, children = stack.pop()
            children.append(value)
    return _parse_single_level([*parts, text[offset:]], children)


def load(text: str) -> list:
    """Return the parsed value in a single-element list, or an empty list if the text is not valid JSON."""
    try:
        try:
            return [_parse_single_level([text], [])]
        except RecursionError:
            return [_parse_iteratively(text)]
    except (ValueError, IndexError):
        return []


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, as the JVM does."""
    return text.encode(errors="replace").decode()


def _to_json(value) -> str:
    match value:
        case JsonNumber(text):
            return text if len(text) <= MAX_EXACT_DIGITS else json.dumps(float(text))
        case list():
            return "[" + ",".join([_to_json(element) for element in value]) + "]"
        case dict():
            return (
                "{"
                + ",".join(
                    [f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()]
                )
                + "}"
            )
    return json.dumps(
        _replace_lone_surrogates(value) if isinstance(value, str) else value
    )


def _apply_schema(value, schema: DataType):
    """Conform a value to a schema, returning null on a type mismatch and dropping undeclared fields."""
    match schema, value:
        case StringType(), str():
            return _replace_lone_surrogates(value)
        case ArrayType(elementType=element_type), list():
            return [_apply_schema(element, element_type) for element in value]
        case MapType(valueType=value_type), dict():
            return [
                (_replace_lone_surrogates(key), _apply_schema(item, value_type))
                for key, item in sorted(value.items())
            ]
        case StructType(fields=fields), dict():
            return {
                field.name: _apply_schema(value[field.name], field.dataType)
                for field in fields
                if field.name in value
            }
        case VariantType(), _:
            return dict(
                zip(
                    ("value", "metadata"),
                    VariantBuilder(sys.maxsize).build(_to_json(value)),
                )
            )
    return None


def parse_json_texts(
    texts: pa.Array, schema: DataType, result_type: pa.DataType
) -> pa.Array:
    """Parse each text with ``schema`` into a single-element list, or an empty list if it is not valid JSON."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**30)
    try:
        values = (
            [_apply_schema(value, schema) for value in load(text)] if text else []
            for text in texts.to_pylist()
        )
        return pa.array(list(values), result_type)
    finally:
        sys.setrecursionlimit(original_limit)
