"""Column expressions for converting HTML to plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.categories import map_values
from tallyloom.functions.text import is_full_match, normalize_whitespace

# Supported named entities, matched case-insensitively.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
}

# Matches the next tag and captures the text before it. Each match is anchored to the end of the previous
# one, so a page with many unclosed "<" is scanned in linear rather than quadratic time.
_NEXT_TAG_PATTERN = r"\G((?:[^<]++|<>)*+)<[^>]++>"


def between(opening: str, closing: str) -> str:
    """Build a regex that captures the content between an opening tag and the next closing tag.

    Equivalent to ``opening(.*?)closing``, but stops at the first unclosed opening tag instead of
    rescanning the rest of the page from each subsequent one.
    """
    return rf"(?s)\G(?>.*?{opening})(.*?){closing}"


def _decode_numeric_entity(name: Column) -> Column:
    """Decode a numeric entity such as ``#20013`` or ``#x4e2d``, returning null if it is invalid."""
    decimal = when(is_full_match(name, "#[0-9]+"), substr(name, lit(2)))
    is_hex = is_full_match(name, "#x0*[0-9a-fA-F]{1,6}")
    code_point = decimal.when(is_hex, conv(substr(name, lit(3)), 16, 10)).try_cast(
        "int"
    )
    is_scalar_value = (code_point < 0xD800) | code_point.between(0xE000, 0x10FFFF)
    # ``chr`` wraps at 256, so decode as UTF-32. Prepend a BOM so that U+FEFF itself is not consumed as one.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(is_scalar_value, decode(utf32, "UTF-32"))


def _decode_entity_fragment(parts: Column, index: Column) -> Column:
    """Decode the fragment following an ampersand. ``parts`` is the fragment split at its first semicolon."""
    name, suffix = get(parts, 0), get(parts, 1)
    character = coalesce(
        map_values(lower(name), NAMED_ENTITIES), _decode_numeric_entity(name)
    )
    original = array_join(parts, ";")
    decoded = coalesce(concat(character, suffix), concat(lit("&"), original))
    return when(index == 0, original).otherwise(decoded)


def decode_entities(html: ColumnOrName) -> Column:
    """Decode named and numeric entities in one pass (``&amp;lt;`` becomes ``&lt;``), preserving unknown ones."""
    fragments = transform(split(html, "&"), lambda fragment: split(fragment, ";", 2))
    return array_join(transform(fragments, _decode_entity_fragment), "")


def replace_tags(html: ColumnOrName, replacement: str = "") -> Column:
    """Replace all HTML tags with ``replacement``. The content of script and style elements is preserved."""
    return regexp_replace(html, _NEXT_TAG_PATTERN, f"$1{replacement}")


def html_to_text(html: ColumnOrName) -> Column:
    """Decode entities, replace tags with spaces and normalize whitespace."""
    return normalize_whitespace(replace_tags(decode_entities(html), " "))
