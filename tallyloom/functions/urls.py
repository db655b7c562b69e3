"""Column expressions for URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.text import empty_to_null, replace_sequentially, strip

# Replacements that convert Spark's form encoding to URI component encoding.
_FORM_TO_COMPONENT = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def upgrade_to_https(url: ColumnOrName) -> Column:
    """Strip whitespace and replace a leading ``http://`` with ``https://``. Returns null for a blank URL."""
    return empty_to_null(regexp_replace(strip(url), r"\Ahttp://", "https://"))


def encode_component(text: ColumnOrName) -> Column:
    """Percent-encode text as a URI component."""
    return replace_sequentially(url_encode(text), _FORM_TO_COMPONENT)


def decode_component(text: ColumnOrName) -> Column:
    """Decode percent-encoded UTF-8, preserving plus signs. Returns null if the encoding is invalid."""
    escaped = replace(text, lit("+"), lit("%2B"))
    # Spark decodes invalid bytes to U+FFFD. Mask any already in the input so that new ones indicate an error.
    probe = try_url_decode(
        regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    )
    is_invalid = escaped.rlike("%(?![0-9a-fA-F]{2})") | probe.contains(
        _REPLACEMENT_CHAR
    )
    return when(~is_invalid, try_url_decode(escaped))
