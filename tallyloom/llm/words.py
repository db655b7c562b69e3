"""Column expressions for tokenizing text and building sliding windows of words."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.text import null_to_empty

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tokenize(text: ColumnOrName, word: str = WORD_PATTERN) -> Column:
    """Extract matches of the regex ``word``, by default splitting on ASCII whitespace. Null text has no tokens."""
    return regexp_extract_all(null_to_empty(text), lit(word), 0)


def window_words(words_col: str, start: Column, width: int) -> list[Column]:
    """Return ``width`` elements of ``words_col`` from the 0-based index ``start``, with nulls past the end."""
    return [get(words_col, start + offset) for offset in range(width)]


def tabulate_array(count: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build the array ``[element_fn(0), ..., element_fn(count - 1)]``."""
    return transform(
        when(count > 0, sequence(lit(0), count - 1)).otherwise(array()), element_fn
    )


def text_key(text: ColumnOrName = "text") -> Column:
    """Hash the text to distinguish rows with null or duplicate ids. Null text is treated as empty."""
    return xxhash64(null_to_empty(text))


def text_bytes(text_col: str = "text") -> Column:
    """Encode the text as UTF-8, treating null as empty."""
    return null_to_empty(col(text_col).cast("string")).cast("binary")
