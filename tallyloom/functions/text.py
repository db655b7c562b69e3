"""Column expressions for text. Whitespace is always defined by the Unicode White_Space property."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

from tallyloom.functions import ColumnOrName, as_column

# The 25 code points with the White_Space property, and the regex class that matches them.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including the tabs and ideographic spaces that ``trim`` keeps."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    if isinstance(text, str):
        return nullif(text, lit(""))
    # Inside a conditional branch or a lambda, ``nullif`` would evaluate an expensive expression twice.
    return get(array_remove(array(text), ""), 0)


def strip_and_lower(text: ColumnOrName) -> Column:
    """Strip and lowercase user input for comparison, returning null if it is blank."""
    return empty_to_null(lower(strip(text)))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    irregular_whitespace = f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))"
    return trim(regexp_replace(text, irregular_whitespace, " "))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Limit text to ``max_length`` code points, ending with an ellipsis if it was truncated."""
    return regexp_replace(text, rf"(?s)\A(.{{{max_length - 1}}}).{{2,}}+", "$1…")


def replace_sequentially(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order, each to the result of the previous one."""
    text = as_column(text)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, group))


def extract_all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group from every match of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 1)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
