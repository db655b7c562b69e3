"""Column expressions for matching titles and authors, ignoring case, character width and punctuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.categories import derive_tier

# Delimiters between co-author names: punctuation and the Chinese characters for "and" and "et al.".
AUTHOR_SEPARATORS = "[/,，、&和及等]"
MIN_NAME_LENGTH = 2
CONFIDENCE_RANKS = {"low": 1, "medium": 2, "high": 3}


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Apply Unicode NFKC normalization, which folds full-width letters, ligatures and similar forms.

    Spark has no built-in for this, so the bundled ICU library is used. ASCII text is returned unchanged.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(
        as_column(text)
    )


def build_match_key(text: ColumnOrName) -> Column:
    """Build a match key: apply NFKC, lowercase, replace ``&`` with ``and`` and keep only alphanumerics."""
    normalized = replace(lower(normalize_nfkc(text)), lit("&"), lit("and"))
    return regexp_replace(normalized, r"[^\p{L}\p{N}]+", "")


def build_author_keys(authors: ColumnOrName) -> Column:
    """Build a match key for each co-author, dropping keys too short to be distinctive."""
    keys = transform(split(authors, AUTHOR_SEPARATORS), build_match_key)
    return F.filter(keys, lambda key: length(key) >= MIN_NAME_LENGTH)


def keys_overlap(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether either match key contains the other. Null and empty keys never match."""
    left, right = as_column(left), as_column(right)
    overlap = (
        (left != "") & (right != "") & (left.contains(right) | right.contains(left))
    )
    return overlap.eqNullSafe(True)


def authors_match(
    query_key: ColumnOrName, query_names: ColumnOrName, candidate_key: ColumnOrName
) -> Column:
    """Check whether the two author keys overlap, or ``candidate_key`` contains any of ``query_names``."""
    candidate_key = as_column(candidate_key)
    has_name = exists(query_names, lambda name: candidate_key.contains(name))
    return keys_overlap(query_key, candidate_key) | has_name.eqNullSafe(True)


def match_confidence(exact_title: Column, same_author: Column) -> Column:
    """Return ``high`` for both an exact title and an author match, ``medium`` for one and ``low`` for neither."""
    return derive_tier(
        {"high": exact_title & same_author, "medium": exact_title | same_author}, "low"
    )
