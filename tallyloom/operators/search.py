"""Catalog search filters, and a helper to evaluate many of them in one scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from tallyloom.functions import ColumnOrName, all_of, as_column
from tallyloom.functions.text import null_to_empty, strip

ALL = "all"


def facet_filter(
    equals: Mapping[str, str], contains: Mapping[str, str] | None = None
) -> Column:
    """Build a predicate from equality and array membership filters. The value ``all`` disables a filter."""
    conditions = [col(name) == value for name, value in equals.items() if value != ALL]
    conditions += [
        array_contains(name, value)
        for name, value in (contains or {}).items()
        if value != ALL
    ]
    return all_of(conditions)


def build_search_text(fields: Sequence[str], tags_col: str) -> Column:
    """Concatenate the fields and tags into lowercase, space-separated text, treating nulls as empty strings."""
    parts = [*fields, array_join(tags_col, " ", null_replacement="")]
    return lower(concat_ws(" ", *map(null_to_empty, parts)))


def matches_keyword(text: ColumnOrName, query: str) -> Column:
    """Match the stripped query as a case-insensitive substring of ``build_search_text`` output. An empty query matches."""
    return as_column(text).contains(lower(strip(lit(query))))


def explode_matching_conditions(
    df: DataFrame, conditions: Sequence[Column], output_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's one-based index in ``output_col``."""
    indices = array(
        *(when(condition, index) for index, condition in enumerate(conditions, start=1))
    )
    return df.withColumn(output_col, explode(indices)).filter(isnotnull(output_col))
