"""Helpers for turning columns into rows and for evaluating an expensive column only once."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, posexplode, struct

from tallyloom.functions import ColumnOrName


def stack(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per mapping. All mappings must have the same keys."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def explode_with_position(
    df: DataFrame, array_col: ColumnOrName, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element, adding ``element_col`` and its 1-based ``position_col``."""
    exploded = df.select("*", posexplode(array_col).alias(position_col, element_col))
    return exploded.withColumn(position_col, col(position_col) + 1)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Predicate pushdown moves a filter below a projection by inlining the projected expression. Spark cannot
    push a filter below the generator that produces the column, even if it emits only one row.
    """
    return df.withColumn(name, explode(array(value)))
