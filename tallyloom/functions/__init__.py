"""Native column expressions (no Python UDFs) for text, numbers, timestamps, binning, JSON, HTML and URLs."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. Returns true if there are no conditions."""
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether all of the given columns are non-null."""
    return all_of(map(isnotnull, columns))
