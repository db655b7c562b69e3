"""Data cleaning and validation operators.

Imputation values and bin edges are computed eagerly when the operator is called, as when fitting a model,
and are embedded in the returned plan as literals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, desc, isnotnull, lit

from tallyloom.functions import all_not_null
from tallyloom.functions.categories import bucketize, first_failed_rule
from tallyloom.functions.numbers import finite_or_null, parse_number
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.quantiles import compute_column_quantiles


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings and non-finite numbers to null, so missing values have one representation."""
    cleaners = {
        "string": empty_to_null,
        "double": finite_or_null,
        "float": finite_or_null,
    }
    return df.withColumns(
        {name: cleaners[dtype](name) for name, dtype in df.dtypes if dtype in cleaners}
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles, ignoring padding. Unparseable values become null."""
    return df.withColumns({name: parse_number(name, padded=True) for name in columns})


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has finite values."""
    return {
        name: median
        for name, (median,) in compute_column_quantiles(df, columns, [0.5]).items()
    }


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the mode of each column that has non-null values, breaking ties by the smallest value."""
    modes = {}
    for name in columns:
        counts = df.filter(isnotnull(name)).groupBy(name).agg(count("*").alias("_n"))
        if mode_row := counts.orderBy(desc("_n"), name).first():
            modes[name] = mode_row[name]
    return modes


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill each column's nulls. Unlike ``fillna``, this widens an integer column to fit a fractional value."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's exact median."""
    return fill_nulls(df, compute_medians(df, columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's most frequent value."""
    return fill_nulls(df, compute_modes(df, columns))


def qcut(
    df: DataFrame, column: str, num_bins: int, output_col: str
) -> tuple[DataFrame, list[float]]:
    """Add ``output_col``, the 1-based quantile bin of ``column``. Also return the edges in ascending order.

    Equal values fall in the same bin, so a bin between duplicate edges is empty.
    """
    edges = compute_column_quantiles(
        df, [column], [index / num_bins for index in range(num_bins + 1)]
    ).get(column, [])
    return df.withColumn(output_col, bucketize(column, edges[1:-1])), edges


def validate_records(
    df: DataFrame, rules: Mapping[str, Column], output_col: str = "error_code"
) -> DataFrame:
    """Add ``output_col``, the code of the first rule that a row fails, or null for a valid row."""
    return df.withColumn(output_col, first_failed_rule(rules))


def select_public_columns(
    df: DataFrame, allowlist: Sequence[str], flags: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select the allowlisted columns, plus flags that are true when all their string columns are non-empty."""
    flag_cols = [
        all_not_null(map(empty_to_null, columns)).alias(flag)
        for flag, columns in flags.items()
    ]
    return df.select(*allowlist, *flag_cols)
