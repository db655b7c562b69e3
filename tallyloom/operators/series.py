"""Keyed time series operators: period numbering, lookback changes, milestones and downsampling.

A series has one row per key and period. No operator collects all of a key's rows in one task, whatever its size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tallyloom.functions.times import to_micros
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import running_total

_INTEGER_CONVERTERS = {
    "date": unix_date,
    "timestamp": unix_micros,
    "timestamp_ntz": to_micros,
}


def with_period_number(
    series: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add a zero-based ``period_no`` by the integer, date or timestamp ``period_col``, dropping null periods."""
    position = _INTEGER_CONVERTERS.get(dict(series.dtypes)[period_col], col)(period_col)
    with_position = series.filter(isnotnull(period_col)).withColumn(
        "_position", position
    )
    numbered = running_total(with_position, "period_no", "_position", keys)
    return numbered.withColumn("period_no", col("period_no") - 1).drop("_position")


def with_lookback_change(
    series: DataFrame, keys: Sequence[str], measure: str, lookback: int
) -> DataFrame:
    """Add ``<measure>_change`` over the last ``lookback`` periods, or since the start if there are fewer."""
    baseline = series.select(
        *keys, col("period_no").alias("_then"), col(measure).alias("_before")
    )
    current = series.withColumn("_then", greatest(col("period_no") - lookback, lit(0)))
    change = (col(measure) - col("_before")).alias(f"{measure}_change")
    return lookup_join(current, baseline, [*keys, "_then"], match_nulls=True).select(
        *series.columns, change
    )


def find_series_milestones(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return the first period per key in which each condition is true, even if it later becomes false.

    Conditions can reference the row for period 0 through the ``first`` struct.
    """
    first_rows = series.filter(col("period_no") == 0).select(
        *keys, struct("*").alias("first")
    )
    milestones = (
        F.min(when(condition, col(period_col))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        lookup_join(series, first_rows, keys, match_nulls=True)
        .groupBy(*keys)
        .agg(*milestones)
    )


def downsample_series(
    series: DataFrame, keys: Sequence[str], stride: Column | int
) -> DataFrame:
    """Keep every ``stride``-th period and the last period, which is flagged by ``is_final``.

    The stride may be an expression over ``last_period_no``, to limit the number of points in a chart.
    """
    last_periods = series.groupBy(*keys).agg(F.max("period_no").alias("last_period_no"))
    flagged = lookup_join(series, last_periods, keys, match_nulls=True)
    flagged = flagged.withColumn("is_final", col("period_no") == col("last_period_no"))
    return flagged.filter(col("is_final") | (col("period_no") % stride == 0)).drop(
        "last_period_no"
    )
