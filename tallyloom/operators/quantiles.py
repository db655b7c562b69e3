"""Exact quantiles for groups of any size, using iterative histogram refinement.

Spark's ``percentile`` collects all of a group's distinct values in one task. Here, the first scan counts
the values in narrow logarithmic buckets to locate the bucket that contains each target rank. Later scans
consider only those buckets, about a thousandth of the rows, and count them in finer cells. A rank is
resolved once its cell contains one distinct value. This usually takes one or two scans and never more than
four, and only counts are shuffled. The scans run eagerly, when a function is called.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    signum,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.skew import collect_if_small
from tallyloom.session import materialize

# All doubles fit in 3 million buckets, so these two constants bound the window partition size for any group.
BUCKETS_PER_FACTOR_OF_E = 2**10
CELLS_PER_SCAN = 2**16
MIN_LOG_VALUE = -746

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _log_bucket(value: Column) -> Column:
    """Return a bucket index that is monotonically non-decreasing in the value. Zero has its own bucket."""
    magnitude = (log(F.abs(value)) - MIN_LOG_VALUE) * BUCKETS_PER_FACTOR_OF_E
    return zeroifnull(floor(signum(value) * magnitude))


def _count_cells(values: DataFrame, *cell_keys: ColumnOrName) -> DataFrame:
    return values.groupBy(*cell_keys).agg(
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _count_in_lower_cells(*keys: str) -> Column:
    """Count a key's values in the cells below the current one."""
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_low")) - col("_size")


def _find_cells_for_ranks(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the cell containing each target ``_rank`` and make the rank relative to the start of that cell."""
    return (
        cells.withColumn("_rank", col("_rank") - col("_below"))
        .filter(col("_rank").between(0, col("_size") - 1))
        .select(*keys, "n", "_name", "_rank", "_bucket", "_low", "_high")
    )


def _refine_target_ranges(
    values: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each target's ``_low`` to ``_high`` range into finer cells and keep the one containing its rank."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    candidates = lookup_join(
        values, targets, [*keys, "_bucket"], "inner", match_nulls=True
    )
    cell = floor((value - low) / (high - low) * CELLS_PER_SCAN)
    target_cols = [*keys, "n", "_name", "_rank", "_bucket"]
    cells = _count_cells(
        candidates.filter(value.between(low, high)), *target_cols, cell
    )
    return _find_cells_for_ranks(
        cells.withColumn("_below", _count_in_lower_cells(*keys, "_name")), keys
    )


def _resolve_targets(
    values: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Refine each target to a single value. Small target sets are broadcast to avoid shuffling the values."""
    is_resolved = col("_low") == col("_high")
    while True:
        collected = collect_if_small(targets)
        targets = materialize(targets) if collected is None else collected
        unresolved = targets.filter(~is_resolved)
        if unresolved.isEmpty():
            # Collected targets are known to be small, so coalesce them to avoid a shuffle when they are pivoted.
            return targets if collected is None else targets.coalesce(1)
        refined = _refine_target_ranges(
            values, unresolved if collected is None else broadcast(unresolved), keys
        )
        targets = targets.filter(is_resolved).unionByName(refined)


def compute_order_statistics(
    df: DataFrame,
    value: ColumnOrName,
    keys: Sequence[str],
    rank_func: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the count ``n`` of finite values and the values at given zero-based ranks, per key that has any.

    ``rank_func`` takes ``n`` and returns the rank for each output column.
    """
    target_ranks = rank_func(col("n"))
    values = (
        df.select(
            *keys, finite_or_null(as_column(value).cast("double")).alias("_value")
        )
        .filter(isnotnull("_value"))
        .withColumn("_bucket", _log_bucket(col("_value")))
    )
    rank_by_name = map_from_arrays(
        lit(list(target_ranks)), array(*target_ranks.values())
    )
    buckets = (
        _count_cells(values, *keys, "_bucket")
        .withColumns(
            {
                "_below": _count_in_lower_cells(*keys),
                "n": F.sum("_size").over(Window.partitionBy(*keys)),
            }
        )
        .select("*", explode(rank_by_name).alias("_name", "_rank"))
    )
    resolved = _resolve_targets(values, _find_cells_for_ranks(buckets, keys), keys)
    pivot_aggs = (
        F.max(when(col("_name") == name, col("_low"))).alias(name)
        for name in target_ranks
    )
    return resolved.groupBy(*keys, "n").agg(*pivot_aggs)


def compute_quantiles(
    df: DataFrame, value: ColumnOrName, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and each level's quantile, interpolated at rank (n - 1) * p, per key with finite values."""

    def bounding_ranks(n: Column) -> dict[str, Column]:
        positions = {name: (n - 1) * level for name, level in levels.items()}
        lower_ranks = {
            f"{name}_low": floor(position) for name, position in positions.items()
        }
        return lower_ranks | {
            f"{name}_high": ceil(position) for name, position in positions.items()
        }

    def interpolate(name: str, level: float) -> Column:
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        fraction = (col("n") - 1) * level % 1
        return (
            when(low == high, low)
            .otherwise(low * (1 - fraction) + high * fraction)
            .alias(name)
        )

    order_stats = compute_order_statistics(df, value, keys, bounding_ranks)
    return order_stats.select(
        *keys, "n", *(interpolate(name, level) for name, level in levels.items())
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles for several columns in shared scans. Columns with no finite values are omitted.

    Collects one row per column to the driver.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    named_levels = {f"level_{index}": level for index, level in enumerate(levels)}
    by_column = compute_quantiles(
        numeric_df.unpivot([], list(columns), "column", "x"),
        "x",
        ["column"],
        named_levels,
    )
    return {
        row["column"]: [row[name] for name in named_levels]
        for row in by_column.collect()
    }
