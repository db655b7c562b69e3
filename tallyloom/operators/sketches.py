"""Approximate aggregations using mergeable sketches, with one scan and fixed memory per group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.quantiles import QUARTILES


def approx_quartiles(
    df: DataFrame, value_col: str, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute approximate quartiles and exact ``n``, ``lowest`` and ``highest`` of finite values per key."""
    sketch = percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles = [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
    return (
        df.filter(isnotnull(finite_or_null(value_col)))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("lowest"),
            *quartiles,
            F.max(value_col).alias("highest")
        )
    )


def approx_distinct(
    df: DataFrame,
    value_col: str,
    grains: Mapping[str, Column],
    precision_bits: int = 14,
) -> DataFrame:
    """Return an ``estimate`` of the number of distinct non-null values per ``grain`` and ``bucket``.

    Each row is added to one HyperLogLog sketch, keyed by its combination of buckets, and the sketches are
    then merged for each grain. The default precision has a standard error of 0.8%.
    """
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*(bucket.alias(name) for name, bucket in grains.items()))
        .agg(hll_sketch_agg(value_col, precision_bits).alias("sketch"))
        .withColumns({name: col(name).cast("string") for name in grains})
        .unpivot("sketch", list(grains), "grain", "bucket")
        .groupBy("grain", "bucket")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )


def heavy_hitters(
    df: DataFrame,
    item_col: str,
    keys: Sequence[str],
    min_share: float,
    tolerance: float,
) -> DataFrame:
    """Return the items that make up at least ``min_share`` of a key's ``rows``, with their count ``estimate``.

    There are no false negatives, no item below ``min_share - tolerance`` is reported, and the estimation error
    is at most half the tolerance: a frequent-items sketch with ``m`` counters has an error below ``4 / m`` of
    the row count.
    """
    max_items = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(8 / tolerance)
    top_k = call_function(
        "approx_top_k", col(item_col), lit(max_items), lit(num_counters)
    )
    return (
        df.filter(isnotnull(item_col))
        .groupBy(*keys)
        .agg(top_k.alias("top"), count("*").alias("rows"))
        .select(*keys, inline("top").alias(item_col, "estimate"), "rows")
        .filter(col("estimate") >= col("rows") * (min_share - tolerance / 2))
    )
