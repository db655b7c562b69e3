"""Joins between a large, possibly skewed table and a lookup table with one row per key.

These joins never force a broadcast. Spark broadcasts the right side when its measured size is small;
otherwise the AQE skew join optimization splits a hot key's partition across tasks. That only applies when
both sides of the join read directly from a shuffle, which is not the case if one side was just grouped by
the join key. Null-safe equality hashes its keys differently from a grouping, so these joins use it to
guarantee a plan that AQE can split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions import all_of, all_not_null

MAX_INLINE_VALUES = 1_000
NUM_SHARDS = 1_024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, adding the lookup table's non-key columns."""
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(keys))
    aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose keys exist in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_semi", match_nulls)


def anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose keys do not exist in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_anti", match_nulls)


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's keys exist in ``lookup_df``."""
    flagged = lookup_join(df, lookup_df.select(*keys, lit(True).alias(flag_col)), keys)
    return flagged.withColumn(flag_col, isnotnull(flag_col))


def zero_fill_join(df: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``counts`` and fill missing counts with 0. Counts for keys not in ``df`` are ignored."""
    filled_cols = {
        name: zeroifnull(name) for name in counts.columns if name not in keys
    }
    return lookup_join(df, counts, keys).withColumns(filled_cols)


def cross_join_values(
    df: DataFrame, values: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of the single-column DataFrame ``values``.

    Up to ``max_inline`` values are inlined as a literal array, which avoids a shuffle. Above that, the rows
    are hashed into shards and the values are replicated to every shard.
    """
    (field,) = values.schema
    values = values.dropna().distinct()
    inline_values = [value for (value,) in values.take(max_inline + 1)]
    if len(inline_values) <= max_inline:
        return df.withColumn(
            field.name,
            explode(lit(sorted(inline_values)).cast(ArrayType(field.dataType))),
        )
    replicated = values.withColumn(
        "_shard", explode(sequence(lit(0), lit(NUM_SHARDS - 1)))
    )
    sharded = df.withColumn("_shard", pmod(F.hash("*"), NUM_SHARDS))
    return sharded.join(replicated.hint("merge"), "_shard").drop("_shard")
