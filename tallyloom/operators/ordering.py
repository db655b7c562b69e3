"""Order-dependent operators that avoid sorting a large group in a single task.

A plain window sends every row of a key to one task. These operators split a key's rows into blocks by the
high bits of a unique 64-bit order column, then run windows within each block and over one row per block. With
the default settings, no window partition exceeds 2**16 rows or 2**24 blocks, regardless of id distribution.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.operators.joins import MAX_INLINE_VALUES, lookup_join
from tallyloom.operators.skew import HotKeys
from tallyloom.session import GROUP_ROWS_CONF, get_limit

BLOCK_BITS = 22


def id_blocks(df: DataFrame, order: str) -> list[Column]:
    """Return the coarse and fine block indexes of a unique integer. ``GROUP_ROWS_CONF`` caps the fine block size."""
    fine_bits = get_limit(df, GROUP_ROWS_CONF).bit_length() - 1
    coarse_bits = (64 + fine_bits) // 2
    return [
        shiftright(col(order).cast("bigint"), bits) for bits in (coarse_bits, fine_bits)
    ]


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int = 1,
    rank: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the ``rank`` column if one is specified.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles only ``n``
    rows per task.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n).drop("_rank")


def latest_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int = 1,
    rank: str = "_rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked by the ``order`` columns in descending order."""
    return first_n_per_key(df, keys, [desc(name) for name in order], n, rank)


def collect_in_order(value: ColumnOrName, *order: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order``. Use only for groups of bounded size."""
    ordered = sort_array(collect_list(struct(*order, as_column(value).alias("_value"))))
    return ordered["_value"]


def collect_ordered_by_key(
    df: DataFrame, keys: Sequence[str], order: str, value: ColumnOrName, output_col: str
) -> DataFrame:
    """Return one row per key with its ordered values in the array ``output_col``. Use only for small groups.

    Input from a window with the same partitioning and ordering needs no additional shuffle or sort.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn(output_col, as_column(value))
        .withColumns(
            {
                output_col: collect_list(output_col).over(full_window),
                "_place": row_number().over(window),
            }
        )
        .filter(col("_place") == 1)
        .select(*keys, output_col)
    )


def running_total(
    df: DataFrame,
    output_col: str,
    order: str,
    keys: Sequence[str] = (),
    weight: ColumnOrName | None = None,
    blocks: Sequence[Column] | None = None,
    marked_by: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``weight`` per key up to and including the current row.

    Without a weight, this numbers the rows from 1. ``order`` must be non-null and unique within a key.
    Non-skewed keys use a single window. Hot keys and unkeyed tables are split into ``blocks``, which are
    listed coarsest first and must sort consistently with ``order``; the default suits an integer column.

    ``df`` is scanned to detect hot keys and again to sum their blocks. If it is expensive to compute, mark
    its upstream table and pass those hot keys as ``marked_by``, so that only their rows are computed twice.
    """
    rows = df.withColumn(output_col, lit(1) if weight is None else as_column(weight))
    blocks = id_blocks(df, order) if blocks is None else blocks
    is_split = lit(True)
    if keys:
        hot_keys = HotKeys.of(df, keys) if marked_by is None else marked_by
        if not hot_keys:
            return _running_sum_in_group(rows, output_col, keys, order).drop("_parts")
        rows = hot_keys.mark(rows) if marked_by is None else rows
        is_split = isnotnull("_parts")
    block_cols = {
        f"_block_{level}": when(is_split, block) for level, block in enumerate(blocks)
    }
    rows = rows.withColumns(block_cols)
    offsets = _compute_block_offsets(
        rows.filter(is_split), output_col, keys, list(block_cols)
    )
    return _running_sum_in_group(
        rows, output_col, [*keys, *block_cols], order, offsets
    ).drop("_parts", *block_cols)


def _running_sum_in_group(
    df: DataFrame,
    value_col: str,
    group_keys: Sequence[str],
    order: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Replace ``value_col`` with its running sum within each group.

    ``offsets`` optionally provides a starting value for each group. It is unioned in as one extra row per
    group, which avoids a join.
    """
    if offsets is not None:
        df = df.unionByName(offsets, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(value_col, F.sum(value_col).over(running_window)).filter(
        isnotnull(order)
    )


def _compute_block_offsets(
    df: DataFrame, value_col: str, keys: Sequence[str], blocks: Sequence[str]
) -> DataFrame:
    """For each block, sum ``value_col`` over the key's earlier blocks (an exclusive prefix sum of block totals)."""
    *parent_blocks, block = blocks
    totals = df.groupBy(*keys, *blocks).agg(F.sum(value_col).alias(value_col))
    parent_offsets = (
        _compute_block_offsets(totals, value_col, keys, parent_blocks)
        if parent_blocks
        else None
    )
    totals = totals.withColumn("_own", col(value_col))
    cumulative = _running_sum_in_group(
        totals, value_col, [*keys, *parent_blocks], block, parent_offsets
    )
    return cumulative.select(
        *keys, *blocks, (col(value_col) - col("_own")).alias(value_col)
    )


def running_max(
    df: DataFrame,
    value_cols: Sequence[str],
    order: str,
    keys: Sequence[str] = (),
    before: bool = False,
) -> DataFrame:
    """Replace each of ``value_cols`` with its running maximum per key, excluding the current row if ``before``.

    ``order`` must be an integer that is unique within a key. As in ``running_total``, hot keys and unkeyed
    tables are split into blocks, each seeded with the maxima of the preceding blocks.
    """
    hot_keys = HotKeys.of(df, keys) if keys else None
    if keys and not hot_keys:
        return _running_max_in_group(df, value_cols, keys, order, None, before)
    rows, is_split = (
        (hot_keys.mark(df), isnotnull("_parts")) if keys else (df, lit(True))
    )
    block_cols = {
        f"_block_{level}": when(is_split, block)
        for level, block in enumerate(id_blocks(df, order))
    }
    rows = rows.withColumns(block_cols)
    max_aggs = [F.max(name).alias(name) for name in value_cols]
    seeds = None
    for depth, block_col in enumerate(block_cols):
        group_keys = [*keys, *list(block_cols)[:depth]]
        block_maxima = (
            rows.filter(is_split).groupBy(*group_keys, block_col).agg(*max_aggs)
        )
        seeds = _running_max_in_group(
            block_maxima, value_cols, group_keys, block_col, seeds, before=True
        )
    return _running_max_in_group(
        rows, value_cols, [*keys, *block_cols], order, seeds, before
    ).drop("_parts", *block_cols)


def _running_max_in_group(
    df: DataFrame,
    value_cols: Sequence[str],
    group_keys: Sequence[str],
    order: str,
    seeds: DataFrame | None,
    before: bool,
) -> DataFrame:
    if seeds is not None:
        df = df.unionByName(seeds, allowMissingColumns=True)
    window = Window.partitionBy(*group_keys).orderBy(asc_nulls_first(order))
    running_window = window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )
    return df.withColumns(
        {name: F.max(name).over(running_window) for name in value_cols}
    ).filter(isnotnull(order))


def high_water_mark(
    df: DataFrame, value_col: str, order: str, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Compute the table-wide ``running_max`` of a low-cardinality integer column, such as a day number.

    The maximum can increase only at a value's first occurrence. Up to ``max_inline`` such positions are
    inlined as a literal array that each row binary-searches, so the rows are not shuffled. Above that, this
    falls back to ``running_max``, which gives the same result. ``df`` is scanned twice.
    """
    first_seen = (
        df.filter(isnotnull(value_col))
        .groupBy(value_col)
        .agg(F.min(order).alias(order))
    )
    if (
        len(
            breakpoints := sorted(
                first_seen.select(order, value_col).take(max_inline + 1)
            )
        )
        > max_inline
    ):
        return running_max(df, [value_col], order)
    positions = lit([position for position, _ in breakpoints]).cast("array<bigint>")
    maxima = lit(list(accumulate((value for _, value in breakpoints), max))).cast(
        "array<bigint>"
    )
    rows = df.withColumn("_passed", lit(-1))
    index = col("_passed")
    for stride in (2**bit for bit in reversed(range(len(breakpoints).bit_length()))):
        is_reached = get(positions, index + stride) <= col(order)
        rows = rows.withColumn("_passed", index + when(is_reached, stride).otherwise(0))
    return rows.withColumn(
        value_col, get(maxima, index).cast(df.schema[value_col].dataType)
    ).drop("_passed")


def suffix_min(
    df: DataFrame, keys: Sequence[str], position: str, value_col: str, bits: int = 64
) -> DataFrame:
    """For each key and distinct integer ``position``, return the minimum ``value_col`` over all greater positions.

    Windows run within blocks of at most 2**22 positions, and then over one row per block.
    """
    points = df.groupBy(*keys, position).agg(F.min(value_col).alias(value_col))
    points = points.withColumn(
        "_block", shiftright(col(position).cast("bigint"), BLOCK_BITS)
    )
    suffix_window = Window.orderBy(desc(position)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if bits <= BLOCK_BITS:
        return points.select(
            *keys,
            position,
            F.min(value_col).over(suffix_window.partitionBy(*keys)).alias(value_col),
        )
    blocks = points.select(*keys, col("_block").alias("_at"), value_col)
    later_block_mins = suffix_min(
        blocks, keys, "_at", value_col, bits - BLOCK_BITS
    ).toDF(*keys, "_block", "_beyond")
    in_block_mins = points.withColumn(
        value_col, F.min(value_col).over(suffix_window.partitionBy(*keys, "_block"))
    )
    joined = lookup_join(
        in_block_mins, later_block_mins, [*keys, "_block"], match_nulls=True
    )
    return joined.select(*keys, position, least(value_col, "_beyond").alias(value_col))


def with_neighbours(
    df: DataFrame, value_col: str, order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of the non-null ``value_col`` per key, null at the ends.

    Most rows are resolved within their block. Only each block's first and last rows move on to the next level.
    """
    typed_null = lit(None).cast(df.schema[value_col].dataType)
    pending = df.withColumns({"previous": typed_null, "next": typed_null})
    is_resolved = isnotnull("previous") & isnotnull("next")
    resolved_dfs = []
    for block in reversed(id_blocks(df, order)):
        filled = _fill_neighbours(
            pending, value_col, Window.partitionBy(*keys, block).orderBy(order)
        )
        resolved_dfs.append(filled.filter(is_resolved))
        pending = filled.filter(~is_resolved)
    resolved_dfs.append(
        _fill_neighbours(pending, value_col, Window.partitionBy(*keys).orderBy(order))
    )
    return reduce(DataFrame.unionByName, resolved_dfs)


def _fill_neighbours(df: DataFrame, value_col: str, window: WindowSpec) -> DataFrame:
    return df.withColumns(
        {
            "previous": coalesce("previous", lag(value_col).over(window)),
            "next": coalesce("next", lead(value_col).over(window)),
        }
    )
