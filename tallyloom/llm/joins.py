"""Skew-resistant joins that stay balanced when one key holds a third of the rows and broadcast only bounded data."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.words import text_key
from tallyloom.operators.ordering import running_total
from tallyloom.operators.skew import HotKeys, fits_broadcast
from tallyloom.session import (
    GROUP_ROWS_CONF,
    create_constant_table,
    get_limit,
    save_step,
    get_shuffle_partitions,
)

# Smaller blocks do not justify the overhead of a separate task.
MIN_BLOCK_ROWS = 128


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a lookup table with a few rows per key. Both sides may be read twice.

    A small lookup table is broadcast. Otherwise ``df`` is salted by its ``spread_by`` columns, and each lookup
    row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df)))
    )
    replicated_df = (
        salted_df.select(key, "_salt").distinct().join(lookup_df.hint("merge"), key)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def _join_documents(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id`` and ``text_key``, using null-safe equality for ids."""
    keys_df = keys_df.select("doc_id", "text_key").alias("listed")
    same_id = equal_null("docs.doc_id", "listed.doc_id")
    same_text = text_key("docs.text") == col("listed.text_key")
    keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return docs.alias("docs").join(keys_df, same_id & same_text, how)


def _split_skewed_documents(keys_df: DataFrame) -> list[DataFrame]:
    """Split ``keys_df`` into the skewed keys (too many ``rows`` for one task), if any, followed by the rest.

    Skewed keys are few, so they can be broadcast even when the rest need a shuffle join.
    """
    is_skewed = col("rows") > get_limit(keys_df, GROUP_ROWS_CONF)
    skewed_df = keys_df.filter(is_skewed)
    return [keys_df] if skewed_df.isEmpty() else [skewed_df, keys_df.filter(~is_skewed)]


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``excluded_keys``, unchanged.

    ``excluded_keys`` must be unique on ``doc_id`` and ``text_key``, with each key's row count in ``rows``.
    """
    for keys_df in _split_skewed_documents(excluded_keys):
        docs = _join_documents(docs, keys_df, "left_anti")
    return docs


def select_one_row_per_document(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the full row with the lowest ``row_hash`` for each document in ``selected_keys``.

    ``selected_keys`` must be unique on ``doc_id`` and ``text_key``, with each key's row count in ``rows``.
    """
    matched_dfs = (
        _join_documents(docs, keys_df, "left_semi")
        for keys_df in _split_skewed_documents(selected_keys)
    )
    candidates = reduce(DataFrame.union, matched_dfs).select(
        "doc_id", text_key(), row_hash(docs), struct("*")
    )
    by_document = candidates.toDF("doc_id", "text_key", "lot", "row").groupBy(
        "doc_id", "text_key"
    )
    return by_document.agg(min_by("row", "lot").alias("row")).select("row.*")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, to distinguish rows that share a key."""
    hashable_cols = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    return xxhash64(*(col(f"`{name}`") for name in hashable_cols))


def _salt_skewed_rows(df: DataFrame, order_col: str, max_rows: int) -> DataFrame:
    """Give each duplicate its own ``order_col`` value where more than about ``max_rows`` rows share one.

    Duplicates differ only by position, and a retried task may read them in a different order. The salted
    values are therefore materialized to shared storage before anything depends on them.
    """
    if not (hot_keys := HotKeys.of(df, [order_col], max_rows)):
        return df
    salted_order = when(
        isnotnull("_parts"), xxhash64(order_col, monotonically_increasing_id())
    )
    return save_step(
        hot_keys.mark(df)
        .withColumn(order_col, coalesce(salted_order, order_col))
        .drop("_parts")
    )


def join_by_rank(
    df: DataFrame,
    key: str,
    order_col: str,
    key_counts: Mapping[int, int],
    ranges: DataFrame,
) -> DataFrame:
    """Rank the rows of each integer ``key`` from 0, and join each row to the range containing its rank.

    ``key_counts`` holds the row count per key. ``ranges`` is a table of bounded size with the columns ``key``,
    ``first_rank`` and ``ranks``. The added column ``place`` is the row's 0-based position within its range.

    ``order_col`` holds each row's ``row_hash``, so a retried task produces the same ranks. A key with more than
    one task's share of the rows is hash-partitioned into blocks, which are ranked separately and concatenated.
    This also applies when the skew comes from rows that are identical in every column.
    """
    rows_per_partition = max(
        sum(key_counts.values()) // get_shuffle_partitions(df), MIN_BLOCK_ROWS
    )
    max_rows = min(rows_per_partition, get_limit(df, GROUP_ROWS_CONF))
    block_counts = [
        (value, ceil(count / max_rows))
        for value, count in key_counts.items()
        if count > max_rows
    ]
    if block_counts:
        df = _salt_skewed_rows(df, order_col, max_rows)
    hot_keys = HotKeys(
        [key],
        create_constant_table(
            df.sparkSession, block_counts, f"{key} bigint, _parts bigint"
        ),
    )
    block = pmod(order_col, "_parts")
    ranked_df = running_total(
        hot_keys.mark(df),
        "_number",
        order_col,
        [key],
        blocks=[block],
        marked_by=hot_keys,
    )
    return (
        ranked_df.join(broadcast(ranges), key)
        .withColumn("place", col("_number") - 1 - col("first_rank"))
        .filter(col("place").between(0, col("ranks") - 1))
        .drop("_number")
    )
