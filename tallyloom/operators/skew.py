"""Skew and size checks for choosing a join strategy: hot key detection, salting and broadcast eligibility.

The checks run eagerly when a function is called. They only affect how work is distributed across tasks,
never the query result.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.session import BROADCAST_ROWS_CONF, GROUP_ROWS_CONF, get_limit, save_step

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Above this count, hot keys stay in a distributed table and use a shuffle join.
MAX_HOT_KEYS = 10_000
# Expected sample count for a key exactly at the row limit. A key twice that size is almost never missed.
HOT_KEY_SAMPLE_HITS = 64
# Many-to-many joins divide the group row limit by this to size the salt buckets on each side.
PARTS_PER_GROUP = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table with a flat schema is within the broadcast row and byte limits."""
    column_sizes = (
        zeroifnull(octet_length(name)) if dtype in ("string", "binary") else lit(8)
        for name, dtype in table.dtypes
    )
    num_rows, num_bytes = table.agg(
        count("*"), zeroifnull(F.sum(sum(column_sizes, lit(0).cast("bigint"))))
    ).first()
    return (
        num_rows <= get_limit(table, BROADCAST_ROWS_CONF)
        and num_bytes <= MAX_BROADCAST_BYTES
    )


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return ``None`` if it exceeds the broadcast limits.

    Rows are measured on the driver, so use this only for narrow rows. Use ``fits_broadcast`` for long text.
    """
    limit = get_limit(df, BROADCAST_ROWS_CONF)
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(head, df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return ``df`` with a broadcast hint if it is small enough, otherwise unchanged for a shuffle join.

    Spark would only learn the size of an aggregate after shuffling the other side of the join.
    """
    local_df = collect_if_small(df)
    return df if local_df is None else broadcast(local_df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for reuse: collect and broadcast it if small, else use ``save_step``."""
    local_df = collect_if_small(df)
    return save_step(df) if local_df is None else broadcast(local_df)


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that have too many rows for a single task. Falsy if there are none."""

    keys: Sequence[str]
    # One row per hot key, with the number of buckets to split it into in ``_parts``.
    table: DataFrame
    is_small: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> "HotKeys":
        """Detect keys with more than roughly ``limit`` rows (default: the ``GROUP_ROWS_CONF`` setting).

        Row counts are estimated from a sample of the key columns. A misclassified key still has all its rows
        processed, just with a less efficient plan.
        """
        limit = limit or get_limit(df, GROUP_ROWS_CONF)
        sample_fraction = min(HOT_KEY_SAMPLE_HITS / limit, 1.0)
        hot_keys_df = (
            df.select(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg(ceil(count("*") / sample_fraction / limit).alias("_parts"))
            .filter(col("_parts") > 1)
        )
        top_keys = hot_keys_df.orderBy(desc("_parts")).limit(MAX_HOT_KEYS + 1).toArrow()
        if top_keys.num_rows > MAX_HOT_KEYS or top_keys.nbytes > MAX_BROADCAST_BYTES:
            return cls(keys, save_step(hot_keys_df), is_small=False)
        log.info(
            "%d values of %s have more than %d rows",
            top_keys.num_rows,
            ", ".join(keys),
            limit,
        )
        return cls(keys, df.sparkSession.createDataFrame(top_keys, hot_keys_df.schema))

    def __bool__(self) -> bool:
        return not self.table.isEmpty()

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``_parts`` column, which is null for rows without a hot key."""
        return self._join(df, "left")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._join(df, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        table = broadcast(self.table) if self.is_small else self.table
        return lookup_join(df, table, self.keys, how, match_nulls=True)


def _salt(
    skewed_df: DataFrame, replicated_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash one side's hot-key rows into salt buckets and replicate the other side's rows to each bucket."""
    num_buckets = coalesce("_parts", lit(1))
    skewed_df = hot_keys.mark(skewed_df).withColumn(
        salt_col, pmod(xxhash64(*skewed_df.columns), num_buckets)
    )
    replicated_df = hot_keys.mark(replicated_df).withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return skewed_df.drop("_parts"), replicated_df.drop("_parts")


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, salting skewed join keys. Both sides are scanned twice.

    The output can be far larger than the input, but Spark's built-in skew handling only considers input size.
    Keys that are hot on either side are therefore salted to spread their matches across many tasks.
    """
    limit = max(get_limit(left, GROUP_ROWS_CONF) // PARTS_PER_GROUP, 1)
    on_left = col("_on_left")
    both_sides = left.select(key, lit(True).alias("_on_left")).union(
        right.select(key, lit(False))
    )
    all_hot_keys = HotKeys.of(both_sides, both_sides.columns, limit)
    salt_cols = []
    if hot_keys := HotKeys(
        [key], all_hot_keys.table.filter(on_left).drop(on_left), all_hot_keys.is_small
    ):
        salt_cols.append("_left_salt")
        left, right = _salt(left, right, hot_keys, "_left_salt")
    if hot_keys := HotKeys(
        [key], all_hot_keys.table.filter(~on_left).drop(on_left), all_hot_keys.is_small
    ):
        salt_cols.append("_right_salt")
        right, left = _salt(right, left, hot_keys, "_right_salt")
    if salt_cols:
        # Spark's size estimates ignore replication and output size. Without an explicit repartition and merge
        # hint, it might coalesce the salted partitions or broadcast a side that was just replicated.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(num_partitions, key, *salt_cols).hint("merge")
            for side in (left, right)
        )
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def spread(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table across all cores, since a file with one row group is read by a single task.

    Useful before expensive parsing. A table that already has more partitions than cores is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, id_col)
    )
