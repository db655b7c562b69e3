"""Verify candidate pairs of shingle sets without materializing them, regardless of bucket size.

Sets connected by shared keys form a candidate group, which contains all their candidate pairs. A small group
is processed by a single task, so each set is shuffled once. Oversized groups are split without losing links:

1. Prefix filtering: two linked sets share one of the rarest few shingles of each (Bayardo, Ma and Srikant,
   2007). Regrouping on those breaks up groups that were only connected by a common passage.
2. Groups that are still oversized are split into blocks, each with a copy of the group's most typical set,
   the hub. Near-duplicates link to the hub within their block and need no comparison with each other.
3. Only sets not yet connected to the hub are compared across blocks, with one tile per pair of blocks.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.joins import salted_lookup_join
from tallyloom.llm.tasks.shingle_sets import (
    link_tile,
    select_rarest_shingles,
    count_repeated_shingles,
)
from tallyloom.operators.components import connected_components
from tallyloom.session import save_step, get_shuffle_partitions

# Approximate maximum number of shingles per block, counting an extra ``SET_OVERHEAD`` for each set.
BLOCK_SHINGLES = 1024 * 1024
# Blocks shrink so that every task gets one, but below this size the task overhead is not worth it.
MIN_BLOCK_SHINGLES = 48 * 1024
SET_OVERHEAD = 256
# Number of most frequent shingles to broadcast. The shingle ordering does not affect the resulting links.
COMMON_SHINGLES = 500_000
SET_COLUMNS = ("node", "size", "halves", "shingles")


def find_candidate_groups(entries: DataFrame) -> DataFrame:
    """Return the ``group`` of each ``node`` that shares a ``key`` with another, directly or transitively.

    Each entry also has its set's ``size`` and the largest size it can match, ``reach``. It gets an edge only to
    the smallest set with its key, and only if that set is within ``reach``, so there are fewer edges than entries.
    """
    smallest_set_aggs = min_by("node", "size").alias("leader"), F.min("size").alias(
        "least"
    )
    buckets = (
        entries.groupBy("key")
        .agg(*smallest_set_aggs, F.count("*").alias("members"))
        .filter("members > 1")
    )
    with_leaders = salted_lookup_join(
        entries.drop("size"), save_step(buckets.drop("members")), "key", ["node"]
    )
    edges = with_leaders.filter("node != leader AND least <= reach").select(
        "node", "leader"
    )
    return connected_components(edges).toDF("node", "group")


def _count_blocks(block_shingles: int, condition: Column | None = None) -> Column:
    weight = col("size") + SET_OVERHEAD
    return ceil(
        F.sum(weight if condition is None else weight * condition.cast("int"))
        / block_shingles
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _link_tiles(sets: DataFrame, tile: list[str], percent: int) -> DataFrame:
    """Return each ``node`` that gets a new ``root``. The partition count is fixed, as small inputs can be costly."""
    tiles = sets.repartition(get_shuffle_partitions(sets), *tile).groupBy(*tile)
    return tiles.applyInArrow(
        lambda table: link_tile(table, percent), "node bigint, root bigint"
    )


def _links_within_groups(sets: DataFrame, blocks: int, percent: int) -> DataFrame:
    """Return the links within small groups, whose combined size is about ``blocks`` blocks."""
    block = pmod(xxhash64("group"), lit(4 * max(blocks, get_shuffle_partitions(sets))))
    binned = sets.withColumns(
        {"block": block, "root": col("node"), "precedence": lit(False)}
    )
    return _link_tiles(binned, ["block"], percent)


def _regroup_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that pass the prefix filter, in smaller groups and with their ``typical`` score."""
    counts = sets.select("size", "shingles").mapInArrow(
        count_repeated_shingles, "shingle bigint, count bigint"
    )
    counts = counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    top_shingles = (
        counts.orderBy(desc("count"))
        .limit(COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    common = np.append(top_shingles["shingle"], np.iinfo(np.int64).max), np.append(
        top_shingles["count"], 0
    )
    common_broadcast = sets.sparkSession.sparkContext.broadcast(common)
    prefixes = save_step(
        sets.select("group", "node", "size", "shingles").mapInArrow(
            partial(select_rarest_shingles, common=common_broadcast, percent=percent),
            "group bigint, node bigint, size bigint, rarest array<bigint>, typical double",
        )
    )
    # Positional filter: two sets can only overlap from their first shared shingle on, which bounds their sizes.
    max_match_size = expr(f"(size - pos) * {100 + percent} div {percent} - size")
    entries = prefixes.select("group", "node", "size", posexplode("rarest"))
    entries = entries.select(
        xxhash64("group", "col").alias("key"),
        "node",
        "size",
        max_match_size.alias("reach"),
    )
    regrouped = find_candidate_groups(entries).join(
        prefixes.select("node", "typical"), "node"
    )
    return save_step(sets.select(*SET_COLUMNS).join(regrouped, "node"))


def _links_around_hubs(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Return the links within groups that are still oversized after regrouping."""
    hub = max_by("node", "typical").alias("hub")
    group_hubs = save_step(
        sets.groupBy("group").agg(hub, _count_blocks(block_shingles).alias("blocks"))
    )
    sets = salted_lookup_join(sets.drop("typical"), group_hubs, "group", ["node"])
    is_unlinked = col("root") != col("hub")
    binned = sets.filter("node != hub").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    binned = binned.unionByName(
        sets.filter("node = hub").withColumn("block", _explode_range(col("blocks")))
    )
    binned = binned.withColumn("root", col("node")).withColumn(
        "precedence", ~is_unlinked
    )
    links = save_step(_link_tiles(binned, ["group", "block"], percent))

    with_roots = sets.join(links, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    block_counts = with_roots.groupBy("group").agg(
        _count_blocks(block_shingles, is_unlinked),
        _count_blocks(block_shingles, ~is_unlinked),
    )
    unresolved_groups = save_step(
        block_counts.toDF("group", "apart", "joined").filter("apart > 0")
    )
    if unresolved_groups.isEmpty():
        return links
    unlinked_blocks = col("apart")
    linked_blocks = col("joined")
    node_hash = xxhash64("node")
    tiled = (
        salted_lookup_join(with_roots, unresolved_groups, "group", ["node"])
        .filter(isnotnull(unlinked_blocks))
        .withColumn(
            "block",
            when(is_unlinked, pmod(node_hash, unlinked_blocks)).otherwise(
                unlinked_blocks + pmod(node_hash, linked_blocks)
            ),
        )
        .withColumn(
            "other",
            _explode_range(
                when(is_unlinked, unlinked_blocks + linked_blocks).otherwise(
                    unlinked_blocks
                )
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("precedence", ~is_unlinked)
    )
    return links.union(_link_tiles(tiled, ["group", "low", "high"], percent))


def _link_small_groups(
    sets: DataFrame, percent: int, block_shingles: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links within groups that fit in one block, and the sets of oversized groups (None if none)."""
    weights = sets.groupBy("group").agg(
        F.sum(col("size") + SET_OVERHEAD).alias("weight")
    )
    total_weight, max_weight = weights.agg(
        zeroifnull(F.sum("weight")), zeroifnull(F.max("weight"))
    ).first()
    if max_weight <= block_shingles:
        return _links_within_groups(sets, total_weight // block_shingles, percent), None
    oversized_groups = save_step(weights.filter(col("weight") > block_shingles))
    flagged = salted_lookup_join(sets, oversized_groups, "group", ["node"])
    small, oversized = (
        flagged.filter(predicate("weight")).drop("weight")
        for predicate in (isnull, isnotnull)
    )
    return (
        _links_within_groups(small, total_weight // block_shingles, percent),
        oversized,
    )


def find_verified_links(
    sets: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``node``, ``root`` links with the same components as all candidate pairs of ``percent`` similarity.

    ``sets`` has the ``SET_COLUMNS`` and the ``group`` from ``find_candidate_groups``. Each tile emits fewer
    links than it has sets. ``block_shingles`` only affects partitioning, never the connected components.
    """
    (shingles_per_partition,) = sets.agg(
        zeroifnull(_count_blocks(get_shuffle_partitions(sets)))
    ).first()
    block_shingles = min(
        block_shingles, max(shingles_per_partition, MIN_BLOCK_SHINGLES)
    )
    links, oversized = _link_small_groups(sets, percent, block_shingles)
    if oversized is None:
        return links
    regrouped_links, oversized = _link_small_groups(
        _regroup_by_rare_shingles(oversized, percent), percent, block_shingles
    )
    links = links.union(regrouped_links)
    return (
        links
        if oversized is None
        else links.union(_links_around_hubs(oversized, percent, block_shingles))
    )
