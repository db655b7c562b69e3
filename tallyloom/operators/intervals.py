"""Interval operators over a log: greedy scheduling, capacity-limited admission and point-in-interval queries.

The greedy operators collect a bounded number of rows per key at a time and resolve longer dependency chains
by pointer doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    reduce,
    size,
    struct,
    try_add,
    try_element_at,
    when,
)

from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.operators.ordering import (
    collect_in_order,
    first_n_per_key,
    collect_ordered_by_key,
    suffix_min,
)
from tallyloom.operators.places import admit_in_blocks
from tallyloom.operators.skew import HotKeys, broadcast_if_small
from tallyloom.session import GROUP_ROWS_CONF, get_limit, save_step

NEVER = 2**63 - 1
# Up to this many rows, Spark also applies a per-key limit before the shuffle.
MAX_ROWS_PER_PASS = 1_000
_ADMISSION_SCHEMA = "struct<start: bigint, left: int, next_free: bigint>"


def _disjoint_ends_by_doubling(intervals: DataFrame, key: str) -> DataFrame:
    """Compute the same result as ``select_disjoint_ends`` using pointer doubling."""
    starts = intervals.select(key, col("start").alias("at"), col("end").alias("next"))
    ends = intervals.select(key, col("end").alias("at"))
    successors = suffix_min(
        starts.unionByName(ends, allowMissingColumns=True), [key], "at", "next"
    )
    jumps = save_step(semi_join(successors, ends, [key, "at"]).dropna())
    selected = save_step(ends.groupBy(key).agg(F.min("at").alias("at")))
    while not jumps.isEmpty():
        reached = jumps.join(selected, [key, "at"], "left_semi").select(key, "next")
        selected = save_step(selected.union(reached), replaces=selected)
        doubled = jumps.join(jumps.toDF(key, "next", "after"), [key, "next"]).select(
            key, "at", "after"
        )
        jumps = save_step(doubled.toDF(key, "at", "next"), replaces=jumps)
    return selected.toDF(key, "end")


def select_disjoint_ends(intervals: DataFrame, key: str) -> DataFrame:
    """Greedily select non-overlapping intervals per key, earliest ``end`` first, and return their ends.

    ``start`` and ``end`` are ids from the same log. Each ``end`` must be unique and greater than its ``start``.
    """

    def append_if_disjoint(acc: Column, interval: Column) -> Column:
        overlaps = interval["start"] < try_element_at(acc, lit(-1))
        return when(overlaps, acc).otherwise(concat(acc, array(interval["end"])))

    hot_keys = HotKeys.of(
        intervals,
        [key],
        min(get_limit(intervals, GROUP_ROWS_CONF), 4 * MAX_ROWS_PER_PASS),
    )
    sorted_intervals = collect_in_order(struct("start", "end"), "end")
    ends = reduce(sorted_intervals, array().cast("array<bigint>"), append_if_disjoint)
    ends_by_key = hot_keys.ordinary_rows(intervals).groupBy(key).agg(ends.alias("ends"))
    selected = ends_by_key.select(key, explode("ends").alias("end"))
    return (
        selected.union(_disjoint_ends_by_doubling(hot_keys.hot_rows(intervals), key))
        if hot_keys
        else selected
    )


def _try_acquire_slot(state: Column, claim: Column, capacity: int) -> Column:
    held = F.filter(state["held"], lambda end: end > claim["start"])
    new_held = concat(held, array(claim["end"]))
    admission = struct(
        claim["start"], capacity - size(new_held), array_min(new_held)
    ).cast(_ADMISSION_SCHEMA)
    new_state = struct(
        new_held.alias("held"),
        array_append(state["admitted"], admission).alias("admitted"),
    )
    return when(size(held) < capacity, new_state).otherwise(state)


def admit_with_capacity(
    claims: DataFrame, occupied: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return the claims that acquire one of their key's ``capacity`` slots, with slots ``left`` and ``next_free``.

    A claim requests a slot from its unique ``start`` until ``end``, which may be ``NEVER``. ``occupied`` has
    the ``end`` of each slot that is already taken. ``next_free`` is the earliest end among the held slots.

    The first pass processes a bounded number of claims per key. Claims that start while the key is known to
    be at capacity are then dropped, which handles hot keys whose slots are never released. Only keys whose
    slots are released repeatedly fall back to ``admit_in_blocks``.
    """
    batch_size = min(get_limit(claims, GROUP_ROWS_CONF), MAX_ROWS_PER_PASS)
    held = collect_ordered_by_key(
        first_n_per_key(occupied, keys, [desc("end")], max(capacity, 1)),
        keys,
        "end",
        "end",
        "held",
    )
    empty_admissions = array().cast(f"array<{_ADMISSION_SCHEMA}>")
    initial_state = struct(
        coalesce("held", array()).alias("held"), empty_admissions.alias("admitted")
    )
    state = reduce(
        "queue",
        initial_state,
        lambda acc, claim: _try_acquire_slot(acc, claim, capacity),
    )
    progress_cols = state.alias("state"), get("queue", batch_size - 1)["start"].alias(
        "walked_to"
    )
    queues = collect_ordered_by_key(
        first_n_per_key(claims, keys, ["start"], batch_size),
        keys,
        "start",
        struct("start", "end"),
        "queue",
    )
    owner_id = monotonically_increasing_id().alias("owner")
    first_pass = save_step(
        queues.join(held, list(keys), "left").select(*keys, owner_id, *progress_cols)
    )
    admitted = first_pass.select(*keys, inline("state.admitted"))
    next_free = when(
        size("state.held") >= capacity, coalesce(array_min("state.held"), lit(NEVER))
    )
    resume_at = greatest(try_add("walked_to", lit(1)), next_free)
    unfinished = first_pass.filter(isnotnull("walked_to") & (resume_at < NEVER))
    if unfinished.isEmpty():
        return admitted
    owners = broadcast_if_small(
        unfinished.select(*keys, "owner", resume_at.alias("resume_at"))
    )
    remaining = (
        lookup_join(claims, owners, keys, "inner")
        .filter("start >= resume_at")
        .select("owner", "start", "end")
    )
    block_admissions = admit_in_blocks(
        save_step(remaining), unfinished.select("owner", "state.held"), capacity
    )
    return admitted.union(
        lookup_join(block_admissions, owners, ["owner"], "inner").select(
            *admitted.columns
        )
    )


def min_over_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each point ``at``, return the minimum ``value`` of the intervals with the same ``key`` that contain it.

    Intervals exclude both ``start`` and ``end``. As in a segment tree, each interval is indexed under at most
    two aligned segments per level and each point looks up the segments that contain it, which avoids a range
    join between points and intervals.
    """
    level = col("level")

    def segment_index(position: Column) -> Column:
        return call_function("shiftright", position, level)

    bounds = points.groupBy("key").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    bounds = save_step(bounds)
    exploded_levels = expr("explode(sequence(0, least(length(bin(first ^ last)), 63)))")
    first_segment = segment_index(greatest("start", col("first") - 1)) + 1
    last_segment = segment_index(least("end", col("last") + 1)) - 1
    segment_mins = (
        lookup_join(intervals, bounds, ["key"], "inner")
        .withColumn("level", exploded_levels)
        .withColumn(
            "stretch",
            explode(
                when(first_segment <= last_segment, array(first_segment, last_segment))
            ),
        )
        .groupBy("key", "level", "stretch")
        .agg(F.min("value").alias("value"))
    )
    probes = lookup_join(points, bounds, ["key"]).withColumn("level", exploded_levels)
    matches = lookup_join(
        probes.withColumn("stretch", segment_index(col("at"))),
        segment_mins,
        segment_mins.columns[:3],
        "inner",
    )
    return matches.groupBy("at").agg(F.min("value").alias("value"))
