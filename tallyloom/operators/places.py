"""Allocate a few slots to a very large number of claims per owner, in a logarithmic number of passes.

Each claim takes the lowest free slot (the ``place`` column). The claims in the first slot then form a chain, in
which each claim points to the first one that starts after it has ended. The second slot forms a similar chain
over the remaining claims, and so on. Slots are therefore resolved sequentially, each in three steps:

1. Summarize each block of claims: for each possible entry point, compute the slot's exit point and state.
2. Chain the summaries by pointer doubling to find the slot's actual path from block to block.
3. Use that path to determine, at the start of each block, until when the slot is occupied.

Once this initial state is known for all slots, the blocks are evaluated in parallel.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, sequence, when

from tallyloom.functions.numbers import integer_divide
from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.operators.ordering import running_total
from tallyloom.session import GROUP_ROWS_CONF, get_limit, save_step
from tallyloom.tasks.places import MIN_TIMESTAMP, admit_block_claims, summarise_block

NODE_KEYS = ["owner", "rank"]


def _rank_claims(
    claims: DataFrame, initial_slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a zero-based ``rank`` to claims and, to both inputs, the ``next`` claim's rank at or after ``end``."""
    ends = (
        claims.select("owner", "end")
        .union(initial_slots.select("owner", "end"))
        .withColumn("starts", lit(0))
    )
    start_counts = (
        ends.union(claims.select("owner", "start", lit(1)))
        .groupBy("owner", "end")
        .sum("starts")
    )
    start_counts = save_step(start_counts.toDF("owner", "at", "starts"))
    cumulative = running_total(
        start_counts, "through", "at", ["owner"], weight="starts"
    )
    rank_lookup = save_step(
        cumulative.selectExpr("owner", "at AS end", "through - starts AS next"),
        replaces=start_counts,
    )
    ranked = lookup_join(
        claims, rank_lookup.toDF("owner", "start", "rank"), ["owner", "start"]
    )
    ranked = lookup_join(ranked, rank_lookup, ["owner", "end"]).withColumn(
        "next", expr("greatest(next, rank + 1)")
    )
    return save_step(ranked), save_step(
        lookup_join(initial_slots, rank_lookup, ["owner", "end"]), replaces=rank_lookup
    )


def _traverse_summaries(
    summaries: DataFrame, entry_nodes: DataFrame, max_length: int
) -> DataFrame:
    """Return the summaries on the path from each owner's entry node, which has at most ``max_length`` nodes."""
    visited = entry_nodes
    jumps = summaries.select(*NODE_KEYS, "next")
    for step in range((max_length - 1).bit_length()):
        if step:
            doubled = lookup_join(
                jumps, jumps.toDF("owner", "next", "after"), ["owner", "next"], "inner"
            )
            jumps = save_step(
                doubled.select(*NODE_KEYS, col("after").alias("next")), replaces=jumps
            )
        visited = save_step(
            visited.union(semi_join(jumps, visited, NODE_KEYS).drop("rank")),
            replaces=visited,
        )
    return semi_join(summaries, visited, NODE_KEYS)


def admit_in_blocks(
    claims: DataFrame, occupied: DataFrame, num_slots: int
) -> DataFrame:
    """Return ``owner``, ``start``, ``left`` and ``next_free`` for each claim that is allocated a slot.

    ``claims`` has ``owner``, ``start`` and ``end``, all ``bigint``. ``occupied`` has one row per ``owner``,
    with a ``held`` array of the end times of the slots occupied before the first claim.
    """

    def block_id(rank_col: str) -> Column:
        return integer_divide(col(rank_col), lit(get_limit(claims, GROUP_ROWS_CONF)))

    def explode_to_blocks(slot_states: DataFrame, first_block: Column) -> DataFrame:
        blocks = when(
            first_block <= block_id("next"), sequence(first_block, block_id("next"))
        )
        return slot_states.select(
            "owner", explode(blocks).alias("block"), "place", "end"
        )

    def apply_per_block(
        func: Callable[[pa.Table], pa.Table], slot_states: DataFrame, output_cols: str
    ) -> DataFrame:
        rows = ranked.withColumn("block", block_id("rank")).unionByName(
            slot_states, allowMissingColumns=True
        )
        schema = ", ".join(f"{name} bigint" for name in output_cols.split())
        return rows.groupBy("owner", "block").applyInArrow(
            lambda block: func(block), schema
        )

    slots = occupied.withColumn("place", explode(sequence(lit(0), lit(num_slots - 1))))
    end = coalesce(get("held", "place"), lit(MIN_TIMESTAMP))
    ranked, initial_slots = _rank_claims(
        claims, slots.select("owner", "place", end.alias("end"))
    )
    (last_block,) = ranked.agg(F.max(block_id("rank"))).first()
    slot_states = explode_to_blocks(initial_slots, lit(0))
    for slot in range(num_slots if last_block else 0):
        summaries = save_step(
            apply_per_block(
                partial(summarise_block, place=slot), slot_states, "owner rank next end"
            )
        )
        entry_nodes = initial_slots.filter(col("place") == slot).select(
            "owner", col("next").alias("rank")
        )
        path = _traverse_summaries(summaries, entry_nodes, last_block).withColumn(
            "place", lit(slot)
        )
        slot_states = slot_states.union(
            save_step(explode_to_blocks(path, block_id("rank") + 1), replaces=summaries)
        )
    admitted = apply_per_block(
        admit_block_claims, slot_states, "owner start left next_free"
    )
    return admitted.withColumn("left", col("left").cast("int"))
