"""Funnel step timestamps per visitor, or any other entity, computed from an event log.

The first step is completed by its earliest event, and each later step by its earliest event strictly after
the previous step. Out-of-order and duplicate events do not affect the result.

Events have the entity key columns, ``step`` (the step name) and the timestamp ``at``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    struct,
    when,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.skew import HotKeys, broadcast_if_small
from tallyloom.session import materialize


def _select_step_events(
    events: DataFrame,
    entity_keys: Sequence[str],
    steps: Sequence[str],
    details: Sequence[str],
) -> DataFrame:
    """Select the event that completes each step for each entity, without collecting an entity's events.

    This costs one scan per step and shuffles only the partial minimums.
    """
    earliest = F.min(struct("at", *details)).alias("earliest")
    step_dfs = []
    for step in steps:
        candidates = events.filter(col("step") == step)
        if step_dfs:
            prev_times = step_dfs[-1].select(*entity_keys, col("at").alias("_since"))
            candidates = lookup_join(
                candidates, prev_times, entity_keys, "inner"
            ).filter(col("at") > col("_since"))
        step_df = (
            candidates.groupBy(*entity_keys, "step")
            .agg(earliest)
            .select(*entity_keys, "step", "earliest.*")
        )
        step_dfs.append(broadcast_if_small(step_df))
    return reduce(DataFrame.unionByName, step_dfs)


def _earliest_after(times_col: str, after_col: str) -> Column:
    return array_min(F.filter(times_col, lambda time: time > col(after_col)))


def compute_step_times(
    events: DataFrame,
    entity_keys: Sequence[str],
    steps: Sequence[str],
    details: Sequence[str] = (),
) -> DataFrame:
    """Return one row per entity that completed the first step, with each step's time, or null, as ``<step>_at``.

    ``details`` lists the columns to keep from the first event; they also break timestamp ties. Event times
    are collected per entity in a single shuffle. Hot entities, such as crawlers, are first reduced to one
    event per step.
    """
    events = events.select(*entity_keys, "step", "at", *details)
    if hot_keys := HotKeys.of(events, entity_keys):
        reduced = _select_step_events(
            materialize(hot_keys.hot_rows(events)), entity_keys, steps, details
        )
        events = hot_keys.ordinary_rows(events).unionByName(reduced)

    first_step, *later_steps = steps
    entry_event = F.min(
        when(
            col("step") == first_step,
            struct(col("at").alias(f"{first_step}_at"), *details),
        )
    )
    time_aggs = [
        collect_list(when(col("step") == step, col("at"))).alias(f"{step}_at")
        for step in later_steps
    ]
    journeys = (
        events.groupBy(*entity_keys)
        .agg(entry_event.alias("entry"), *time_aggs)
        .filter(isnotnull("entry"))
        .select(*entity_keys, "entry.*", *(f"{step}_at" for step in later_steps))
    )
    for prev_step, step in pairwise(steps):
        journeys = journeys.withColumn(
            f"{step}_at", _earliest_after(f"{step}_at", f"{prev_step}_at")
        )
    return journeys


def filter_candidate_events(
    events: DataFrame,
    journeys: DataFrame,
    entity_keys: Sequence[str],
    steps: Sequence[str],
) -> DataFrame:
    """Keep the events that could still determine a step time, given ``journeys`` from ``compute_step_times``.

    New events can only move a step earlier, so events after their step's current time are safe to drop.
    """
    step_time = coalesce(
        *(when(col("step") == step, col(f"{step}_at")) for step in steps)
    )
    is_candidate = isnull(step_time) | (col("at") <= step_time)
    return (
        lookup_join(events, journeys, entity_keys)
        .filter(is_candidate)
        .select(*events.columns)
    )
