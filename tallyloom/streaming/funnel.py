"""Incrementally maintain each visitor's funnel position from out-of-order events.

A late-arriving visit can move the start of a visitor's funnel earlier, so an event that was previously too
early may now qualify. Candidate events are therefore stored in a table, usually one per visitor and step,
and used to recompute the positions of the visitors in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyloom.operators.journeys import filter_candidate_events, compute_step_times
from tallyloom.plans.funnels.events import STEPS, extract_step_events
from tallyloom.session import materialize
from tallyloom.sources.stored import MAX_PENDING_UPSERTS, StoredTable
from tallyloom.sources.tables import Folders
from tallyloom.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_and_read_table,
    run_stream,
    read_log_stream,
    read_state_for_batch,
)

VISITOR_KEYS = ["visitor_id"]
STEP_TIME_COLUMNS = [f"{step}_at" for step in STEPS]
POSITIONS_SCHEMA = ", ".join(
    [
        "visitor_id bigint, deepest_stage int",
        *(f"{column} timestamp_ntz" for column in STEP_TIME_COLUMNS),
    ]
)


def funnel_positions(steps: DataFrame) -> DataFrame:
    """Return the ``deepest_stage`` and the time each step was reached, for every visitor with a visit."""
    deepest_stage = sum(isnotnull(column).cast("int") for column in STEP_TIME_COLUMNS)
    return compute_step_times(steps, VISITOR_KEYS, STEPS).select(
        *VISITOR_KEYS, deepest_stage.alias("deepest_stage"), *STEP_TIME_COLUMNS
    )


def run_stream_funnel_progress(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Upsert each batch's visitors into ``funnel_positions`` and store candidate events in ``funnel_steps``."""
    steps_table = StoredTable(spark, output, "funnel_steps")
    positions_table = StoredTable(spark, output, "funnel_positions")

    def write_batch(steps: DataFrame, label: str) -> None:
        previous_steps = read_state_for_batch(steps, steps_table, VISITOR_KEYS)
        updated_positions = materialize(
            funnel_positions(
                steps if previous_steps is None else steps.unionByName(previous_steps)
            )
        )
        steps_table.append(
            filter_candidate_events(steps, updated_positions, VISITOR_KEYS, STEPS),
            label=label,
        )
        positions_table.upsert(updated_positions, VISITOR_KEYS, label)
        if len(steps_table.folders()) > MAX_PENDING_UPSERTS:
            # Compact the table, dropping stored steps that late events have since superseded.
            steps_table.replace(
                filter_candidate_events(
                    steps_table.read(), positions_table.read(), VISITOR_KEYS, STEPS
                ).distinct()
            )

    steps_stream = extract_step_events(
        read_log_stream(spark, source, "site_events", pace)
    )
    run_stream(
        steps_stream.select(*VISITOR_KEYS, "step", "at"),
        write_batch,
        output,
        "funnel_progress",
        pace,
    )


def stream_funnel_progress(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each visitor's deepest funnel stage and step timestamps, based on event time."""
    return run_and_read_table(
        spark, source, run_stream_funnel_progress, "funnel_positions", POSITIONS_SCHEMA
    )
