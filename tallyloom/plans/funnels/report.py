"""Site-wide funnel report with two what-if scenarios for increasing the number of payers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_element_at

from tallyloom.operators import funnel
from tallyloom.plans.funnels.campaigns import (
    STAGES,
    STEP_LIFT,
    STEP_COUNT_BY_STAGE,
    TARGET_SIGN_UP_RATE,
)
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table


def _read_site_funnel(spark: SparkSession, source: Folders) -> DataFrame:
    return funnel.aggregate_funnel(
        read_table(spark, source, "funnel_days", require=STAGES), STAGES
    )


def _build_scenarios() -> dict[str, Column]:
    """Simulate stage counts through payments for a 50% sign-up rate and for a 5 percentage point lift per step."""
    return {
        "first_step": funnel.simulate_stage_counts(
            STEP_COUNT_BY_STAGE["payments"], rates={1: TARGET_SIGN_UP_RATE}
        ),
        "plus_five": funnel.simulate_stage_counts(
            STEP_COUNT_BY_STAGE["payments"], lift=STEP_LIFT
        ),
    }


def _build_stage_report(site_funnel: DataFrame) -> DataFrame:
    scenarios = _build_scenarios()
    stages = funnel.compute_funnel_metrics(site_funnel.withColumns(scenarios), STAGES)
    scenario_user_columns = {
        f"{name}_users": try_element_at(name, "stage_idx") for name in scenarios
    }
    return stages.withColumns(scenario_user_columns).drop("overall_pct", *scenarios)


def _compute_payer_gains(site_funnel: DataFrame) -> DataFrame:
    scenarios = _build_scenarios()
    scenario_counts = site_funnel.withColumns(scenarios).unpivot(
        "counts", list(scenarios), "scenario", "replayed"
    )
    stages = funnel.funnel_what_if(scenario_counts, col("replayed"))
    payers = stages.filter(col("stage_idx") == STEP_COUNT_BY_STAGE["payments"] + 1)
    column_renames = {"users": "payers", "scenario_users": "scenario_payers"}
    return payers.select(
        "scenario", *column_renames, "gain", "gain_pct"
    ).withColumnsRenamed(column_renames)


def funnel_report(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute site-wide conversion, drop-off and retention by stage, with user counts for both scenarios."""
    return _build_stage_report(_read_site_funnel(spark, source))


def run_funnel_report(spark: SparkSession, source: Folders, output: str) -> None:
    """Write the ``funnel_stages``, ``funnel_bottleneck`` and ``funnel_scenario_gains`` tables.

    The input may be Parquet or CSV with a header. A missing input or stage column raises an error.
    """
    site_funnel = materialize(_read_site_funnel(spark, source))
    publish(
        output,
        funnel_stages=_build_stage_report(site_funnel),
        funnel_bottleneck=funnel.funnel_bottleneck(site_funnel),
        funnel_scenario_gains=_compute_payer_gains(site_funnel),
    )
