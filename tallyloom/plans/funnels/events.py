"""Ordered funnels built from the raw event log. A step counts only if it follows the previous step."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnotnull, lit, trunc

from tallyloom.functions.times import MICROS_PER_SECOND, date_of, to_micros
from tallyloom.operators.columns import stack
from tallyloom.operators.funnel import compute_funnel_metrics
from tallyloom.operators.journeys import compute_step_times
from tallyloom.operators.quantiles import compute_quantiles
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders, read_table

STEPS = ("visit", "register", "trial", "pay", "renew")
DELAY_QUANTILES = {"median_seconds": 0.5, "p90_seconds": 0.9}


def extract_step_events(events: DataFrame) -> DataFrame:
    """Return funnel events with a non-null ``visitor_id``, renaming the kind to ``step`` and the time to ``at``."""
    step_events = events.filter(
        isnotnull("visitor_id") & col("event_kind").isin(*STEPS)
    )
    return step_events.withColumnsRenamed({"event_kind": "step", "occurred_at": "at"})


def build_monthly_funnels(events: DataFrame) -> DataFrame:
    """Build a funnel per month and campaign, attributing each visitor-month independently to its first visit."""
    step_events = extract_step_events(events).withColumn(
        "month_start", trunc(date_of("at"), "month")
    )
    journeys = compute_step_times(
        step_events,
        ["visitor_id", "month_start"],
        STEPS,
        details=["event_id", "campaign_id"],
    )
    counts = array(*(count(f"{step}_at") for step in STEPS))
    return journeys.groupBy("month_start", "campaign_id").agg(counts.alias("counts"))


def funnel_from_events(spark: SparkSession, source: Folders) -> DataFrame:
    """Count the visitors who reach each stage in order within a month, grouped by first-visit campaign."""
    metrics = compute_funnel_metrics(
        build_monthly_funnels(read_table(spark, source, "site_events")), STEPS
    )
    return metrics.select(
        "month_start", "campaign_id", "stage_idx", "users", "conversion_pct"
    )


def funnel_step_delays(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute the median and p90 time to convert at each step, to show where a reminder would help."""
    journeys = compute_step_times(
        extract_step_events(read_table(spark, source, "site_events")),
        ["visitor_id"],
        STEPS,
    )
    delays = stack(
        {
            "step_no": lit(step_no),
            "step": lit(step),
            "seconds": (to_micros(f"{step}_at") - to_micros(f"{prev_step}_at"))
            / MICROS_PER_SECOND,
        }
        for step_no, (prev_step, step) in enumerate(pairwise(STEPS), start=1)
    )
    completed_steps = materialize(journeys.select(delays).filter(isnotnull("seconds")))
    return compute_quantiles(
        completed_steps, "seconds", ["step_no", "step"], DELAY_QUANTILES
    ).withColumnRenamed("n", "visitors")
