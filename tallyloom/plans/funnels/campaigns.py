"""Campaign and channel funnels from daily stage counts. Rows are not deduplicated, and nulls count as 0."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc, zeroifnull

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators import funnel
from tallyloom.sources.tables import Folders, read_table

STAGES = ("visitors", "registrations", "trials", "payments", "renewals")
STEP_COUNT_BY_STAGE = {stage: STAGES.index(stage) for stage in ("payments", "renewals")}

BENCHMARK_RATE = Fraction("0.6")
TARGET_SIGN_UP_RATE = Fraction("0.5")
STEP_LIFT = Fraction("0.05")
FIRST_STEP_LIFT = 0.02
DEAL_VALUE = 120_000


def _read_campaign_totals(
    spark: SparkSession, source: Folders, **extra_aggs: Column
) -> DataFrame:
    return funnel.aggregate_funnel(
        read_table(spark, source, "funnel_days"), STAGES, ["campaign_id"], **extra_aggs
    )


def funnel_campaign_metrics(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute conversion, drop-off and retention at each stage, per campaign and month."""
    keys = ["campaign_id", trunc("report_date", "month").alias("month_start")]
    monthly_totals = funnel.aggregate_funnel(
        read_table(spark, source, "funnel_days"), STAGES, keys
    )
    return funnel.compute_funnel_metrics(monthly_totals, STAGES)


def funnel_bottlenecks(spark: SparkSession, source: Folders) -> DataFrame:
    """Find each campaign's steps with the most users lost, the highest drop-off rate and the best conversion."""
    return funnel.funnel_bottleneck(_read_campaign_totals(spark, source))


def funnel_benchmark_gaps(spark: SparkSession, source: Folders) -> DataFrame:
    """Compare each channel's weekly step conversions with the 60% industry benchmark. Weeks start on Monday."""
    has_date_and_channel = isnotnull("report_date") & (col("channel") != "")
    keys = ["channel", trunc("report_date", "week").alias("week_start")]
    weekly_totals = funnel.aggregate_funnel(
        read_table(spark, source, "funnel_days").filter(has_date_and_channel),
        STAGES,
        keys,
    )
    return funnel.benchmark_funnel(weekly_totals, BENCHMARK_RATE)


def funnel_what_if(spark: SparkSession, source: Folders) -> DataFrame:
    """Estimate each campaign's gain at each stage, assuming a 50% sign-up rate."""
    scenario = funnel.simulate_stage_counts(
        STEP_COUNT_BY_STAGE["renewals"], rates={1: TARGET_SIGN_UP_RATE}
    )
    return funnel.funnel_what_if(_read_campaign_totals(spark, source), scenario)


def funnel_sensitivity(spark: SparkSession, source: Folders) -> DataFrame:
    """Estimate each campaign's payments and renewals from a 5 percentage point lift on each step, or on all."""
    return funnel.funnel_sensitivity(
        _read_campaign_totals(spark, source), STEP_COUNT_BY_STAGE, float(STEP_LIFT)
    )


def funnel_economics(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute each campaign's cost per payer and revenue, with and without a 2 percentage point first-step lift."""
    spend = zeroifnull(F.sum(finite_or_null("ad_spend")))
    campaigns = _read_campaign_totals(spark, source, spend=spend)
    return funnel.funnel_economics(
        campaigns, STEP_COUNT_BY_STAGE["payments"] + 1, DEAL_VALUE, FIRST_STEP_LIFT
    )
