"""Daily traffic trends per campaign. Rows are not deduplicated, and nulls count as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallyloom.functions.numbers import to_exact_decimal
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.series import (
    with_period_number,
    with_lookback_change,
    find_series_milestones,
    downsample_series,
)
from tallyloom.plans.funnels.campaigns import BENCHMARK_RATE
from tallyloom.session import save_step
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

CAMPAIGN_KEYS = ["campaign_id"]
MEASURES = ("visitors", "registrations")
SAMPLE_STRIDE = 10
LOOKBACK = 10


def _build_trend_tables(
    daily_counts: DataFrame, stride: int, lookback: int
) -> tuple[DataFrame, DataFrame]:
    """Return the downsampled time series and the milestone dates for each campaign."""
    sums = (zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    series = save_step(
        with_period_number(
            daily_counts.groupBy(*CAMPAIGN_KEYS, "report_date").agg(*sums),
            CAMPAIGN_KEYS,
            "report_date",
        )
    )
    visitors = to_exact_decimal("visitors")
    sign_ups = to_exact_decimal("registrations")
    threshold_checks = {
        "double_date": visitors >= 2 * to_exact_decimal("first.visitors"),
        "benchmark_date": sign_ups * BENCHMARK_RATE.denominator
        >= visitors * BENCHMARK_RATE.numerator,
    }
    conditions = {
        name: check & (visitors > 0) for name, check in threshold_checks.items()
    }
    downsampled = downsample_series(
        with_lookback_change(series, CAMPAIGN_KEYS, "visitors", lookback),
        CAMPAIGN_KEYS,
        stride,
    ).select(
        *CAMPAIGN_KEYS,
        col("period_no").cast("int"),
        "report_date",
        *MEASURES,
        "visitors_change",
        "is_final"
    )
    return downsampled, find_series_milestones(
        series, CAMPAIGN_KEYS, "report_date", conditions
    )


def campaign_trend_report(
    spark: SparkSession,
    source: Folders,
    stride: int = SAMPLE_STRIDE,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Sample every ``stride``-th day and the last day of each campaign, with visitor change and two milestones.

    The milestones are the first dates on which visitors reached twice the day 0 count, and sign-ups reached 60%.
    """
    return lookup_join(
        *_build_trend_tables(
            read_table(spark, source, "funnel_days"), stride, lookback
        ),
        CAMPAIGN_KEYS
    )


def run_campaign_trend_report(
    spark: SparkSession,
    source: Folders,
    output: str,
    stride: int = SAMPLE_STRIDE,
    lookback: int = LOOKBACK,
) -> None:
    """Write the downsampled series to ``campaign_trends`` and the milestones to ``campaign_milestones``."""
    downsampled, milestones = _build_trend_tables(
        read_table(spark, source, "funnel_days"), stride, lookback
    )
    publish(output, campaign_trends=downsampled, campaign_milestones=milestones)
