"""Weekly sign-up cohort retention from the event log. Weeks start on Monday."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    sequence,
    trunc,
    zeroifnull,
)

from tallyloom.functions.numbers import percent
from tallyloom.functions.times import date_of
from tallyloom.operators.joins import lookup_join, zero_fill_join
from tallyloom.session import save_step
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

COHORT_WEEK_KEYS = ["cohort_week", "week_no"]


def _weeks_since_sign_up(timestamp: Column) -> Column:
    return floor(datediff(date_of(timestamp), "cohort_week") / 7).cast("int")


def _aggregate_weekly_activity(events: DataFrame) -> DataFrame:
    """Count active visitors, reactivated visitors (``returned``) and first-time payers per cohort and week."""
    events = events.filter(isnotnull("visitor_id"))
    registrations = events.filter(col("event_kind") == "register")
    sign_ups = registrations.groupBy("visitor_id").agg(
        F.min("occurred_at").alias("signed_up_at")
    )
    # The window runs over one row per visitor and week, so high-volume visitors such as crawlers cause no skew.
    visitor_window = Window.partitionBy("visitor_id").orderBy("week_no")
    return (
        lookup_join(events, sign_ups, ["visitor_id"], "inner")
        .filter(col("occurred_at") >= col("signed_up_at"))
        .withColumn("cohort_week", trunc(date_of("signed_up_at"), "week"))
        .groupBy(
            "visitor_id",
            "cohort_week",
            _weeks_since_sign_up(col("occurred_at")).alias("week_no"),
        )
        .agg(bool_or(col("event_kind") == "pay").alias("pays"))
        .withColumn("is_back", lag("week_no").over(visitor_window) < col("week_no") - 1)
        .withColumn(
            "pays_first", col("pays") & (count_if("pays").over(visitor_window) == 1)
        )
        .groupBy(*COHORT_WEEK_KEYS)
        .agg(
            count("*").alias("active"),
            count_if("is_back").alias("returned"),
            count_if("pays_first").alias("new_payers"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Return one row per cohort and week from sign-up to the end of the log, including inactive weeks."""
    activity = save_step(_aggregate_weekly_activity(events))
    (last_event_date,) = events.agg(F.max(date_of("occurred_at"))).first()
    cohorts = activity.filter(col("week_no") == 0).select(
        "cohort_week", col("active").alias("cohort_size")
    )
    week_spine = cohorts.withColumn(
        "week_no", explode(sequence(lit(0), _weeks_since_sign_up(lit(last_event_date))))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    return zero_fill_join(week_spine, activity, COHORT_WEEK_KEYS).select(
        *COHORT_WEEK_KEYS,
        "cohort_size",
        "active",
        zeroifnull(
            lag("active").over(cohort_window) - col("active") + col("returned")
        ).alias("lapsed"),
        "returned",
        F.sum("new_payers").over(cohort_window).alias("paid"),
        percent("active", "cohort_size").alias("retention_pct"),
    )


def signup_cohort_retention(spark: SparkSession, source: Folders) -> DataFrame:
    """Count active, lapsed and reactivated visitors and cumulative payers per sign-up cohort and week.

    A visitor's sign-up time is their earliest registration. Any event at or after it counts as activity.
    """
    return compute_cohort_retention(read_table(spark, source, "site_events"))


def run_signup_cohort_retention(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Write the cohort retention table to ``signup_cohorts``."""
    publish(output, signup_cohorts=signup_cohort_retention(spark, source))
