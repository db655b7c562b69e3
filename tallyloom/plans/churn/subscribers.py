"""Churn label, risk factors and total charges cleaning for the subscriber export."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tallyloom.functions.categories import map_values
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.clean import coerce_numeric, impute_median
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

# String columns used as risk factors, in tie-breaking order.
TEXT_FACTORS = (
    "contract",
    "payment_method",
    "internet_service",
    "online_security",
    "tech_support",
    "online_backup",
    "device_protection",
    "dependents",
    "partner",
    "paperless_billing",
)


def has_churned() -> Column:
    """Return true where ``churn`` is exactly ``Yes``, and false for any other value, including null."""
    return col("churn").eqNullSafe("Yes")


def risk_factors() -> dict[str, Column]:
    """Return the eleven risk factor expressions by name, with unknown values as null."""
    factors = {name: empty_to_null(name) for name in TEXT_FACTORS}
    return factors | {
        "senior_citizen": map_values("senior_citizen", {1: "Yes", 0: "No"})
    }


def parse_charges(subscribers: DataFrame) -> DataFrame:
    """Cast ``total_charges`` to a number and flag rows where the result is null in ``was_filled``."""
    return coerce_numeric(subscribers, ["total_charges"]).withColumn(
        "was_filled", isnull("total_charges")
    )


def clean_charges(subscribers: DataFrame) -> DataFrame:
    """Parse ``total_charges`` and impute nulls with the exact median of the parsed values."""
    return impute_median(parse_charges(subscribers), ["total_charges"])


def subscriber_charges_clean(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each subscriber's numeric total charges, imputing unparseable values with the median."""
    cleaned = clean_charges(read_table(spark, source, "subscribers"))
    return cleaned.select("line_no", "customer_id", "total_charges", "was_filled")


def run_subscriber_charges_clean(
    spark: SparkSession, source: Folders, output: str
) -> dict:
    """Write the cleaned charges to ``subscriber_charges`` and return the total and imputed row counts."""
    observation = Observation()
    metrics = count("*").alias("rows"), count_if("was_filled").alias("filled")
    publish(
        output,
        subscriber_charges=subscriber_charges_clean(spark, source).observe(
            observation, *metrics
        ),
    )
    return observation.get
