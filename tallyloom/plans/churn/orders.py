"""Churn for non-contractual customers, inferred from order recency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tallyloom.functions.numbers import percent
from tallyloom.functions.times import timestamp_literal
from tallyloom.operators.profile import compute_rates_by_factor
from tallyloom.sources.tables import Folders, read_table

ACTIVE_SINCE = datetime(2000, 8, 1)


def order_churn_by_segment(
    spark: SparkSession, source: Folders, active_since: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Return the percentage of customers in each market segment with no orders since ``active_since``."""
    recent_orders = read_table(spark, source, "orders").filter(
        col("o_orderdate") >= timestamp_literal(active_since)
    )
    active_customers = recent_orders.select("o_custkey").distinct()
    join_condition = col("c_custkey") == col("o_custkey")
    customers = read_table(spark, source, "customer").join(
        active_customers, join_condition, "left"
    )
    return compute_rates_by_factor(
        customers, {"segment": "c_mktsegment"}, isnull("o_custkey")
    ).select(
        col("label").alias("segment"),
        col("n").alias("customers"),
        col("hits").alias("churned"),
        percent("hits", "n").alias("churn_pct"),
    )
