"""Whom to approach first with each of four retention measures, and how much monthly revenue is at stake.

A customer is their last line in the export. Their risk is the churn rate among all customers who qualify for
exactly the same measures.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from tallyloom.functions.numbers import to_exact_decimal, finite_or_null
from tallyloom.operators.ordering import id_blocks, latest_n_per_key, running_total
from tallyloom.plans.churn.subscribers import has_churned
from tallyloom.session import save_step
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

# This measure costs a discount, so it is offered only to those at more than the average risk.
SELECTIVE_MEASURE = "add_services"


def _eligible_measures() -> Column:
    """The names of the measures that a customer qualifies for."""
    groups = {
        "long_contract": col("contract") == "Month-to-month",
        "onboarding": col("tenure").between(0, 6),
        SELECTIVE_MEASURE: (col("online_security") == "No")
        | (col("tech_support") == "No"),
        "billing_check": expr(
            "internet_service = 'Fiber optic' AND payment_method = 'Online cheque'"
        ),
    }
    return array_compact(
        array(*(when(belongs, name) for name, belongs in groups.items()))
    )


def _with_priority(listed: DataFrame) -> DataFrame:
    """Add ``priority``. Even a measure's customers of one risk and price are ranked in blocks."""
    riskiest = -col("risk")
    dearest = coalesce(-col("monthly_charges"), lit(math.inf))
    standings = listed.withColumn("standing", struct(riskiest, dearest, "line_no"))
    blocks = [struct(riskiest, rint(dearest)), dearest, *id_blocks(listed, "line_no")]
    return running_total(standings, "priority", "standing", ["measure"], blocks=blocks)


def retention_lists(subscribers: DataFrame) -> DataFrame:
    """Each ``measure`` with its staying customers, by risk and then by monthly charges."""
    lines = subscribers.filter(isnotnull("customer_id")).select(
        "customer_id",
        "line_no",
        finite_or_null("monthly_charges").alias("monthly_charges"),
        has_churned().alias("churned"),
        _eligible_measures().alias("measures"),
    )
    customers = save_step(latest_n_per_key(lines, ["customer_id"], ["line_no"]))
    counts = count("*").alias("n"), count_if("churned").alias("hits")
    # Four measures make sixteen profiles at most.
    profiles = save_step(customers.groupBy("measures").agg(*counts))
    everyone, all_hits = profiles.agg(F.sum("n"), F.sum("hits")).first()
    is_above_average = to_exact_decimal("hits") * lit(everyone) > to_exact_decimal(
        "n"
    ) * lit(all_hits)
    listed = (
        customers.filter(~col("churned"))
        .join(broadcast(profiles), "measures")
        .withColumns({"measure": explode("measures"), "risk": col("hits") / col("n")})
        .filter((col("measure") != SELECTIVE_MEASURE) | is_above_average)
    )
    at_risk = (col("risk") * col("monthly_charges")).alias("revenue_at_risk")
    return _with_priority(listed).select(
        "measure", "customer_id", "monthly_charges", "risk", at_risk, "priority"
    )


def churn_retention_lists(spark: SparkSession, source: Folders) -> DataFrame:
    """The staying customers for each retention measure, ranked, with their monthly revenue at risk."""
    return retention_lists(read_table(spark, source, "subscribers"))


def run_churn_retention_lists(
    spark: SparkSession, source: Folders, output: str
) -> dict:
    """Store ``retention_lists`` by measure and ``retention_totals``, and report the lines left out."""
    subscribers = read_table(spark, source, "subscribers")
    lists = save_step(retention_lists(subscribers))
    sums = count("*").alias("customers"), F.sum("revenue_at_risk").alias(
        "revenue_at_risk"
    )
    publish(output, partition_by=["measure"], retention_lists=lists)
    publish(output, retention_totals=lists.groupBy("measure").agg(*sums))
    left_out = subscribers.agg(
        count_if(isnull("customer_id")).alias("no_customer_id"),
        (count("customer_id") - count_distinct("customer_id")).alias("superseded"),
    )
    return left_out.first().asDict()
