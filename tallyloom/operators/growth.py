"""Closed-form account balance projections, so any year can be computed independently of earlier years.

Accounts have ``principal``, ``annual_rate``, ``term_years``, ``annual_contribution`` (paid at the end of
each year) and ``frequency`` (compounding periods per year). Only the grouped totals require a shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    nullifzero,
    sequence,
    try_divide,
    when,
)

from tallyloom.operators.columns import stack

# A predicate evaluated on an account for a given year.
Milestone = Callable[[Column], Column]


def _annuity_factor(log_growth: Column, periods: Column) -> Column:
    """Return the future value of 1 paid at the end of each period. ``expm1`` stays accurate for rates near 0."""
    return coalesce(try_divide(expm1(log_growth * periods), expm1(log_growth)), periods)


def total_invested(year: Column) -> Column:
    """Return the principal plus all contributions through the end of ``year``."""
    return col("principal") + col("annual_contribution") * year


def compound_balance(year: Column) -> Column:
    """Return the balance at the end of ``year`` under compound interest."""
    log_growth = col("frequency") * log1p(col("annual_rate") / col("frequency"))
    contributions_value = col("annual_contribution") * _annuity_factor(log_growth, year)
    return col("principal") * exp(log_growth * year) + contributions_value


def simple_interest(year: Column) -> Column:
    """Return the interest accrued by the end of ``year`` without compounding."""
    time_weighted_amount = col("principal") * year + col("annual_contribution") * (
        year * (year - 1) / 2
    )
    return col("annual_rate") * time_weighted_amount


def _year_sequence(stride: Column | int = 1) -> Column:
    return sequence(lit(0), "term_years", lit(stride))


def build_balance_schedule(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per account and ``year_no`` with its value and gain under compound and simple interest."""
    year = col("year_no")
    return (
        accounts.withColumn("year_no", explode(_year_sequence()))
        .withColumns(
            {
                "invested": total_invested(year),
                "simple_value": total_invested(year) + simple_interest(year),
            }
        )
        # The values can be equal in the first year, where rounding could otherwise put compound below simple.
        .withColumn("compound_value", greatest(compound_balance(year), "simple_value"))
        .select(*keys, year, "compound_value", "simple_value", "invested")
        .withColumn("compound_gain", col("compound_value") - col("invested"))
        .withColumn("simple_gain", col("simple_value") - col("invested"))
    )


def downsample_balances(
    accounts: DataFrame, keys: Sequence[str], stride: Column | int
) -> DataFrame:
    """Return the ``balance`` for every ``stride``-th year and for the final year, flagged by ``is_final``.

    The stride may be an expression, e.g. one that scales with the term to cap the number of chart points.
    """
    year = col("year_no")
    sampled_years = array_union(_year_sequence(stride), array("term_years"))
    return accounts.withColumn("year_no", explode(sampled_years)).select(
        *keys,
        year,
        compound_balance(year).alias("balance"),
        (year == col("term_years")).alias("is_final")
    )


def _with_milestone_year(
    accounts: DataFrame, output_col: str, is_reached: Milestone, max_term: int
) -> DataFrame:
    """Add ``output_col``, the first year of the term in which a milestone is reached, using binary search."""
    year = col(output_col)
    accounts = accounts.withColumn(output_col, lit(0))
    for bit in reversed(range(max_term.bit_length())):
        step = 2**bit
        accounts = accounts.withColumn(
            output_col, when(is_reached(year + step - 1), year).otherwise(year + step)
        )
    return accounts.withColumn(output_col, when(year <= col("term_years"), year))


def with_balance_milestones(
    accounts: DataFrame,
    milestones: Mapping[str, Milestone],
    lookback: int,
    max_term: int,
) -> DataFrame:
    """Add the first year of each milestone, if any, and the balance's ``recent_change`` over ``lookback`` years.

    Milestones must be monotonic: once reached, they must hold in all later years.
    """
    for name, is_reached in milestones.items():
        accounts = _with_milestone_year(accounts, name, is_reached, max_term)
    final_year = col("term_years")
    lookback_year = greatest(final_year - lookback, lit(0))
    return accounts.withColumn(
        "recent_change", compound_balance(final_year) - compound_balance(lookback_year)
    )


class DepositPlan(NamedTuple):
    """A plan of ``deposits`` equal periodic payments that compounds for ``idle_periods`` after the last one."""

    amount: Column
    period_rate: Column
    deposits: Column | int
    idle_periods: int = 0

    def final_value(self) -> Column:
        """Return the closing balance, assuming an opening balance of zero."""
        log_growth = log1p(self.period_rate)
        value_at_last_deposit = self.amount * _annuity_factor(
            log_growth, lit(self.deposits)
        )
        return value_at_last_deposit * exp(log_growth * self.idle_periods)


def compute_plan_outcomes(
    accounts: DataFrame, keys: Sequence[str], plans: Mapping[str, DepositPlan]
) -> DataFrame:
    """Return ``invested`` and ``final_value`` per account and ``plan_name``, from an opening balance of zero."""
    outcomes = (
        {
            "plan_name": lit(name),
            "invested": plan.amount * plan.deposits,
            "final_value": plan.final_value(),
        }
        for name, plan in plans.items()
    )
    return accounts.select(*keys, stack(outcomes))


def compute_scenario_totals(
    accounts: DataFrame, keys: Sequence[str], rates: Mapping[str, Column]
) -> DataFrame:
    """Project each group's principal at each scenario's annual rate, with its ``gap`` to the first scenario."""
    future_values = {
        name: col("principal") * F.pow(rate + 1, "term_years")
        for name, rate in rates.items()
    }
    baseline = col(next(iter(rates)))
    scenarios = (
        {"scenario": lit(name), "total_value": col(name), "gap": col(name) - baseline}
        for name in rates
    )
    return (
        accounts.groupBy(*keys)
        .agg(
            count("*").alias("accounts"),
            *(F.sum(value).alias(name) for name, value in future_values.items())
        )
        .select("*", stack(scenarios))
        .select(*keys, "scenario", "accounts", "total_value", "gap")
    )


def compute_growth_totals(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's final value, growth multiple, principal/deposit/gain shares and doubling times."""
    term = col("term_years")
    rate = nullifzero("annual_rate")
    final_value = F.sum("_final")
    return (
        accounts.withColumn("_final", compound_balance(term))
        .groupBy(*keys)
        .agg(
            count("*").alias("accounts"),
            final_value.alias("final_value"),
            try_divide(final_value, F.sum("principal")).alias("multiple"),
            try_divide(F.sum("principal"), final_value).alias("principal_share"),
            try_divide(F.sum(col("annual_contribution") * term), final_value).alias(
                "deposit_share"
            ),
            try_divide(F.sum(col("_final") - total_invested(term)), final_value).alias(
                "gain_share"
            ),
            avg(math.log(2) / log1p(rate)).alias("doubling_years"),
            avg(0.72 / rate).alias("rule72_years"),
        )
    )
