"""Project savings account balances and aggregate them by segment. Values are not rounded."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators import growth
from tallyloom.operators.skew import spread
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table


class InputLimits(NamedTuple):
    """The default for a missing input value and the range the value is clamped to."""

    default: float
    lowest: float
    highest: float


INPUT_LIMITS = {
    "principal": InputLimits(10_000, 1_000, 1_000_000),
    "annual_rate": InputLimits(0.08, 0, 0.3),
    "term_years": InputLimits(40, 1, 50),
    "annual_contribution": InputLimits(0, 0, 200_000),
    "monthly_deposit": InputLimits(2_000, 0, float("inf")),
}
COMPOUNDING_FREQUENCIES = (1, 4, 12)

SAVING_LIFE_YEARS = 40
EARLY_YEARS = 10
FEE_RATES = {"low_fee": 0.001, "high_fee": 0.01}
INFLATION_RATE = 0.03
DEBT_RATE = 0.18
YEARS_PER_DECADE = 10
# Allow for floating-point error: a balance this close to a milestone counts as reaching it.
SHORTFALL_TOLERANCE = 1e-6


def apply_limits(accounts: DataFrame) -> DataFrame:
    """Fill missing inputs with defaults and clamp all inputs to range. Unknown frequencies default to annual."""
    clamped_cols = {
        col_name: least(
            greatest(coalesce(finite_or_null(col_name), lit(default)), lit(min_value)),
            lit(max_value),
        )
        for col_name, (default, min_value, max_value) in INPUT_LIMITS.items()
    }
    clamped_cols["frequency"] = when(
        col("frequency").isin(*COMPOUNDING_FREQUENCIES), col("frequency")
    ).otherwise(1)
    return accounts.withColumns(clamped_cols)


def _read_accounts(spark: SparkSession, source: Folders) -> DataFrame:
    return apply_limits(read_table(spark, source, "savings_accounts"))


def savings_projection(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each account's balance for every year of its term, under both compound and simple interest."""
    accounts = spread(read_table(spark, source, "savings_accounts"), "account_id")
    return growth.build_balance_schedule(apply_limits(accounts), ["account_id"])


def run_savings_projection(spark: SparkSession, source: Folders, output: str) -> None:
    """Overwrite ``savings_schedule`` with the projected yearly balances."""
    publish(output, savings_schedule=savings_projection(spark, source))


def growth_decade_table(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each account's balance at the start, every ten years and in its final year."""
    return growth.downsample_balances(
        _read_accounts(spark, source), ["account_id"], YEARS_PER_DECADE
    )


def growth_milestones(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the year each account doubles, the year its gain reaches its principal, and its last-decade growth."""
    principal = col("principal")
    milestones = {
        "double_year": lambda year: growth.compound_balance(year)
        >= principal * 2 - SHORTFALL_TOLERANCE,
        "gain_year": lambda year: growth.compound_balance(year)
        - growth.total_invested(year)
        >= principal - SHORTFALL_TOLERANCE,
    }
    max_term_years = INPUT_LIMITS["term_years"].highest
    with_milestones = growth.with_balance_milestones(
        _read_accounts(spark, source), milestones, YEARS_PER_DECADE, max_term_years
    )
    return with_milestones.select(
        "account_id", *milestones, col("recent_change").alias("last_decade_change")
    )


def growth_summary(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each segment's final value, its breakdown, the growth multiple and the doubling time."""
    return growth.compute_growth_totals(_read_accounts(spark, source), ["segment"])


def contribution_plans(spark: SparkSession, source: Folders) -> DataFrame:
    """Compare deposit plans for each account: monthly, the first 10 of 40 years only, and the last 30 only."""
    rate = col("annual_rate")
    annual_contribution = col("annual_contribution")
    late_years = SAVING_LIFE_YEARS - EARLY_YEARS
    # Monthly deposits are made at the end of each period. Annual deposits are made at the start, so even
    # the final one earns a year of interest.
    plans = {
        "monthly": growth.DepositPlan(
            col("monthly_deposit"), rate / 12, col("term_years") * 12
        ),
        "early": growth.DepositPlan(
            annual_contribution, rate, EARLY_YEARS, idle_periods=late_years + 1
        ),
        "late": growth.DepositPlan(
            annual_contribution, rate, late_years, idle_periods=1
        ),
    }
    return growth.compute_plan_outcomes(
        _read_accounts(spark, source), ["account_id"], plans
    )


def rate_scenarios(spark: SparkSession, source: Folders) -> DataFrame:
    """Compare the future value of each segment's principal under baseline, fee, inflation and debt scenarios."""
    rate = col("annual_rate")
    scenario_rates = {
        "baseline": rate,
        **{name: rate - fee for name, fee in FEE_RATES.items()},
        "inflation": (rate + 1) / (1 + INFLATION_RATE) - 1,
        "debt": lit(DEBT_RATE),
    }
    return growth.compute_scenario_totals(
        _read_accounts(spark, source), ["segment"], scenario_rates
    )
