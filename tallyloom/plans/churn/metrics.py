"""Churn dashboard panels. Every row of the export is counted; customers are not deduplicated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from tallyloom.functions.categories import Bins
from tallyloom.functions.numbers import percent
from tallyloom.operators.clean import fill_nulls, compute_medians
from tallyloom.operators.columns import stack
from tallyloom.operators.profile import (
    compute_binned_rates,
    compute_box_stats,
    compute_corr_matrix,
    count_factor_pairs,
    factor_ranking,
    preview_rows,
)
from tallyloom.operators.sketches import approx_quartiles
from tallyloom.plans.churn.subscribers import (
    clean_charges,
    has_churned,
    parse_charges,
    risk_factors,
)
from tallyloom.session import create_constant_table
from tallyloom.sources.tables import Folders, read_table

NUM_TOP_FACTORS = 15
TENURE_SCHEMES = {
    "histogram": Bins(range(0, 73, 6), both_ends=True),
    "curve": Bins((0, 6, 12, 24, 48, 72), both_ends=True),
}
CORRELATION_COLUMNS = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "senior_citizen",
    "churn",
)
PREVIEW_ROWS = 8
PREVIEW_COLUMNS = (
    "customer_id",
    "gender",
    "senior_citizen",
    "tenure",
    "contract",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
)
QUARTILE_RANK_ERROR = 0.001


def build_ranking_panel(ranking: DataFrame) -> DataFrame:
    """Build the panel of highest-churn factor values from the output of ``select_top_rates``."""
    return ranking.withColumnsRenamed({"label": "factor_value", "pct": "churn_pct"})


def build_tenure_panel(rates: DataFrame) -> DataFrame:
    """Build the churn-by-tenure panel from the rates for both binning schemes."""
    return rates.select(
        col("factor").alias("scheme"),
        col("label_order").alias("bin_no"),
        "label",
        col("hits").alias("churned"),
        (col("n") - col("hits")).alias("stayed"),
        percent("hits", "n").alias("churn_pct"),
    )


def _fill_missing_churn_groups(box_stats: DataFrame) -> DataFrame:
    churn_groups = create_constant_table(
        box_stats.sparkSession, [(True,), (False,)], "churned boolean"
    )
    return churn_groups.join(box_stats, "churned", "left").fillna({"n": 0})


def build_charge_box_panel(subscribers: DataFrame) -> DataFrame:
    """Compute monthly charge box-plot statistics for the churned and retained groups, even if empty."""
    box_stats = compute_box_stats(
        subscribers.withColumn("churned", has_churned()), "monthly_charges", ["churned"]
    )
    return _fill_missing_churn_groups(box_stats)


def build_charge_box_and_fill_values(
    parsed: DataFrame,
) -> tuple[DataFrame, dict[str, float]]:
    """Return the ``build_charge_box_panel`` result and the median used to impute ``total_charges``.

    To share the same scans, all subscribers' total charges are treated as a third group with null ``churned``.
    """
    monthly_cols = {"churned": has_churned(), "charge": col("monthly_charges")}
    total_cols = {"churned": lit(None).cast("boolean"), "charge": col("total_charges")}
    box_stats = compute_box_stats(
        parsed.select(stack([monthly_cols, total_cols])), "charge", ["churned"]
    )
    rows = box_stats.collect()
    fill_values = {"total_charges": row.median for row in rows if row.churned is None}
    return (
        _fill_missing_churn_groups(
            create_constant_table(parsed.sparkSession, rows, box_stats.schema)
        ),
        fill_values,
    )


def build_correlation_panel(cleaned: DataFrame) -> DataFrame:
    """Compute the correlation matrix. The charge columns must already be cleaned."""
    return compute_corr_matrix(
        cleaned.withColumn("churn", has_churned()), CORRELATION_COLUMNS
    )


def build_preview_panel(
    subscribers: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Preview the export's first rows. Only these rows are cleaned, using fill values from the full dataset."""
    first_rows = subscribers.orderBy("line_no").limit(PREVIEW_ROWS)
    return preview_rows(
        fill_nulls(parse_charges(first_rows), fill_values),
        "line_no",
        PREVIEW_COLUMNS,
        PREVIEW_ROWS,
    )


def churn_factor_ranking(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the top 15 values across the 11 risk factors by churn rate, rounded to one decimal place."""
    subscribers = read_table(spark, source, "subscribers")
    return build_ranking_panel(
        factor_ranking(subscribers, risk_factors(), has_churned(), NUM_TOP_FACTORS)
    )


def churn_tenure_bins(spark: SparkSession, source: Folders) -> DataFrame:
    """Count churned and retained subscribers by tenure, as a six-month histogram and a coarser curve."""
    subscribers = read_table(spark, source, "subscribers")
    return build_tenure_panel(
        compute_binned_rates(subscribers, "tenure", TENURE_SCHEMES, has_churned())
    )


def churn_charge_box(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute exact box-plot statistics of monthly charges for churned and retained subscribers."""
    return build_charge_box_panel(read_table(spark, source, "subscribers"))


def churn_correlation(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute pairwise Pearson correlations of tenure, both charge columns, senior citizen status and churn."""
    return build_correlation_panel(
        clean_charges(read_table(spark, source, "subscribers"))
    )


def churn_preview(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the first eight cleaned subscriber rows, formatted for display."""
    subscribers = read_table(spark, source, "subscribers")
    return build_preview_panel(
        subscribers, compute_medians(parse_charges(subscribers), ["total_charges"])
    )


def churn_factor_pairs(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute the churn rate of each co-occurring pair of factor values and its lift over the overall rate."""
    subscribers = read_table(spark, source, "subscribers")
    overall_pct = subscribers.agg(percent(count_if(has_churned()), count("*"))).scalar()
    return (
        count_factor_pairs(subscribers, risk_factors(), has_churned())
        .withColumnRenamed("hits", "churned")
        .withColumn("churn_pct", percent("churned", "n"))
        .withColumn("lift", try_divide("churn_pct", overall_pct))
    )


def approx_charge_quartiles(spark: SparkSession, source: Folders) -> DataFrame:
    """Estimate monthly charge quartiles by contract and churn status in one scan, with 0.1% rank error."""
    subscribers = read_table(spark, source, "subscribers").filter(col("contract") != "")
    labeled = subscribers.withColumn("churned", has_churned())
    return approx_quartiles(
        labeled, "monthly_charges", ["contract", "churned"], QUARTILE_RANK_ERROR
    )
