"""Build the JSON document that backs the churn dashboard from the subscriber export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from tallyloom.functions.categories import cut
from tallyloom.functions.numbers import percent
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.clean import fill_nulls, compute_medians
from tallyloom.operators.columns import stack
from tallyloom.operators.profile import (
    summarize_kpis,
    compute_rates_by_factor,
    select_top_rates,
    reindex_labels,
)
from tallyloom.plans.churn import metrics
from tallyloom.plans.churn.subscribers import has_churned, parse_charges, risk_factors
from tallyloom.session import materialize, save_step
from tallyloom.sources.json_documents import build_bundle_lines, build_metrics_bundle
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table

SEGMENTS = ("contract", "internet_service", "payment_method")
# Labels to display for each segment, in order. Segments not listed here display all their values.
SEGMENT_LABELS = {
    "contract": ("Month-to-month", "One year", "Two year"),
    "internet_service": ("DSL", "Fiber optic", "No"),
}


def _build_overview(parsed: DataFrame, median_charges: float | None) -> DataFrame:
    return summarize_kpis(
        parsed, has_churned(), ["tenure", "monthly_charges", "total_charges"]
    ).select(
        "rows",
        percent("hits", "rows").alias("churn_pct"),
        col("hits").alias("churned"),
        col("misses").alias("stayed"),
        "tenure_n",
        "tenure_mean",
        "monthly_charges_n",
        "monthly_charges_mean",
        (col("rows") - col("total_charges_n")).alias("total_charges_filled"),
        lit(median_charges).cast("double").alias("total_charges_median"),
    )


def _segment_rates(rates: DataFrame) -> DataFrame:
    return rates.select(
        "factor", "label_order", "label", "n", percent("hits", "n").alias("churn_pct")
    )


def _filter_panel(panel: DataFrame, column: str, value: str) -> DataFrame:
    return panel.filter(col(column) == value).drop(column)


def _round_to_one_decimal(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: bround(name, 1) for name, dtype in df.dtypes if dtype == "double"}
    )


def churn_dashboard_build(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the dashboard's unrounded KPIs: an overview and the churn rates for three segments.

    ``run_churn_dashboard_build`` writes these and all other panels to the dashboard's JSON document.
    """
    subscribers = read_table(spark, source, "subscribers")
    parsed = parse_charges(subscribers)
    overview = _build_overview(
        parsed, compute_medians(parsed, ["total_charges"]).get("total_charges")
    )
    kpis = {
        "rows": ("rows", col("churn_pct")),
        "churned": ("churned", None),
        "stayed": ("stayed", None),
        "tenure": ("tenure_n", col("tenure_mean")),
        "monthly_charges": ("monthly_charges_n", col("monthly_charges_mean")),
        "total_charges": ("total_charges_filled", col("total_charges_median")),
    }
    meta = stack(
        {
            "section": lit("meta"),
            "label": lit(label),
            "n": col(count_col),
            "measure": lit(measure),
        }
        for label, (count_col, measure) in kpis.items()
    )
    rates = compute_rates_by_factor(
        subscribers,
        {name: empty_to_null(name) for name in SEGMENTS},
        has_churned(),
        SEGMENT_LABELS,
    )
    segments = _segment_rates(rates).withColumnsRenamed(
        {"factor": "section", "churn_pct": "measure"}
    )
    return overview.select(meta).unionByName(segments.drop("label_order"))


def build_dashboard_panels(
    subscribers: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the overview and the remaining sections, with rates and means rounded to one decimal place.

    The export is scanned three times: for all rates, for the parsed numeric columns, and for the preview.
    """
    bins = {
        name: cut("tenure", scheme) for name, scheme in metrics.TENURE_SCHEMES.items()
    }
    labels = SEGMENT_LABELS | {
        name: scheme.labels for name, scheme in metrics.TENURE_SCHEMES.items()
    }
    rates = materialize(
        compute_rates_by_factor(subscribers, risk_factors() | bins, has_churned())
    )
    display_rates = materialize(reindex_labels(rates, labels))
    segments = _round_to_one_decimal(_segment_rates(display_rates))
    tenure = _round_to_one_decimal(metrics.build_tenure_panel(display_rates))
    numeric_df = save_step(
        parse_charges(subscribers).select(*metrics.CORRELATION_COLUMNS)
    )
    monthly_box, fill_values = metrics.build_charge_box_and_fill_values(numeric_df)
    sections = {
        **{name: _filter_panel(segments, "factor", name) for name in SEGMENTS},
        "ranking": metrics.build_ranking_panel(
            select_top_rates(rates, list(risk_factors()), metrics.NUM_TOP_FACTORS)
        ),
        **{
            f"tenure_{name}": _filter_panel(tenure, "scheme", name)
            for name in metrics.TENURE_SCHEMES
        },
        "monthly_box": _round_to_one_decimal(monthly_box),
        "correlations": metrics.build_correlation_panel(
            fill_nulls(numeric_df, fill_values)
        ),
        "preview": metrics.build_preview_panel(subscribers, fill_values),
    }
    num_columns = len(subscribers.drop("line_no").columns)
    overview = _round_to_one_decimal(
        _build_overview(numeric_df, fill_values.get("total_charges"))
    )
    return overview.withColumn("columns", lit(num_columns)), sections


def churn_dashboard_document(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the full dashboard as a single JSON row, for callers that serve it instead of writing it."""
    return build_metrics_bundle(
        *build_dashboard_panels(read_table(spark, source, "subscribers"))
    )


def run_churn_dashboard_build(
    spark: SparkSession, source: Folders, output: str
) -> dict:
    """Read the export (Parquet or CSV with a header) and write ``dashboard.json`` to ``churn_dashboard``."""
    dashboard = StoredTable(spark, output, "churn_dashboard")
    lines = build_bundle_lines(
        *build_dashboard_panels(read_table(spark, source, "subscribers"))
    )
    dashboard.replace_with_file(lines, "dashboard.json")
    return {"folder": dashboard.folders()[0]}
