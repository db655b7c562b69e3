"""Survival reports, grouped by raw manifest columns and by derived features.

No rows are dropped. Passengers with an unknown outcome count toward a group's size but not its survival rate.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, isnull, lit

from tallyloom.functions.categories import Bins
from tallyloom.operators.clean import (
    fill_nulls,
    impute_median,
    compute_medians,
    compute_modes,
)
from tallyloom.operators.profile import (
    compute_class_histogram,
    compute_corr_matrix,
    profile_nulls,
    pivot_rates,
    compute_rates_by_factor,
    value_counts,
)
from tallyloom.plans.survival.features import (
    AGE_BANDS,
    FARE_BAND_COUNT,
    RARE_TITLE,
    TITLE_MAPPING,
    build_features,
    derive_features,
    read_manifest,
)
from tallyloom.session import create_constant_table
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders

AGE_HISTOGRAM_BINS = Bins(range(0, 81, 5), closed="left", both_ends=True)
FEATURE_LABELS = {
    "title": (*dict.fromkeys(TITLE_MAPPING.values()), RARE_TITLE),
    "family": ("alone", "small", "large"),
    "port": ("C", "Q", "S"),
    "fare": tuple(f"q{quartile}" for quartile in range(1, FARE_BAND_COUNT + 1)),
    "age": AGE_BANDS.labels,
}
CORRELATION_COLUMNS = (
    "survived",
    "pclass",
    "age",
    "sib_sp",
    "parch",
    "fare",
    "family_size",
)


def _build_report_rows(passengers: DataFrame, imputed: DataFrame) -> DataFrame:
    null_counts = profile_nulls(passengers).withColumn("factor", lit("missing"))
    factors = {"overall": lit("all"), "pclass": "pclass", "sex": "sex"}
    rates = compute_rates_by_factor(
        passengers, factors, "survived", labels={"overall": ["all"]}
    )
    outcomes = {"age_died": col("survived") == 0, "age_survived": col("survived") == 1}
    age_counts = compute_class_histogram(imputed, "age", AGE_HISTOGRAM_BINS, outcomes)
    sections = (
        null_counts,
        rates.withColumn("pct", col("rate") * 100),
        age_counts.withColumn("pct", lit(None)),
    )
    report = reduce(
        DataFrame.unionByName,
        (df.select("factor", "label", "n", "pct") for df in sections),
    )
    return report.withColumnRenamed("factor", "section")


def _pivot_class_by_sex(passengers: DataFrame) -> DataFrame:
    return pivot_rates(passengers, "pclass", "sex", ["female", "male"], "survived")


def survival_report(spark: SparkSession, source: Folders) -> DataFrame:
    """Report null counts, survival rates (overall, by class and by sex) and age histograms by outcome."""
    passengers = read_manifest(spark, source)
    return _build_report_rows(passengers, impute_median(passengers, ["age"]))


def survival_pivot(spark: SparkSession, source: Folders) -> DataFrame:
    """Return survival rates per passenger class, pivoted by sex."""
    return _pivot_class_by_sex(read_manifest(spark, source))


def run_survival_report(spark: SparkSession, source: Folders, output: str) -> None:
    """Write ``survival_report``, ``survival_by_class_and_sex`` and ``manifest_overview``.

    The overview contains the row and column counts, the imputed age and port values, and the number of nulls
    remaining after imputation. ``cabin`` is mostly null, so it is excluded from that count.
    """
    passengers = read_manifest(spark, source)
    fill_values = compute_medians(passengers, ["age"]) | compute_modes(
        passengers, ["embarked"]
    )
    imputed = fill_nulls(passengers, fill_values)
    overview = imputed.agg(
        count("*").alias("rows"),
        lit(len(passengers.columns)).alias("columns"),
        lit(fill_values.get("age")).cast("double").alias("age_fill"),
        lit(fill_values.get("embarked")).cast("string").alias("embarked_fill"),
        sum(count_if(isnull(name)) for name in imputed.drop("cabin").columns).alias(
            "nulls_left"
        ),
    )
    publish(
        output,
        survival_report=_build_report_rows(passengers, imputed),
        survival_by_class_and_sex=_pivot_class_by_sex(passengers),
        manifest_overview=overview,
    )


def _compute_rates_by_feature(features: DataFrame) -> DataFrame:
    factors = {
        "title": "title",
        "family": "family_group",
        "port": "embarked",
        "fare": concat(lit("q"), "fare_band"),
        "age": "age_band",
    }
    return compute_rates_by_factor(
        features, factors, "survived", FEATURE_LABELS
    ).select(
        col("factor").alias("feature"),
        "label",
        "label_order",
        "n",
        col("rate").alias("survival_rate"),
    )


def survival_feature_report(spark: SparkSession, source: Folders) -> DataFrame:
    """Return passenger counts and survival rates by title, family group, port, fare quartile and age band."""
    features, _ = build_features(read_manifest(spark, source))
    return _compute_rates_by_feature(features)


def passenger_value_counts(spark: SparkSession, source: Folders) -> DataFrame:
    """Count passengers by title and by raw class, sex and port values, to reveal inconsistent spellings."""
    passengers = derive_features(read_manifest(spark, source))
    counts = value_counts(
        passengers, {name: name for name in ("title", "pclass", "sex", "embarked")}
    )
    return counts.withColumnRenamed("factor", "feature")


def survival_correlation(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute pairwise Pearson correlations between survival, class, age, relatives aboard and fare."""
    imputed = impute_median(read_manifest(spark, source), ["age", "fare"])
    return compute_corr_matrix(derive_features(imputed), CORRELATION_COLUMNS)


def run_survival_feature_report(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Write ``survival_by_feature``, ``survival_correlation`` and ``fare_edges``.

    ``coincides`` flags a fare edge that duplicates the previous one, meaning the quartiles are unequal in size.
    """
    features, edges = build_features(read_manifest(spark, source))
    fare_edges = [
        (index, edge, edge in edges[:index]) for index, edge in enumerate(edges)
    ]
    publish(
        output,
        survival_by_feature=_compute_rates_by_feature(features),
        survival_correlation=compute_corr_matrix(features, CORRELATION_COLUMNS),
        fare_edges=create_constant_table(
            spark, fare_edges, "edge_no int, fare double, coincides boolean"
        ),
    )
