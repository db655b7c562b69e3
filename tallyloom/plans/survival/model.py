"""Train and evaluate a classifier that predicts passenger survival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.operators.classifier import Classifier, evaluate_holdout, with_split
from tallyloom.plans.survival.features import derive_features, read_manifest
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders

BASELINE_FACTOR = "sex"
CATEGORICAL_FEATURES = ("sex", "pclass", "title", "family_group", "age_band")


def score_passengers(passengers: DataFrame) -> tuple[DataFrame, Classifier]:
    """Fit a classifier on the training split using class, sex, title, family, age and fare, then score all rows."""
    label = when(col("survived").isin(0, 1), col("survived"))
    dataset = with_split(derive_features(passengers), "passenger_id", label)
    model = Classifier.fit(dataset, CATEGORICAL_FEATURES, numbers=["age", "fare"])
    return model.score(dataset), model


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "passenger_id",
        "split",
        "label",
        col("probability").alias("survival_probability"),
        (col("probability") >= 0.5).cast("int").alias("predicted"),
    )


def survival_model(spark: SparkSession, source: Folders) -> DataFrame:
    """Predict each passenger's survival probability. Holdout labels are excluded from training."""
    scored, _ = score_passengers(read_manifest(spark, source))
    return _select_predictions(scored)


def survival_model_quality(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the holdout AUC and Brier score of the survival model and of a baseline that uses only sex."""
    scored, _ = score_passengers(read_manifest(spark, source))
    return evaluate_holdout(scored, BASELINE_FACTOR)


def run_survival_model(spark: SparkSession, source: Folders, output: str) -> None:
    """Write ``survival_predictions``, ``survival_model_weights`` and ``survival_model_quality``."""
    scored, model = score_passengers(read_manifest(spark, source))
    publish(
        output,
        survival_predictions=_select_predictions(scored),
        survival_model_weights=model.weight_table(spark),
        survival_model_quality=evaluate_holdout(scored, BASELINE_FACTOR),
    )
