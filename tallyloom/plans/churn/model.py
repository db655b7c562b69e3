"""Train and evaluate a model that scores each subscriber's churn risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.categories import map_values
from tallyloom.operators.classifier import Classifier, evaluate_holdout, with_split
from tallyloom.plans.churn.subscribers import risk_factors
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

BASELINE_FACTOR = "contract"


def score_subscribers(subscribers: DataFrame) -> tuple[DataFrame, Classifier]:
    """Fit a classifier on the training split's risk factors, tenure and monthly charges, then score all rows."""
    dataset = with_split(
        subscribers, "line_no", map_values("churn", {"Yes": 1, "No": 0})
    )
    model = Classifier.fit(
        dataset, categories=list(risk_factors()), numbers=["tenure", "monthly_charges"]
    )
    return model.score(dataset), model


def _select_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        "line_no", "split", "label", col("probability").alias("churn_probability")
    )


def churn_risk_model(spark: SparkSession, source: Folders) -> DataFrame:
    """Predict each subscriber's churn probability. Holdout labels are excluded from training."""
    scored, _ = score_subscribers(read_table(spark, source, "subscribers"))
    return _select_scores(scored)


def churn_model_quality(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the holdout AUC and Brier score for the churn model and for a contract-only baseline."""
    scored, _ = score_subscribers(read_table(spark, source, "subscribers"))
    return evaluate_holdout(scored, BASELINE_FACTOR)


def run_churn_risk_model(spark: SparkSession, source: Folders, output: str) -> None:
    """Write ``churn_scores``, ``churn_model_weights`` and ``churn_model_quality`` (including baseline metrics)."""
    scored, model = score_subscribers(read_table(spark, source, "subscribers"))
    publish(
        output,
        churn_scores=_select_scores(scored),
        churn_model_weights=model.weight_table(spark),
        churn_model_quality=evaluate_holdout(scored, BASELINE_FACTOR),
    )
