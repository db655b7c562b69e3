"""Shipwreck survival analysis: load, clean and analyse a passenger manifest."""

from tallyloom.plans.survival.features import passenger_features
from tallyloom.plans.survival.manifest_files import (
    passenger_csv_load,
    run_passenger_csv_load,
)
from tallyloom.plans.survival.model import (
    run_survival_model,
    survival_model,
    survival_model_quality,
)
from tallyloom.plans.survival.reports import (
    passenger_value_counts,
    run_survival_feature_report,
    run_survival_report,
    survival_correlation,
    survival_feature_report,
    survival_pivot,
    survival_report,
)

__all__ = [
    "passenger_csv_load",
    "passenger_features",
    "passenger_value_counts",
    "run_passenger_csv_load",
    "run_survival_feature_report",
    "run_survival_model",
    "run_survival_report",
    "survival_correlation",
    "survival_feature_report",
    "survival_model",
    "survival_model_quality",
    "survival_pivot",
    "survival_report",
]
