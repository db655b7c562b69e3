"""Subscriber and customer churn analysis: churn rates, risk factors and risk scoring."""

from tallyloom.plans.churn.dashboard import (
    churn_dashboard_build,
    churn_dashboard_document,
    run_churn_dashboard_build,
)
from tallyloom.plans.churn.metrics import (
    approx_charge_quartiles,
    churn_charge_box,
    churn_correlation,
    churn_factor_pairs,
    churn_factor_ranking,
    churn_preview,
    churn_tenure_bins,
)
from tallyloom.plans.churn.model import (
    churn_model_quality,
    churn_risk_model,
    run_churn_risk_model,
)
from tallyloom.plans.churn.orders import order_churn_by_segment
from tallyloom.plans.churn.retention import (
    churn_retention_lists,
    run_churn_retention_lists,
)
from tallyloom.plans.churn.subscribers import (
    run_subscriber_charges_clean,
    subscriber_charges_clean,
)

__all__ = [
    "approx_charge_quartiles",
    "churn_charge_box",
    "churn_correlation",
    "churn_dashboard_build",
    "churn_dashboard_document",
    "churn_factor_pairs",
    "churn_factor_ranking",
    "churn_model_quality",
    "churn_preview",
    "churn_retention_lists",
    "churn_risk_model",
    "churn_tenure_bins",
    "order_churn_by_segment",
    "run_churn_dashboard_build",
    "run_churn_retention_lists",
    "run_churn_risk_model",
    "run_subscriber_charges_clean",
    "subscriber_charges_clean",
]
