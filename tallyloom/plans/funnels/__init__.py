"""Conversion funnel analysis for a subscription site, from first visit to renewal."""

from tallyloom.plans.funnels.campaigns import (
    funnel_benchmark_gaps,
    funnel_bottlenecks,
    funnel_campaign_metrics,
    funnel_economics,
    funnel_sensitivity,
    funnel_what_if,
)
from tallyloom.plans.funnels.cohorts import (
    run_signup_cohort_retention,
    signup_cohort_retention,
)
from tallyloom.plans.funnels.events import funnel_from_events, funnel_step_delays
from tallyloom.plans.funnels.report import funnel_report, run_funnel_report
from tallyloom.plans.funnels.trends import (
    campaign_trend_report,
    run_campaign_trend_report,
)

__all__ = [
    "campaign_trend_report",
    "funnel_benchmark_gaps",
    "funnel_bottlenecks",
    "funnel_campaign_metrics",
    "funnel_economics",
    "funnel_from_events",
    "funnel_report",
    "funnel_sensitivity",
    "funnel_step_delays",
    "funnel_what_if",
    "run_campaign_trend_report",
    "run_funnel_report",
    "run_signup_cohort_retention",
    "signup_cohort_retention",
]
