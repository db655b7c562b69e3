"""Growth projections for savings accounts."""

from tallyloom.plans.savings.projections import (
    contribution_plans,
    growth_decade_table,
    growth_milestones,
    growth_summary,
    rate_scenarios,
    run_savings_projection,
    savings_projection,
)

__all__ = [
    "contribution_plans",
    "growth_decade_table",
    "growth_milestones",
    "growth_summary",
    "rate_scenarios",
    "run_savings_projection",
    "savings_projection",
]
