"""Learner analytics for an online course, based on the site event log and exported learner states."""

from tallyloom.plans.learners.activity import (
    decision_scorecard,
    learner_progress,
    quiz_scoring,
    recent_tool_history,
    run_quiz_scoring,
    tool_outcome_summary,
)
from tallyloom.plans.learners.digest import (
    learner_digest_export,
    run_learner_digest_export,
)
from tallyloom.plans.learners.states import (
    decision_reviews_due,
    learner_state_import,
    run_learner_state_import,
)

__all__ = [
    "decision_reviews_due",
    "decision_scorecard",
    "learner_digest_export",
    "learner_progress",
    "learner_state_import",
    "quiz_scoring",
    "recent_tool_history",
    "run_learner_digest_export",
    "run_learner_state_import",
    "run_quiz_scoring",
    "tool_outcome_summary",
]
