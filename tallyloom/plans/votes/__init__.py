"""Book voting: validate vote attempts against a quota, publish results and close voting rounds."""

from tallyloom.plans.votes.closing import run_vote_round_close, vote_round_close
from tallyloom.plans.votes.feed import run_vote_counter_feed, vote_counter_feed
from tallyloom.plans.votes.intake import run_vote_intake, vote_intake
from tallyloom.plans.votes.ledger import run_vote_ledger_replay, vote_ledger_replay
from tallyloom.plans.votes.results import (
    daily_vote_trend,
    open_vote_tally,
    period_leaderboards,
    run_vote_results_board,
    vote_leaders,
    vote_results_board,
)
from tallyloom.plans.votes.traffic import (
    approx_distinct_voters,
    approx_hot_books,
    vote_flood_alerts,
    voter_turnover,
)
from tallyloom.plans.votes.voters import (
    member_quota_usage,
    member_vote_documents,
    run_member_vote_documents,
)

__all__ = [
    "approx_distinct_voters",
    "approx_hot_books",
    "daily_vote_trend",
    "member_quota_usage",
    "member_vote_documents",
    "open_vote_tally",
    "period_leaderboards",
    "run_member_vote_documents",
    "run_vote_counter_feed",
    "run_vote_intake",
    "run_vote_ledger_replay",
    "run_vote_results_board",
    "run_vote_round_close",
    "vote_counter_feed",
    "vote_flood_alerts",
    "vote_intake",
    "vote_leaders",
    "vote_ledger_replay",
    "vote_results_board",
    "vote_round_close",
    "voter_turnover",
]
