"""Structured Streaming jobs over file-based logs.

Each ``run_`` function consumes a log and maintains tables in an output folder. Its checkpoint is stored in
the same folder, so a restarted job resumes where it stopped. The matching ``stream_`` query runs the job on
the available files in a scratch folder and returns the final table. Results do not depend on micro-batch
boundaries, and late rows are never dropped.
"""

from tallyloom.streaming.catalog import (
    run_stream_catalog_changes,
    stream_catalog_changes,
)
from tallyloom.streaming.codes import (
    run_stream_code_lifecycle,
    run_stream_resend_cooldown,
    stream_code_lifecycle,
    stream_resend_cooldown,
)
from tallyloom.streaming.funnel import (
    run_stream_funnel_progress,
    stream_funnel_progress,
)
from tallyloom.streaming.votes import (
    run_stream_hourly_votes,
    run_stream_vote_quota,
    run_stream_vote_tally,
    stream_hourly_votes,
    stream_vote_quota,
    stream_vote_tally,
)

__all__ = [
    "run_stream_catalog_changes",
    "run_stream_code_lifecycle",
    "run_stream_funnel_progress",
    "run_stream_hourly_votes",
    "run_stream_resend_cooldown",
    "run_stream_vote_quota",
    "run_stream_vote_tally",
    "stream_catalog_changes",
    "stream_code_lifecycle",
    "stream_funnel_progress",
    "stream_hourly_votes",
    "stream_resend_cooldown",
    "stream_vote_quota",
    "stream_vote_tally",
]
