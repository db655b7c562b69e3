"""Load, audit and migrate the JSON files saved by many small voting sites."""

from tallyloom.plans.sites.catalog_files import book_file_scan
from tallyloom.plans.sites.consolidation import (
    run_site_store_consolidation,
    site_store_consolidation,
)
from tallyloom.plans.sites.tokens import reset_token_prune
from tallyloom.plans.sites.vote_files import (
    orphan_vote_audit,
    run_vote_history_load,
    user_votes_flatten,
    vote_history_load,
)
from tallyloom.plans.sites.vote_stores import (
    run_vote_store_startup,
    vote_counter_audit,
    vote_store_startup,
)

__all__ = [
    "book_file_scan",
    "orphan_vote_audit",
    "reset_token_prune",
    "run_site_store_consolidation",
    "run_vote_history_load",
    "run_vote_store_startup",
    "site_store_consolidation",
    "user_votes_flatten",
    "vote_counter_audit",
    "vote_history_load",
    "vote_store_startup",
]
