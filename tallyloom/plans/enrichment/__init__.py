"""Enrich books with descriptions and covers from stored provider responses. No network requests are made."""

from tallyloom.plans.enrichment.backfill import (
    book_info_backfill,
    run_book_info_backfill,
)
from tallyloom.plans.enrichment.covers import cover_manifest
from tallyloom.plans.enrichment.history import (
    catalog_version_history,
    run_catalog_version_history,
)
from tallyloom.plans.enrichment.hits import portal_search_hits, provider_hits
from tallyloom.plans.enrichment.metadata import (
    best_metadata_matches,
    merged_book_metadata,
)
from tallyloom.plans.enrichment.onboarding import book_onboarding, run_book_onboarding
from tallyloom.plans.enrichment.pages import (
    page_snippets,
    portal_page_descriptions,
    portal_page_records,
    portal_search_links,
)
from tallyloom.plans.enrichment.refresh import cover_refresh, run_cover_refresh
from tallyloom.plans.enrichment.suggestions import (
    book_page_suggestions,
    run_book_page_suggestions,
)

__all__ = [
    "best_metadata_matches",
    "book_info_backfill",
    "book_onboarding",
    "book_page_suggestions",
    "catalog_version_history",
    "cover_manifest",
    "cover_refresh",
    "merged_book_metadata",
    "page_snippets",
    "portal_page_descriptions",
    "portal_page_records",
    "portal_search_hits",
    "portal_search_links",
    "provider_hits",
    "run_book_info_backfill",
    "run_book_onboarding",
    "run_book_page_suggestions",
    "run_catalog_version_history",
    "run_cover_refresh",
]
