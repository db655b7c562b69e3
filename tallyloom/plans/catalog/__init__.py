"""Browsing, matching and maintaining the book catalog."""

from tallyloom.plans.catalog.browse import (
    catalog_neighbours,
    library_facet_filter,
    library_keyword_search,
    library_module_titles,
    thinker_works,
)
from tallyloom.plans.catalog.deletion import (
    book_delete_cascade,
    run_book_delete_cascade,
)
from tallyloom.plans.catalog.edits import book_edit_merge, run_book_edit_merge
from tallyloom.plans.catalog.matching import (
    duplicate_book_clusters,
    fuzzy_title_links,
    local_catalog_lookup,
    title_alias_lookup,
)
from tallyloom.plans.catalog.requests import (
    book_request_validation,
    run_book_request_validation,
)

__all__ = [
    "book_delete_cascade",
    "book_edit_merge",
    "book_request_validation",
    "catalog_neighbours",
    "duplicate_book_clusters",
    "fuzzy_title_links",
    "library_facet_filter",
    "library_keyword_search",
    "library_module_titles",
    "local_catalog_lookup",
    "run_book_delete_cascade",
    "run_book_edit_merge",
    "run_book_request_validation",
    "thinker_works",
    "title_alias_lookup",
]
