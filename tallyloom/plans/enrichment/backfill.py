"""One-time backfill that overwrites book covers and descriptions with values from the portal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, regexp_extract

from tallyloom.functions.markup import between, replace_tags
from tallyloom.functions.text import (
    WHITESPACE_PATTERN,
    empty_to_null,
    replace_sequentially,
    normalize_whitespace,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.enrichment.pages import extract_page_links
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    add_search_keys,
    get_latest_responses,
    filter_by_kind,
    read_successful_responses,
)
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table

# Patterns that extract the description from a detail page, in priority order.
DESCRIPTION_PATTERNS = (
    between('<div[^>]*class="intro"[^>]*>', "</div>"),
    rf'<meta{WHITESPACE_PATTERN}+name="description"{WHITESPACE_PATTERN}+content="([^"]+)"',
    between('<span[^>]*class="[^"]*all[^"]*"[^>]*>', "</span>"),
)
# Order matters: entities are decoded sequentially, so "&amp;lt;" becomes "<".
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
}
DONE_LABEL = "backfill"


def _extract_first_description(page: str) -> Column:
    candidates = (regexp_extract(page, pattern, 1) for pattern in DESCRIPTION_PATTERNS)
    return coalesce(
        *(
            empty_to_null(
                normalize_whitespace(
                    replace_sequentially(replace_tags(html), HTML_ENTITIES)
                )
            )
            for html in candidates
        )
    )


def backfill_books(books: DataFrame, responses: DataFrame) -> DataFrame:
    """Update each book from its latest search and detail page, flagging which fields were found."""
    searches = get_latest_responses(
        extract_page_links(responses), QUERY_COLUMNS
    ).select(*QUERY_COLUMNS, "image_url", "detail_url")
    pages = filter_by_kind(responses, "portal_page").select(
        "response_id",
        col("url").alias("detail_url"),
        _extract_first_description("payload").alias("text"),
    )
    joined = lookup_join(
        lookup_join(add_search_keys(books), searches, QUERY_COLUMNS),
        get_latest_responses(pages, ["detail_url"]),
        ["detail_url"],
    )
    updates = {
        "cover_url": coalesce("image_url", "cover_url"),
        "description": coalesce("text", "description"),
        "cover_found": isnotnull("image_url"),
        "description_found": isnotnull("text"),
    }
    return joined.withColumns(updates).select(
        *books.columns, "cover_found", "description_found"
    )


def book_info_backfill(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each book's cover and description from stored portal pages, falling back to existing values."""
    updated = backfill_books(
        read_table(spark, source, "books"), read_successful_responses(spark, source)
    )
    return updated.select(
        "book_id", "cover_url", "description", "cover_found", "description_found"
    )


def run_book_info_backfill(spark: SparkSession, source: Folders, output: str) -> dict:
    """Write the updated catalog as a new snapshot of ``books``, unless the backfill has already run.

    The snapshot commit doubles as the completion marker, so later runs are skipped. An interrupted run
    commits nothing, and the next run starts over.
    """
    catalog = StoredTable(spark, output, "books")
    if catalog.has(DONE_LABEL):
        return {"skipped": True}
    books = read_table(spark, source, "books")
    updated = backfill_books(books, read_successful_responses(spark, source))
    catalog.replace(updated.select(*books.columns), label=DONE_LABEL)
    return {"skipped": False}
