"""Replace the catalog's placeholder covers with real ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyloom.functions.text import is_full_match
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.maintain import replace_placeholders
from tallyloom.plans.enrichment.metadata import merge_metadata
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    add_search_keys,
    read_successful_responses,
)
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

PLACEHOLDER_COVER_PATTERN = r"/covers/(?:default|book-[0-9]+)\.svg"
REPORT_COLUMNS = ("book_id", "outcome", "cover_url", "sources", "confidence")


def refresh_covers(books: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace placeholder covers and add each book's ``outcome``, ``sources`` and ``confidence``."""
    is_placeholder = is_full_match("cover_url", PLACEHOLDER_COVER_PATTERN)
    replacements = merge_metadata(
        books.filter(is_placeholder), books, responses
    ).select(
        col("title").alias("query_title"),
        col("author").alias("query_author"),
        col("cover_url").alias("found"),
        "sources",
        "confidence",
    )
    joined = lookup_join(add_search_keys(books), replacements, QUERY_COLUMNS)
    refreshed = replace_placeholders(joined, "cover_url", "found", is_placeholder)
    is_skipped = col("outcome") == "skipped"
    return refreshed.select(
        *books.columns,
        "outcome",
        when(is_skipped, "existing")
        .otherwise(coalesce("sources", lit("none")))
        .alias("sources"),
        when(is_skipped, "manual")
        .otherwise(coalesce("confidence", lit("none")))
        .alias("confidence"),
    )


def cover_refresh(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each book's cover after replacing placeholders from the providers or the catalog itself."""
    refreshed = refresh_covers(
        read_table(spark, source, "books"), read_successful_responses(spark, source)
    )
    return refreshed.select(*REPORT_COLUMNS)


def run_cover_refresh(spark: SparkSession, source: Folders, output: str) -> dict:
    """Write ``cover_outcomes``, plus a new ``books`` snapshot if any cover changed, and return row counts."""
    books = read_table(spark, source, "books")
    refreshed = materialize(
        refresh_covers(books, read_successful_responses(spark, source))
    )
    updated_count = count_if(col("outcome") == "updated")
    counts = refreshed.agg(
        updated_count.alias("updated"), count("*").alias("total")
    ).first()
    publish(output, cover_outcomes=refreshed.select(*REPORT_COLUMNS))
    if counts.updated:
        publish(output, books=refreshed.select(*books.columns))
    return counts.asDict()
