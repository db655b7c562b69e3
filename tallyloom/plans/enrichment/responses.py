"""Helpers for the provider response log, which may hold multiple responses per URL or search query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.text import strip
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.operators.skew import spread
from tallyloom.sources.tables import Folders, read_table

# Join keys identifying the book that a search or cover response was fetched for.
QUERY_COLUMNS = ("query_title", "query_author")


def read_successful_responses(spark: SparkSession, source: Folders) -> DataFrame:
    """Read responses with HTTP status 200, excluding error pages and timeouts."""
    responses = spread(read_table(spark, source, "fetched_responses"), "response_id")
    return responses.filter(col("http_status") == 200)


def add_search_keys(books: DataFrame) -> DataFrame:
    """Add the ``QUERY_COLUMNS`` join keys, derived from each book's title and author."""
    return books.withColumns(
        {"query_title": strip("title"), "query_author": strip("author")}
    )


def filter_by_kind(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return the responses whose ``response_kind`` is in ``kinds``."""
    return responses.filter(col("response_kind").isin(*kinds))


def get_latest_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest response per key. Extract the required fields first to avoid shuffling payloads."""
    return latest_n_per_key(responses, keys, ["response_id"])
