"""Autofill suggestions for the add-book form, based on the first portal search result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyloom.functions.categories import first_failed_rule
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.enrichment.pages import extract_page_links, extract_page_records
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    add_search_keys,
    get_latest_responses,
    read_successful_responses,
)
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_requests


def suggest_fields(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` and four suggested fields, null unless the outcome is ``suggested``."""
    searches = get_latest_responses(
        extract_page_links(responses), QUERY_COLUMNS
    ).select(*QUERY_COLUMNS, "has_redirect", "redirect_url")
    pages = get_latest_responses(
        extract_page_records(responses), ["url"]
    ).withColumnRenamed("url", "redirect_url")
    queries = add_search_keys(requests).select("request_id", *QUERY_COLUMNS)
    joined = lookup_join(
        lookup_join(queries, searches, QUERY_COLUMNS), pages, ["redirect_url"]
    )
    # Validation rules in evaluation order, keyed by the outcome reported on failure.
    rules = {
        "invalid": (col("query_title") != "") & (col("query_author") != ""),
        "no_search": isnotnull("has_redirect"),
        "no_link": col("has_redirect"),
        "bad_link": isnotnull("redirect_url"),
        "no_page": isnotnull("response_id"),
        "unparsed": isnotnull("title") | isnotnull("description"),
    }
    validated = joined.withColumn("failure", first_failed_rule(rules))
    fields = {
        "title": coalesce("title", "query_title"),
        "author": coalesce("author", "query_author"),
        "description": col("description"),
        "cover_url": col("cover_url"),
    }
    return validated.select(
        "request_id",
        coalesce("failure", lit("suggested")).alias("outcome"),
        *(when(isnull("failure"), value).alias(name) for name, value in fields.items()),
    )


def book_page_suggestions(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the fields from each add request's first search result page, or the failure reason."""
    requests = read_requests(
        spark, source, "book_requests", "add", columns=["title", "author"]
    )
    return suggest_fields(requests, read_successful_responses(spark, source))


def run_book_page_suggestions(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Write the suggestions to ``book_suggestions``. The catalog is neither read nor modified."""
    publish(output, book_suggestions=book_page_suggestions(spark, source))
