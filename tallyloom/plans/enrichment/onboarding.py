"""Add requested books to the catalog: validate requests, enrich missing fields and assign IDs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyloom.operators.clean import validate_records
from tallyloom.operators.joins import anti_join
from tallyloom.operators.maintain import assign_ids, fill_missing_fields, highest
from tallyloom.plans.catalog.requests import FIELDS, field_rules, read_book_requests
from tallyloom.plans.enrichment.metadata import BOOK_KEYS, merge_metadata
from tallyloom.plans.enrichment.responses import read_successful_responses
from tallyloom.plans.votes.store import VoteStore
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders, read_table

ID_PREFIX = "book-"
# Defaults used when no metadata is found. The text translates to "<title> is a candidate book by <author>."
FALLBACK_DESCRIPTION = "《%s》是%s创作的一本候选图书。"
FALLBACK_COVER = "/covers/default.svg"
PROVENANCE_COLUMNS = ("description_from", "cover_from")


def _split_valid_and_rejected(
    spark: SparkSession, source: Folders
) -> tuple[DataFrame, DataFrame]:
    """Split add requests into valid rows and rejected rows with their ``error_code``."""
    validated = validate_records(
        read_book_requests(spark, source, "add"), field_rules()
    )
    validated = materialize(validated.select("request_id", *FIELDS, "error_code"))
    return validated.filter(isnull("error_code")), validated.filter(
        isnotnull("error_code")
    )


def _build_warnings() -> Column:
    conditions = {
        "No source knows this book.": col("confidence") == "none",
        "The author is unconfirmed.": (col("confidence") != "manual")
        & col("needs_review"),
        "No description was found.": col("description_from") == "fallback",
        "No cover was found.": col("cover_from") == "fallback",
    }
    return array_compact(
        array(*(when(condition, warning) for warning, condition in conditions.items()))
    )


def enrich_new_books(
    valid_requests: DataFrame, books: DataFrame, responses: DataFrame, taken: DataFrame
) -> DataFrame:
    """Build complete book records with provenance, assigning IDs and positions after those in ``taken``.

    Only books missing a description or cover are looked up; the rest get ``manual`` as source and confidence.
    """
    has_missing_fields = (col("description") == "") | (col("cover_url") == "")
    metadata = merge_metadata(
        valid_requests.filter(has_missing_fields), books, responses
    )
    fallbacks = {
        "description": format_string(FALLBACK_DESCRIPTION, "title", "author"),
        "cover_url": lit(FALLBACK_COVER),
    }
    is_manual = (col("description_from") == "supplied") & (
        col("cover_from") == "supplied"
    )
    provenance = {
        "sources": when(is_manual, "manual").otherwise(col("sources")),
        "confidence": when(is_manual, "manual").otherwise(col("confidence")),
    }
    return (
        fill_missing_fields(
            assign_ids(taken, valid_requests, "request_id", "book_id", ID_PREFIX),
            metadata,
            BOOK_KEYS,
            fallbacks,
        )
        .withColumnRenamed("cover_url_from", "cover_from")
        .withColumns({**provenance, "pos": highest(taken, "pos") + col("serial")})
        .select(
            "request_id",
            "book_id",
            "pos",
            *FIELDS,
            *PROVENANCE_COLUMNS,
            *provenance,
            _build_warnings().alias("warnings")
        )
    )


def book_onboarding(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the outcome of each add request: an error code, or the enriched book with its new ID."""
    books = read_table(spark, source, "books")
    valid, invalid = _split_valid_and_rejected(spark, source)
    added = enrich_new_books(
        valid, books, read_successful_responses(spark, source), taken=books
    ).select(
        "request_id",
        lit("ADDED").alias("outcome"),
        "book_id",
        *FIELDS,
        *PROVENANCE_COLUMNS
    )
    rejected = invalid.select("request_id", col("error_code").alias("outcome"))
    return added.unionByName(rejected, allowMissingColumns=True)


def run_book_onboarding(spark: SparkSession, source: Folders, output: str) -> None:
    """Append new books to ``books``, start their ``vote_counters`` at 0 and write ``onboarding_quarantine``.

    Each new book is first recorded in the ``added_books`` ledger with its sources, confidence and warnings.
    Requests already in the ledger are skipped, so reruns are idempotent: no book is duplicated and no ID
    changes, even if the catalog or request log has grown in the meantime. Deleted books are not restored,
    and their IDs are not reused.
    """
    store = VoteStore(spark, output)
    books = store.listed(read_table(spark, source, "books"))
    valid, invalid = _split_valid_and_rejected(spark, source)
    ledger = store.table("added_books")
    previously_added = store.ledger("added_books")
    pending = anti_join(valid, previously_added, ["request_id"])
    if not (ledger.exists() and pending.isEmpty()):
        id_sources = (
            df.select("book_id", "pos")
            for df in (books, previously_added, store.ledger("deleted_books"))
        )
        used_ids = reduce(DataFrame.union, id_sources)
        ledger.append(
            enrich_new_books(
                pending, books, read_successful_responses(spark, source), used_ids
            )
        )

    added = anti_join(store.listed(ledger.read()), books, ["book_id"]).select(
        "book_id", "pos", *FIELDS
    )
    store.table("onboarding_quarantine").replace_if_changed(invalid)
    store.table("books").replace_if_changed(
        books.unionByName(added, allowMissingColumns=True)
    )
    store.publish()
