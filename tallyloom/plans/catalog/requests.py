"""Catalog change requests and their field validation rules. Lengths are measured in code points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull, length

from tallyloom.functions.text import (
    WHITESPACE_PATTERN,
    is_full_match,
    null_to_empty,
    strip,
)
from tallyloom.operators.clean import validate_records
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_requests

MAX_LENGTHS = {"title": 80, "author": 80, "description": 300, "cover_url": 300}
FIELDS = tuple(MAX_LENGTHS)
# Optional in add requests, because they can be looked up later.
FETCHABLE_FIELDS = ("description", "cover_url")
COVER_URL_PATTERN = rf"(?:/|https?://)[^{WHITESPACE_PATTERN}]*"


def strip_fields(requests: DataFrame) -> DataFrame:
    """Trim whitespace from the four raw book fields and replace nulls with empty strings."""
    return requests.withColumns(
        {field: strip(null_to_empty(field)) for field in FIELDS}
    )


def read_book_requests(spark: SparkSession, source: Folders, *kinds: str) -> DataFrame:
    """Read the deduplicated requests of the given kinds and trim their fields."""
    return strip_fields(read_requests(spark, source, "book_requests", *kinds))


def field_rules() -> dict[str, Column]:
    """Return the validation rule for each trimmed field, keyed by error code, in evaluation order."""
    rules = {
        field: length(field).between(1, max_length)
        for field, max_length in MAX_LENGTHS.items()
    }
    rules["cover_url"] &= is_full_match("cover_url", COVER_URL_PATTERN)
    for field in FETCHABLE_FIELDS:
        rules[field] |= expr(f"request_kind = 'add' AND {field} = ''")
    return {f"INVALID_BOOK_{field.upper()}": rule for field, rule in rules.items()}


def _read_validated_requests(spark: SparkSession, source: Folders) -> DataFrame:
    return validate_records(
        read_book_requests(spark, source, "add", "replace"), field_rules()
    )


def book_request_validation(spark: SparkSession, source: Folders) -> DataFrame:
    """Return every add or replace request, trimmed, with the error code of its first failed rule."""
    return _read_validated_requests(spark, source).select(
        "request_id", "request_kind", *FIELDS, "error_code"
    )


def run_book_request_validation(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Split the requests into ``valid_book_requests`` and ``book_request_quarantine``."""
    validated = materialize(_read_validated_requests(spark, source))
    publish(
        output,
        valid_book_requests=validated.filter(isnull("error_code")).drop("error_code"),
        book_request_quarantine=validated.filter(isnotnull("error_code")),
    )
