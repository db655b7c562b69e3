"""Merge edits into the catalog in arrival order.

A ``replace`` overwrites all four fields and must pass validation. A ``patch`` updates only its non-empty
fields and is not validated. A valid replace has no empty fields, so both reduce to the same rule: each
field takes its latest non-empty value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tallyloom.functions.categories import first_failed_rule
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.joins import with_match_flag
from tallyloom.operators.maintain import latest_value_aggs, upsert_patch
from tallyloom.plans.catalog.requests import FIELDS, field_rules, read_book_requests
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table


def _read_validated_edits(spark: SparkSession, source: Folders) -> DataFrame:
    edits = read_book_requests(spark, source, "replace", "patch")
    is_replace = col("request_kind") == "replace"
    return edits.withColumn(
        "error_code", when(is_replace, first_failed_rule(field_rules()))
    )


def merge_edits(books: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits with a null ``error_code`` and add applied and rejected edit counts per book."""
    is_valid = isnull("error_code")
    changes = edits.withColumns(
        {field: when(is_valid, empty_to_null(field)) for field in FIELDS}
    )
    patches = changes.groupBy("book_id").agg(
        *latest_value_aggs(FIELDS, "request_id"),
        count_if(is_valid).alias("edits_applied"),
        count("error_code").alias("edits_refused"),
        F.max(when(is_valid, col("request_id"))).alias("last_request_id"),
    )
    return upsert_patch(books, patches, "book_id", FIELDS).fillna(
        0, ["edits_applied", "edits_refused"]
    )


def book_edit_merge(spark: SparkSession, source: Folders) -> DataFrame:
    """Return every book after merging replacements and patches, with applied and rejected edit counts."""
    merged = merge_edits(
        read_table(spark, source, "books"), _read_validated_edits(spark, source)
    )
    return merged.select(
        "book_id", *FIELDS, "edits_applied", "edits_refused", "last_request_id"
    )


def run_book_edit_merge(spark: SparkSession, source: Folders, output: str) -> None:
    """Write the merged catalog as a new ``books`` snapshot, and ``refused_edits`` with rejection reasons."""
    books = read_table(spark, source, "books")
    edits = materialize(_read_validated_edits(spark, source))
    rejection_reason = when(col("is_known"), col("error_code")).otherwise(
        "BOOK_NOT_FOUND"
    )
    flagged_edits = with_match_flag(edits, books, ["book_id"], "is_known").withColumn(
        "reason", rejection_reason
    )
    publish(
        output,
        refused_edits=flagged_edits.filter(isnotnull("reason")).drop(
            "error_code", "is_known"
        ),
        books=merge_edits(books, edits).select(*books.columns),
    )
