"""Apply streaming patches and deletes to the stored catalog.

For each book, the stream state holds the latest value of each field and a deletion flag. Redelivered requests
change neither, so duplicates need no tracking and cannot overwrite a newer patch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tallyloom.functions.text import empty_to_null, strip
from tallyloom.operators.maintain import latest_value_aggs, upsert_patch
from tallyloom.plans.catalog.requests import FIELDS
from tallyloom.session import new_scratch_folder
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table
from tallyloom.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_log_stream,
    read_state_for_batch,
)


def run_stream_catalog_changes(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain ``live_books``, initializing it from the catalog on the first run."""
    catalog_table = StoredTable(spark, output, "live_books")
    if not catalog_table.exists():
        books = read_table(spark, source, "books")
        catalog_table.replace(
            books.withColumn("last_request_id", lit(None).cast("bigint"))
        )

    changes = (
        read_log_stream(spark, source, "book_requests", pace)
        .filter(col("request_kind").isin("patch", "delete"))
        .withColumns({field: empty_to_null(strip(field)) for field in FIELDS})
        .groupBy("book_id")
        .agg(
            *latest_value_aggs(FIELDS, "request_id"),
            F.max("request_id").alias("last_request_id"),
            bool_or(col("request_kind") == "delete").alias("is_deleted"),
        )
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        affected_books = read_state_for_batch(batch, catalog_table, ["book_id"]).drop(
            "last_request_id"
        )
        patched_books = upsert_patch(affected_books, batch, "book_id", FIELDS, "inner")
        catalog_table.upsert(patched_books, ["book_id"], label, deleted="is_deleted")

    run_stream(changes, write_batch, output, "catalog_changes", pace)


def stream_catalog_changes(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the catalog after applying all patches and deletes. Deletes are permanent."""
    output = new_scratch_folder(spark)
    run_stream_catalog_changes(spark, source, output)
    return (
        StoredTable(spark, output, "live_books")
        .read()
        .select("book_id", *FIELDS, "last_request_id")
    )
