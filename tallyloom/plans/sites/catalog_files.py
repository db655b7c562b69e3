"""Parse and validate saved catalog files, each containing a JSON array of books."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyloom.functions import all_not_null
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.sources.json_documents import explode_json_array
from tallyloom.sources.tables import Folders, read_saved_files

# Required JSON string fields of a saved book, keyed by output column name.
BOOK_JSON_FIELDS = {
    "book_id": "id",
    "title": "title",
    "author": "author",
    "description": "description",
    "cover_url": "coverUrl",
}
SAVED_BOOK_SCHEMA = "struct<id: string, title: string, author: string, description: string, coverUrl: string>"


def is_complete_book(entry: Column) -> Column:
    """Check that all five required fields of a saved book are non-null."""
    return all_not_null(entry[field] for field in BOOK_JSON_FIELDS.values())


def read_latest_site_files(
    spark: SparkSession, source: Folders, kind: str
) -> DataFrame:
    """Read the latest file of the given kind for each site."""
    return latest_n_per_key(
        read_saved_files(spark, source, kind), ["site_id"], ["save_no", "file_id"]
    )


def scan_book_lists(files: DataFrame) -> DataFrame:
    """Return each entry's five fields and any ``problem``: a file-level error or ``bad_entry``."""
    entry = col("entry")
    return explode_json_array(files, SAVED_BOOK_SCHEMA, keep_problems=True).select(
        "file_id",
        "entry_no",
        *(entry[field].alias(col_name) for col_name, field in BOOK_JSON_FIELDS.items()),
        coalesce("problem", when(~is_complete_book(entry), "bad_entry")).alias(
            "problem"
        ),
    )


def book_file_scan(spark: SparkSession, source: Folders) -> DataFrame:
    """Return every saved catalog entry with its position, setting ``problem`` for invalid entries and files.

    Reads from the ``book_list`` folder, falling back to saved files of that kind.
    """
    return scan_book_lists(read_saved_files(spark, source, "book_list", in_pieces=True))
