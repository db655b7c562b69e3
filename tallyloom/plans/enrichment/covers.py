"""Validate downloaded cover images and assign their storage paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    sha1,
    substring,
    substring_index,
    when,
)

from tallyloom.functions.categories import first_failed_rule, map_values
from tallyloom.functions.text import strip_and_lower, extract_first_match
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    get_latest_responses,
    filter_by_kind,
    read_successful_responses,
)
from tallyloom.sources.tables import Folders

MAX_IMAGE_BYTES = 5 * 1024 * 1024
PATH_PREFIX = "/covers/fetched/book-cover-"
FILENAME_HASH_LENGTH = 16
# File extension for each image MIME type.
EXTENSIONS_BY_MIME_TYPE = {
    "image/gif": ".gif",
    "image/jpeg": ".jpg",
    "image/jpg": ".jpg",
    "image/png": ".png",
    "image/svg+xml": ".svg",
    "image/webp": ".webp",
}
URL_EXTENSION_PATTERN = r"(?i)\A[^?#]*(\.(?:gif|jpe?g|png|svg|webp))(?:[?#]|\z)"
DEFAULT_EXTENSION = ".jpg"


def build_asset_manifest(responses: DataFrame) -> DataFrame:
    """Validate the latest download per book and cover URL, adding ``verdict`` and, if valid, ``stored_path``."""
    key_columns = [*QUERY_COLUMNS, "url"]
    downloads = get_latest_responses(
        filter_by_kind(responses, "cover").dropna(subset=key_columns), key_columns
    )
    rules = {
        "not_image": col("content_type").rlike("(?i)^image/"),
        "bad_size": col("byte_size").between(1, MAX_IMAGE_BYTES),
    }
    extension = coalesce(
        map_values(
            strip_and_lower(substring_index("content_type", ";", 1)),
            EXTENSIONS_BY_MIME_TYPE,
        ),
        lower(extract_first_match("url", URL_EXTENSION_PATTERN)),
        lit(DEFAULT_EXTENSION),
    )
    key_hash = substring(sha1(concat_ws("\n", *key_columns)), 1, FILENAME_HASH_LENGTH)
    stored_path = when(
        col("verdict") == "stored", concat(lit(PATH_PREFIX), key_hash, extension)
    )
    validated = downloads.withColumn(
        "verdict", coalesce(first_failed_rule(rules), lit("stored"))
    )
    return validated.select(
        *key_columns, "response_id", "verdict", stored_path.alias("stored_path")
    )


def cover_manifest(spark: SparkSession, source: Folders) -> DataFrame:
    """List downloaded covers, with a deterministic file name for each non-empty image of at most 5 MiB."""
    return build_asset_manifest(read_successful_responses(spark, source))
