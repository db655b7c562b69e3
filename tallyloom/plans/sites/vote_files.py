"""Load and audit per-user vote files and archives of past voting rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.json_values import as_integer
from tallyloom.functions.times import format_iso_timestamp
from tallyloom.operators.columns import explode_with_position
from tallyloom.operators.joins import with_match_flag
from tallyloom.operators.ranking import remaining_quota
from tallyloom.plans.sites.catalog_files import read_latest_site_files
from tallyloom.plans.votes.ballots import VOTE_QUOTA
from tallyloom.session import materialize
from tallyloom.sources.json_documents import (
    explode_json_array,
    flatten_keyed_json,
    parse_documents,
)
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_saved_files

USER_VOTE_SCHEMA = "struct<bookId: string, createdAt: string>"
ARCHIVED_VOTE_SCHEMA = "struct<userId: variant, bookId: variant, timestamp: string>"
ARCHIVE_SCHEMA = f"struct<archivedAt: string, records: array<{ARCHIVED_VOTE_SCHEMA}>>"


def flatten_user_votes(files: DataFrame) -> DataFrame:
    """Return one row per vote that has a book ID. ``total`` is recomputed rather than read from the file."""
    return flatten_keyed_json(
        files, "votes", USER_VOTE_SCHEMA, required="bookId"
    ).select(
        "site_id",
        "file_id",
        col("key").alias("user_key"),
        col("entry_no").alias("vote_no"),
        col("entry.bookId").alias("book_id"),
        coalesce("entry.createdAt", format_iso_timestamp("saved_at")).alias(
            "created_at"
        ),
        "total",
    )


def user_votes_flatten(spark: SparkSession, source: Folders) -> DataFrame:
    """Flatten per-user vote files to one row per vote. Missing timestamps default to the file's ``saved_at``."""
    return flatten_user_votes(
        read_saved_files(spark, source, "user_votes", in_pieces=True)
    ).drop("site_id")


def count_orphans(
    vote_files: DataFrame, book_lists: DataFrame, clamp: bool = True
) -> DataFrame:
    """Count each user's votes for books in the catalog (``counted``) and not in it (``orphans``).

    Both inputs must have one file per site.
    """
    catalogs = materialize(
        parse_documents(book_lists, "array<struct<id: string>>")
        .filter(isnotnull("document"))
        .select("site_id", array_distinct("document.id").alias("book_ids"))
    )
    catalog_books = catalogs.select("site_id", explode("book_ids").alias("book_id"))
    votes = flatten_user_votes(vote_files.join(catalogs, "site_id", "left_semi"))
    return (
        with_match_flag(votes, catalog_books, ["site_id", "book_id"], "is_listed")
        .groupBy("site_id", "user_key")
        .agg(
            count_if("is_listed").cast("int").alias("counted"),
            count_if(~col("is_listed")).cast("int").alias("orphans"),
            remaining_quota(count("*"), VOTE_QUOTA, clamp).alias("votes_left"),
        )
    )


def orphan_vote_audit(
    spark: SparkSession, source: Folders, clamp: bool = True
) -> DataFrame:
    """Count valid and orphaned votes per site and voter. Both count toward the quota.

    Only each site's latest files are used, and sites with an unparseable catalog are excluded. If ``clamp``
    is false, ``votes_left`` is negative for voters who exceed the quota.
    """
    vote_files = read_latest_site_files(spark, source, "user_votes")
    return count_orphans(
        vote_files, read_latest_site_files(spark, source, "book_list"), clamp
    )


def parse_archives(files: DataFrame) -> DataFrame:
    """Return one row per archived voting round, with its ``records`` or a parse error in ``problem``."""
    return explode_json_array(files, ARCHIVE_SCHEMA, keep_problems=True).select(
        "file_id",
        col("entry_no").alias("archive_no"),
        col("entry.archivedAt").alias("archived_at"),
        "entry.records",
        coalesce("problem", when(isnull("entry.records"), "no_records")).alias(
            "problem"
        ),
    )


def flatten_archived_votes(archives: DataFrame) -> DataFrame:
    """Explode parsed archives to one row per record. ``is_complete`` flags records with no null values."""
    value_columns = {
        "archived_at": col("archived_at"),
        "user_no": as_integer("record.userId"),
        "book_no": as_integer("record.bookId"),
        "voted_at": col("record.timestamp"),
    }
    return (
        explode_with_position(archives, "records", "record_no", "record")
        .withColumns(value_columns)
        .select(
            "file_id",
            "archive_no",
            "record_no",
            *value_columns,
            all_not_null(value_columns).alias("is_complete"),
        )
    )


def vote_history_load(spark: SparkSession, source: Folders) -> DataFrame:
    """Load archived voting rounds as one flat row per record. Values of the wrong type become null."""
    return flatten_archived_votes(
        parse_archives(read_saved_files(spark, source, "vote_history", in_pieces=True))
    )


def run_vote_history_load(spark: SparkSession, source: Folders, output: str) -> None:
    """Write archived votes to ``history_records`` and parse failures to ``unreadable_archives``."""
    archives = materialize(
        parse_archives(read_saved_files(spark, source, "vote_history", in_pieces=True))
    )
    unreadable = archives.filter(isnotnull("problem")).select(
        "file_id", "archive_no", "problem"
    )
    publish(
        output,
        history_records=flatten_archived_votes(archives),
        unreadable_archives=unreadable,
    )
