"""Merge all sites' catalogs and votes into shared tables, and deduplicate works across sites.

Book IDs and user keys are scoped to their site. Two entries are the same work if their title and author
match keys are both equal. An entry with an empty title or author key is treated as a separate work.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    sha2,
    struct,
    when,
)

from tallyloom.functions.json_values import cast_variant
from tallyloom.functions.matching import build_match_key
from tallyloom.operators.columns import explode_with_position
from tallyloom.operators.joins import lookup_join, semi_join, anti_join, zero_fill_join
from tallyloom.operators.ordering import first_n_per_key, id_blocks, running_total
from tallyloom.plans.sites.catalog_files import read_latest_site_files
from tallyloom.plans.sites.vote_stores import (
    BAD_STATUSES,
    LOGGED_VOTES_SCHEMA,
    migrate_vote_stores,
)
from tallyloom.session import materialize, save_step
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders

SITE_BOOK_KEYS = ["site_id", "book_id"]


def _derive_work_id() -> Column:
    """Derive a deterministic work ID, so one site's rows can be replaced without affecting other sites."""
    match_key = concat_ws("/", "title_key", "author_key")
    has_match_keys = (col("title_key") != "") & (col("author_key") != "")
    return sha2(
        when(has_match_keys, match_key).otherwise(concat_ws("#", *SITE_BOOK_KEYS)), 256
    )


def _read_sites(spark: SparkSession, source: Folders) -> DataFrame:
    latest_files = (
        read_latest_site_files(spark, source, kind)
        for kind in ("book_list", "vote_store")
    )
    return materialize(migrate_vote_stores(*latest_files))


def build_site_tables(sites: DataFrame) -> dict[str, DataFrame]:
    """Build tables for valid sites: books with work IDs and vote counts, votes, and orphaned counters and votes."""
    valid_sites = sites.filter(~col("status").isin(*BAD_STATUSES))
    entries = explode_with_position(
        valid_sites.select("site_id", "books"), "books", "entry_no", "entry"
    ).selectExpr(
        "site_id", "entry.id AS book_id", "entry_no", "entry.title", "entry.author"
    )
    counters = valid_sites.select(
        "site_id", inline("counters").alias("book_id", "votes")
    )
    match_keys = {
        "title_key": build_match_key("title"),
        "author_key": build_match_key("author"),
    }
    unique_entries = (
        first_n_per_key(entries, SITE_BOOK_KEYS, ["entry_no"])
        .join(counters, SITE_BOOK_KEYS)
        .withColumns(match_keys)
    )
    books = save_step(
        unique_entries.withColumn("work_id", _derive_work_id()).drop(*match_keys)
    )
    users = valid_sites.select(
        "site_id", explode("user_votes").alias("user_key", "logged")
    )
    votes = explode_with_position(
        users, cast_variant("logged", LOGGED_VOTES_SCHEMA), "vote_no", "vote"
    ).selectExpr(
        "site_id",
        "user_key",
        "vote_no",
        "vote.bookId AS book_id",
        "vote.votedAt AS voted_at",
    )
    return {
        "site_books": books,
        "site_votes": semi_join(votes, books, SITE_BOOK_KEYS),
        "unlisted_counters": anti_join(counters, books, SITE_BOOK_KEYS),
        "unlisted_votes": anti_join(votes, books, SITE_BOOK_KEYS),
    }


def rank_works(site_books: DataFrame, site_votes: DataFrame) -> DataFrame:
    """Return each work with its first entry's details, ``sites``, ``votes``, ``voters`` and rank (``place``)."""
    first_entry = F.min(
        struct("site_id", "entry_no", "book_id", "title", "author")
    ).alias("first")
    site_totals = site_books.groupBy("work_id", "site_id").agg(
        first_entry, F.sum("votes").alias("votes")
    )
    work_aggs = (
        F.min("first").alias("first"),
        count("*").alias("sites"),
        F.sum("votes").alias("votes"),
    )
    works = (
        site_totals.groupBy("work_id")
        .agg(*work_aggs)
        .select("work_id", "first.*", "sites", "votes")
    )
    work_votes = lookup_join(
        site_votes,
        site_books.select(*SITE_BOOK_KEYS, "work_id"),
        SITE_BOOK_KEYS,
        "inner",
    )
    voter_counts = work_votes.groupBy("work_id").agg(
        count_distinct("site_id", "user_key").alias("voters")
    )
    works = save_step(zero_fill_join(works, voter_counts, ["work_id"]))
    votes_desc = -col("votes")
    with_sort_key = works.withColumn(
        "standing", struct(votes_desc, "site_id", "entry_no")
    )
    blocks = [votes_desc, *id_blocks(works, "site_id")]
    return running_total(with_sort_key, "place", "standing", blocks=blocks).drop(
        "standing", "entry_no"
    )


def site_store_consolidation(spark: SparkSession, source: Folders) -> DataFrame:
    """Return every work listed by a valid site, ranked by total votes across sites."""
    tables = build_site_tables(_read_sites(spark, source))
    return rank_works(tables["site_books"], tables["site_votes"]).drop("work_id")


def run_site_store_consolidation(
    spark: SparkSession, source: Folders, output: str
) -> None:
    """Write ``works``, ``site_books`` and ``site_votes``, plus reports of the excluded records.

    The reports are ``bad_sites``, ``unlisted_counters`` and ``unlisted_votes``. Reads from the ``book_list``
    and ``vote_store`` folders, falling back to saved files of those kinds. A valid site's rows overwrite its
    existing rows; a site that becomes invalid or has no input files keeps its existing rows.
    """
    sites, stored_dfs = _read_sites(spark, source), {}
    is_invalid = col("status").isin(*BAD_STATUSES)
    tables = build_site_tables(sites) | {
        "bad_sites": sites.filter(is_invalid).select("site_id", "status")
    }
    for table_name, df in tables.items():
        table = StoredTable(spark, output, table_name)
        refreshed_sites = (
            sites if table_name == "bad_sites" else sites.filter(~is_invalid)
        )
        table.replace_if_changed(
            df.union(
                anti_join(table.read_or_empty(df.schema), refreshed_sites, ["site_id"])
            )
        )
        stored_dfs[table_name] = table.read()
    StoredTable(spark, output, "works").replace_if_changed(
        rank_works(stored_dfs["site_books"], stored_dfs["site_votes"])
    )
