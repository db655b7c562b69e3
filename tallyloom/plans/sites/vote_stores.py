"""Validate, migrate and audit vote stores, the per-site files that hold vote counters and each user's votes.

The current layout is ``{bookVotes: {book: count}, userVotes: {user: [{bookId, votedAt}]}}``. The legacy
layout is ``{book: count}``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    create_map,
    equal_null,
    every,
    flatten,
    forall,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.categories import derive_tier
from tallyloom.functions.json_values import (
    as_integer,
    cast_variant,
    as_whole_number,
    is_missing_or_null,
)
from tallyloom.operators.joins import anti_join
from tallyloom.plans.sites.catalog_files import (
    SAVED_BOOK_SCHEMA,
    is_complete_book,
    read_latest_site_files,
)
from tallyloom.session import materialize
from tallyloom.sources.json_documents import parse_documents, parse_sectioned_json
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_saved_files

JSON_OBJECT_SCHEMA = "map<string, variant>"
LOGGED_VOTES_SCHEMA = "array<struct<bookId: string, votedAt: string>>"
SECTION_SCHEMAS = {"bookVotes": "variant", "userVotes": LOGGED_VOTES_SCHEMA}

# Upper bound of the integer range that a JavaScript server can represent exactly.
MAX_COUNT = 2**53
BAD_STATUSES = ("bad_books", "bad_votes")


def _parse_site_books(book_lists: DataFrame) -> DataFrame:
    """Parse each site's ``books`` and ``book_ids`` (null if the list is invalid). Treat a missing file as empty."""
    parsed = parse_documents(
        book_lists.fillna({"payload": "[]"}), f"array<{SAVED_BOOK_SCHEMA}>"
    )
    book_ids = when(forall("document", is_complete_book), col("document.id"))
    return parsed.select(
        "site_id", col("document").alias("books"), book_ids.alias("book_ids")
    )


def _object_or_empty(json_value: Column) -> Column:
    return when(is_missing_or_null(json_value), create_map()).otherwise(
        cast_variant(json_value, JSON_OBJECT_SCHEMA)
    )


def _is_vote_list(votes: Column) -> Column:
    return forall(
        cast_variant(votes, LOGGED_VOTES_SCHEMA),
        lambda vote: all_not_null([vote["bookId"], vote["votedAt"]]),
    )


def _validate_vote_stores(stores: DataFrame) -> DataFrame:
    """Return each site's ``layout`` (``bad_votes`` if validation fails), ``counters`` and ``user_votes``."""
    book_votes = try_element_at("document", lit("bookVotes"))
    user_votes = try_element_at("document", lit("userVotes"))
    is_current = isnotnull(book_votes) | isnotnull(user_votes)
    counters = when(is_current, _object_or_empty(book_votes)).otherwise(col("document"))
    parsed = parse_documents(
        stores.filter(isnotnull("payload")), JSON_OBJECT_SCHEMA
    ).select(
        "site_id",
        is_current.alias("is_current"),
        transform_values(counters, lambda _, count: as_whole_number(count)).alias(
            "counters"
        ),
        _object_or_empty(user_votes).alias("user_votes"),
    )
    has_valid_counters = forall(
        map_values("counters"), lambda count: count.between(0, MAX_COUNT)
    )
    is_valid = (
        has_valid_counters & forall(map_values("user_votes"), _is_vote_list)
    ).eqNullSafe(True)
    layout = derive_tier(
        {"bad_votes": ~is_valid, "current": col("is_current")}, "migrated"
    )
    return parsed.select("site_id", layout.alias("layout"), "counters", "user_votes")


def migrate_vote_stores(book_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """Migrate the vote store of each site that has a book list to the current layout.

    Returns each site's ``status`` and, for valid sites, ``books``, ``counters`` and ``user_votes``. Counters
    are sorted by book ID, and catalog books without one default to zero. Both inputs must have one file per site.
    """
    status = when(isnull("book_ids"), "bad_books").otherwise(
        coalesce("layout", lit("created"))
    )
    stored_counters = coalesce("counters", create_map())
    zero_counters = transform(
        array_except("book_ids", map_keys(stored_counters)),
        lambda book_id: struct(
            book_id.alias("key"), lit(0).cast("bigint").alias("value")
        ),
    )
    counters = sort_array(concat(map_entries(stored_counters), zero_counters))
    sites = _parse_site_books(book_lists).join(
        _validate_vote_stores(stores), "site_id", "left"
    )
    return sites.select(
        "site_id",
        status.alias("status"),
        "books",
        when(~status.isin(*BAD_STATUSES), counters).alias("counters"),
        coalesce("user_votes", create_map()).alias("user_votes"),
    )


def _read_migrated_sites(spark: SparkSession, source: Folders) -> DataFrame:
    book_lists = read_latest_site_files(spark, source, "book_list")
    return migrate_vote_stores(
        book_lists, read_latest_site_files(spark, source, "vote_store")
    )


def vote_store_startup(spark: SparkSession, source: Folders) -> DataFrame:
    """Validate and migrate each site's latest files, and return its initial vote counters.

    ``status`` is ``current``, ``migrated`` or ``created`` for valid sites. A site with status ``bad_books``
    or ``bad_votes``, or with no books, gets a single row with a null counter.
    """
    return (
        _read_migrated_sites(spark, source)
        .select("site_id", "status", inline_outer("counters").alias("book_id", "votes"))
        .select("site_id", "book_id", "status", "votes")
    )


def run_vote_store_startup(spark: SparkSession, source: Folders, output: str) -> dict:
    """Upsert valid sites' migrated documents into ``vote_stores`` and write invalid sites to ``bad_sites``.

    Reads the ``book_list`` and ``vote_store`` folders, falling back to saved files of those kinds. Input
    files are never modified. Only changed stores are written, so a site that fails validation or sends no
    files keeps its existing store.
    """
    sites = materialize(_read_migrated_sites(spark, source).drop("books"))
    is_invalid = col("status").isin(*BAD_STATUSES)
    book_votes = map_from_entries("counters").alias("bookVotes")
    store_struct = struct(book_votes, col("user_votes").alias("userVotes"))
    documents = sites.filter(~is_invalid).select(
        "site_id", to_json(store_struct).alias("payload")
    )
    invalid_sites = sites.filter(is_invalid).select("site_id", "status")
    StoredTable(spark, output, "bad_sites").replace_if_changed(invalid_sites)
    stores_table = StoredTable(spark, output, "vote_stores")
    changed = materialize(
        anti_join(
            documents, stores_table.read_or_empty(documents.schema), documents.columns
        )
    )
    if stores_changed := not (stores_table.exists() and changed.isEmpty()):
        stores_table.upsert(changed, ["site_id"])
    return {"stores_changed": stores_changed}


def _make_count_entry(
    book_id: Column, stored_count: Column, logged_count: int
) -> Column:
    stored_count = stored_count.cast("bigint")
    return struct(
        book_id.alias("book_id"),
        stored_count.alias("stored"),
        lit(logged_count).alias("logged"),
    )


def find_counter_mismatches(stores: DataFrame) -> DataFrame:
    """Return each file's books whose ``stored_votes`` (null if not an integer) differ from ``logged_votes``."""
    counters = map_entries("bookVotes")
    votes = flatten(array_compact(map_values("userVotes")))
    count_entries = concat(
        transform(
            counters,
            lambda counter: _make_count_entry(
                counter["key"], as_integer(counter["value"]), 0
            ),
        ),
        transform(votes, lambda vote: _make_count_entry(vote["bookId"], lit(0), 1)),
    )
    return (
        parse_sectioned_json(stores, SECTION_SCHEMAS)
        .select("site_id", "file_id", inline(count_entries))
        .filter(isnotnull("book_id"))
        .groupBy("site_id", "file_id", "book_id")
        .agg(
            when(every(isnotnull("stored")), F.sum("stored")).alias("stored_votes"),
            F.sum("logged").alias("logged_votes"),
        )
        .filter(~equal_null("stored_votes", "logged_votes"))
    )


def vote_counter_audit(spark: SparkSession, source: Folders) -> DataFrame:
    """Return stored counters that are not integers or do not match the votes logged in the same file.

    Files in the legacy layout have no vote log and are skipped.
    """
    return find_counter_mismatches(
        read_saved_files(spark, source, "vote_store", in_pieces=True)
    ).drop("site_id")
