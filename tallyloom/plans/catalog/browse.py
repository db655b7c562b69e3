"""Catalog browsing queries: facet filters, keyword search, related records and previous/next navigation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_join, col, size

from tallyloom.functions.text import empty_to_null
from tallyloom.operators.lookups import join_on_any_name, resolve_array_refs
from tallyloom.operators.ordering import with_neighbours, running_total
from tallyloom.operators.search import (
    ALL,
    facet_filter,
    matches_keyword,
    explode_matching_conditions,
    build_search_text,
)
from tallyloom.operators.skew import salted_join
from tallyloom.plans.learners.course import read_module_titles
from tallyloom.session import materialize
from tallyloom.sources.json_documents import explode_json_array
from tallyloom.sources.tables import Folders, read_saved_files, read_table


class Facets(NamedTuple):
    """Selected values for the library page's three facet filters."""

    item_type: str = ALL
    module: str = ALL
    lang: str = ALL


class Search(NamedTuple):
    """A search phrase with an optional item type filter."""

    phrase: str
    item_type: str = ALL


SAVED_FILTERS = (
    Facets(item_type="book"),
    Facets(module="weighing", lang="zh"),
    Facets(item_type="article", module="downside", lang="en"),
    Facets(),
)
SAVED_SEARCHES = (
    Search(" HABIT "),
    Search("c++"),
    Search("方法", "book"),
    Search("article logic"),
    Search("100%"),
    Search("ÉCONOMIE"),
    Search("", "talk"),
)
SAVED_PROFILE_SCHEMA = "struct<slug: string, name: string, englishName: string>"


def library_facet_filter(
    spark: SparkSession, source: Folders, filters: Sequence[Facets] = SAVED_FILTERS
) -> DataFrame:
    """Return the books matching each item type, module and language filter, numbered in catalog order."""
    conditions = [
        facet_filter(
            {"item_type": facets.item_type, "lang": facets.lang},
            {"modules": facets.module},
        )
        for facets in filters
    ]
    matches = explode_matching_conditions(
        read_table(spark, source, "books"), conditions, "filter_no"
    )
    numbered = running_total(matches, "place", "pos", ["filter_no"])
    return numbered.select("filter_no", "book_id", "title", "place")


def library_keyword_search(
    spark: SparkSession, source: Folders, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Return the books whose text fields and tags contain each search phrase (literal, case-insensitive)."""
    search_text = build_search_text(
        ["title", "author", "description", "item_type"], "tags"
    )
    books = read_table(spark, source, "books").withColumn("text", search_text)
    conditions = [
        facet_filter({"item_type": search.item_type})
        & matches_keyword("text", search.phrase)
        for search in searches
    ]
    return explode_matching_conditions(books, conditions, "query_no").select(
        "query_no", "book_id", "title", "pos"
    )


def library_module_titles(spark: SparkSession, source: Folders) -> DataFrame:
    """Resolve each book's course module slugs to titles and count the dangling references."""
    books = read_table(spark, source, "books")
    return resolve_array_refs(
        books, "book_id", "modules", read_module_titles(spark, source)
    ).select(
        "book_id",
        array_join("resolved", " | ").alias("module_titles"),
        size("resolved").alias("resolved"),
        "dangling",
    )


def join_profiles_to_books(profiles: DataFrame, books: DataFrame) -> DataFrame:
    """Join each profile to the books whose author is in ``names``, numbered by ``work_no`` in catalog order.

    Many sites profile the same thinkers, so books are matched and numbered once per distinct set of names.
    """
    books = books.select("author", "book_id", "title", "pos")
    works = join_on_any_name(
        profiles.select("names").distinct(), "names", books, "author"
    )
    works = materialize(works.select("names", "book_id", "title", "pos"))
    return salted_join(
        profiles, running_total(works, "work_no", "pos", ["names"]), "names"
    )


def thinker_works(spark: SparkSession, source: Folders) -> DataFrame:
    """For each thinker profile, return the books whose author exactly matches its name or English name."""
    entries = explode_json_array(
        read_saved_files(spark, source, "thinkers"), SAVED_PROFILE_SCHEMA
    )
    profiles = entries.select(
        "file_id",
        col("entry_no").alias("profile_no"),
        "entry.slug",
        array_compact(
            array(empty_to_null("entry.name"), empty_to_null("entry.englishName"))
        ).alias("names"),
    )
    works = join_profiles_to_books(
        materialize(profiles), read_table(spark, source, "books")
    )
    return works.select("file_id", "profile_no", "book_id", "slug", "title", "work_no")


def catalog_neighbours(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each item's previous and next IDs, both across the catalog and within its item type."""
    books = read_table(spark, source, "books")
    overall = with_neighbours(books, "book_id", "pos").select(
        "book_id", col("previous").alias("prev_id"), col("next").alias("next_id")
    )
    within_type = with_neighbours(books, "book_id", "pos", ["item_type"]).select(
        "book_id",
        col("previous").alias("prev_of_type"),
        col("next").alias("next_of_type"),
    )
    return overall.join(within_type, "book_id")
