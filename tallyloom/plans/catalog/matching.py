"""Match requested books against the catalog and detect duplicate catalog entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    transform,
    when,
)

from tallyloom.functions.matching import build_match_key
from tallyloom.functions.text import strip_and_lower, empty_to_null, strip
from tallyloom.operators.components import connected_components
from tallyloom.operators.containment import fuzzy_link
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.lookups import MatchRule, tiered_lookup
from tallyloom.operators.skew import spread
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders, read_requests, read_table


def _read_requested_books(spark: SparkSession, source: Folders) -> DataFrame:
    return read_requests(
        spark, source, "book_requests", "add", columns=["title", "author"]
    )


def find_in_catalog(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Add the book matched on title and author (``tier`` high), or else title only (medium), as ``found``.

    Matching ignores case and surrounding whitespace. Ties go to the last book in catalog order.
    """
    title = strip_and_lower("title")
    author = strip_and_lower("author")
    composite_key = when(isnotnull(title) & isnotnull(author), array(title, author))
    tiers = {
        "high": MatchRule(composite_key, array(composite_key)),
        "medium": MatchRule(title, array(title)),
    }
    return tiered_lookup(
        requests, books, tiers, desc("pos"), ["book_id", "description", "cover_url"]
    )


def local_catalog_lookup(spark: SparkSession, source: Folders) -> DataFrame:
    """Look up each requested book in the catalog; ``medium`` confidence means the author needs review."""
    matches = find_in_catalog(
        _read_requested_books(spark, source), read_table(spark, source, "books")
    )
    return matches.select(
        "request_id", coalesce("tier", lit("none")).alias("confidence"), "found.*"
    )


def lookup_by_title_or_alias(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Add the book matched on exact title (``tier`` title), or else on an alias (alias), as ``found``.

    Aliases are case-insensitive and surrounding whitespace is ignored. Ties go to the first book in catalog order.
    """
    title = empty_to_null(strip("title"))
    tiers = {
        "title": MatchRule(title, array(title)),
        "alias": MatchRule(
            strip_and_lower("title"), transform("aliases", strip_and_lower)
        ),
    }
    return tiered_lookup(
        requests, books, tiers, asc("pos"), ["book_id", "title", "author"]
    )


def title_alias_lookup(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the first exact title match for each request, falling back to the first alias match."""
    matches = lookup_by_title_or_alias(
        _read_requested_books(spark, source), read_table(spark, source, "books")
    )
    return matches.select("request_id", col("tier").alias("matched_by"), "found.*")


def fuzzy_title_links(spark: SparkSession, source: Folders) -> DataFrame:
    """Link each request to all books whose title equals, contains or is a substring of the requested title."""
    books = spread(read_table(spark, source, "books"), "book_id")
    return fuzzy_link(
        _read_requested_books(spark, source), "request_id", books, "book_id"
    )


def _build_duplicate_edges(books: DataFrame) -> DataFrame:
    """Build edges from each book's ``pos`` to the first book with the same author and a shared title or alias.

    This yields the same connected components as all-pairs edges, with only one edge per book and name.
    """
    names = concat(array("title"), coalesce("aliases", array()))
    match_keys = materialize(
        books.withColumn("author", build_match_key("author"))
        .withColumn("name", explode(names))
        .select("pos", "author", build_match_key("name").alias("name"))
        .filter((col("author") != "") & (col("name") != ""))
    )
    duplicate_keys = (
        match_keys.groupBy("author", "name")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
        .filter(col("first") < col("last"))
    )
    edges = lookup_join(match_keys, duplicate_keys, ["author", "name"], "inner")
    return edges.filter(col("pos") != col("first")).select("pos", "first")


def cluster_duplicates(books: DataFrame) -> DataFrame:
    """Return each book's ``keeper_id`` (the first entry in its duplicate cluster) and ``cluster_size``."""
    components = connected_components(_build_duplicate_edges(books)).withColumnRenamed(
        "node", "pos"
    )
    canonical_books = (
        components.groupBy("component")
        .agg(F.min("pos").alias("pos"), count("*").alias("size"))
        .join(books, "pos")
        .select("component", "size", col("book_id").alias("keeper"))
    )
    return books.join(
        lookup_join(components, canonical_books, ["component"], "inner"), "pos", "left"
    ).select(
        "book_id",
        coalesce("keeper", "book_id").alias("keeper_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def duplicate_book_clusters(spark: SparkSession, source: Folders) -> DataFrame:
    """Cluster duplicate books, following aliases transitively, and pick each cluster's canonical entry."""
    return cluster_duplicates(spread(read_table(spark, source, "books"), "pos"))
