"""Normalize the JSON search results of three providers to a common hit schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions.json_values import (
    as_integer,
    cast_variant,
    extract_embedded_json,
)
from tallyloom.functions.text import empty_to_null, strip
from tallyloom.functions.urls import encode_component, upgrade_to_https
from tallyloom.operators.columns import explode_with_position
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.enrichment.responses import (
    get_latest_responses,
    filter_by_kind,
    read_successful_responses,
)
from tallyloom.sources.json_documents import parse_documents
from tallyloom.sources.tables import Folders

HIT_FIELDS = ("title", "authors", "description", "cover_url", "detail_url")

# The portal embeds its results in a script. Abstracts have the format "author / translator / publisher / year".
PORTAL_VARIABLE = "__DATA__"
PORTAL_ITEM_SCHEMA = "title: string, abstract: string, cover_url: string, url: string"
MAX_PORTAL_HITS = 6
PORTAL_AUTHOR_PARTS = 3

VOLUMES_ITEM_SCHEMA = """volumeInfo: struct<
    title: string, authors: array<string>, description: string, imageLinks: map<string, string>>"""
# Image size keys used by the volumes provider, largest first.
IMAGE_SIZES = ("extraLarge", "large", "medium", "small", "thumbnail", "smallThumbnail")

SHELF_DOC_SCHEMA = "key: string, title: string, author_name: array<string>, cover_i: variant, isbn: array<string>"
MAX_SHELF_HITS = 5
SHELF_BASE_URL = "https://shelf.example"
SHELF_COVERS_URL = "https://covers.shelf.example/b/"

# The providers' field names do not collide, so a single schema can parse all of them.
RESULTS_SCHEMA = f"struct<items: array<struct<{PORTAL_ITEM_SCHEMA}, {VOLUMES_ITEM_SCHEMA}>>, docs: array<struct<{SHELF_DOC_SCHEMA}>>>"


def _build_hit(**fields: Column) -> Column:
    """Build a struct of all ``HIT_FIELDS``, with empty or missing fields set to null."""
    null_string = lit(None).cast("string")
    return struct(
        *(
            empty_to_null(fields.get(name, null_string)).alias(name)
            for name in HIT_FIELDS
        )
    )


def _parse_portal_hits(results: Column) -> Column:
    def parse_hit(item: Column) -> Column:
        parts = array_remove(transform(split(item["abstract"], "/"), strip), "")
        return _build_hit(
            title=item["title"],
            authors=array_join(F.slice(parts, 1, PORTAL_AUTHOR_PARTS), " "),
            cover_url=upgrade_to_https(item["cover_url"]),
            detail_url=item["url"],
        )

    return transform(F.slice(results["items"], 1, MAX_PORTAL_HITS), parse_hit)


def _parse_volumes_hits(results: Column) -> Column:
    def parse_hit(info: Column) -> Column:
        image_urls = (
            empty_to_null(try_element_at(info["imageLinks"], lit(size)))
            for size in IMAGE_SIZES
        )
        return _build_hit(
            title=info["title"],
            authors=array_join(info["authors"], " "),
            description=info["description"],
            cover_url=upgrade_to_https(coalesce(*image_urls)),
        )

    return transform(results["items"]["volumeInfo"], parse_hit)


def _parse_shelf_hits(results: Column) -> Column:
    def parse_hit(doc: Column) -> Column:
        id_path = concat(lit("id/"), nullifzero(as_integer(doc["cover_i"])))
        isbn_path = concat(
            lit("isbn/"), encode_component(empty_to_null(get(doc["isbn"], 0)))
        )
        work_url = concat(lit(SHELF_BASE_URL), doc["key"], lit(".json"))
        return _build_hit(
            title=doc["title"],
            authors=array_join(doc["author_name"], " "),
            cover_url=concat(
                lit(SHELF_COVERS_URL), coalesce(id_path, isbn_path), lit("-L.jpg")
            ),
            detail_url=when(doc["key"].startswith("/works/"), work_url),
        )

    return transform(F.slice(results["docs"], 1, MAX_SHELF_HITS), parse_hit)


# Hit parser for each provider, in priority order. A provider's searches have the response kind <name>_search.
PROVIDER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "portal": _parse_portal_hits,
    "volumes": _parse_volumes_hits,
    "shelf": _parse_shelf_hits,
}


def filter_provider_searches(responses: DataFrame, *providers: str) -> DataFrame:
    """Return the given providers' search responses, with the provider name in ``source``."""
    searches = filter_by_kind(responses, *(f"{name}_search" for name in providers))
    return searches.withColumn("source", substring_index("response_kind", "_", 1))


def extract_provider_candidates(responses: DataFrame, *providers: str) -> DataFrame:
    """Explode the providers' searches to one row per hit, with ``hit_no`` and the hit fields, in a single scan."""
    embedded_json = when(
        col("source") == "portal", extract_embedded_json("payload", PORTAL_VARIABLE)
    )
    parsed = parse_documents(
        filter_provider_searches(responses, *providers),
        RESULTS_SCHEMA,
        embedded_json.otherwise(col("payload")),
    )
    hit_arrays = (
        when(col("source") == name, PROVIDER_PARSERS[name](col("document")))
        for name in providers
    )
    hits = explode_with_position(parsed, coalesce(*hit_arrays), "hit_no", "hit")
    return hits.select("*", "hit.*").drop("payload", "is_json", "document", "hit")


def with_work_description(responses: DataFrame) -> DataFrame:
    """Add ``work_description`` from shelf work records, where it is a string or an object with a ``value``."""
    work_payload = when(col("response_kind") == "shelf_work", col("payload"))
    description = coalesce(
        *(
            cast_variant("document.description", "string", path)
            for path in ("$", "$.value")
        )
    )
    parsed = parse_documents(responses, "struct<description: variant>", work_payload)
    return parsed.select(
        *responses.columns, empty_to_null(description).alias("work_description")
    )


def portal_search_hits(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the first six hits from the JSON embedded in each stored portal search page."""
    hits = extract_provider_candidates(
        read_successful_responses(spark, source), "portal"
    )
    return hits.select(
        "response_id", "hit_no", "title", "authors", "cover_url", "detail_url"
    )


def provider_hits(spark: SparkSession, source: Folders) -> DataFrame:
    """Return volumes and shelf hits in a common schema, joining shelf descriptions from work records."""
    responses = read_successful_responses(spark, source)
    works = with_work_description(filter_by_kind(responses, "shelf_work")).select(
        "response_id",
        col("url").alias("detail_url"),
        col("work_description").alias("detail"),
    )
    details = get_latest_responses(works, ["detail_url"]).drop("response_id")
    hits = lookup_join(
        extract_provider_candidates(responses, "volumes", "shelf"),
        details,
        ["detail_url"],
    )
    description = coalesce("description", "detail").alias("description")
    return hits.select(
        "response_id", "hit_no", "title", "authors", description, "cover_url"
    )
