"""Merge search hits from multiple providers into one description and one cover per book."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    exists,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyloom.functions.text import strip
from tallyloom.operators.enrich import (
    select_best_candidate,
    filter_matching_candidates,
    merge_sources,
    with_query_keys,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import collect_in_order
from tallyloom.operators.skew import broadcast_if_small
from tallyloom.plans.catalog.matching import find_in_catalog
from tallyloom.plans.catalog.requests import FETCHABLE_FIELDS
from tallyloom.plans.enrichment.covers import build_asset_manifest
from tallyloom.plans.enrichment.hits import (
    PROVIDER_PARSERS,
    extract_provider_candidates,
    filter_provider_searches,
    with_work_description,
)
from tallyloom.plans.enrichment.pages import (
    extract_intro_html,
    sharing_text,
    html_to_snippet,
)
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    filter_by_kind,
    read_successful_responses,
)
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders, read_table

LOCAL_SOURCE = "local"
BOOK_KEYS = ["title", "author"]


def _rename_query_columns(responses: DataFrame) -> DataFrame:
    return responses.withColumnsRenamed(
        dict(zip(QUERY_COLUMNS, BOOK_KEYS, strict=True))
    )


def _extract_detail_descriptions(responses: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the cleaned description, as ``detail``, from the latest page or work record each hit links to.

    Response IDs are selected first, without payloads, so only the required payloads are parsed.
    """
    is_page = col("response_kind") == "portal_page"
    join_keys = ["source", "detail_url"]
    detail_responses = filter_by_kind(
        responses, "portal_page", "shelf_work"
    ).withColumns(
        {"source": when(is_page, "portal").otherwise("shelf"), "detail_url": col("url")}
    )
    latest_ids = detail_responses.groupBy(*join_keys).agg(
        F.max("response_id").alias("response_id")
    )
    required_ids = latest_ids.join(
        hits.select(*join_keys).distinct(), join_keys
    ).select("response_id")
    details = with_work_description(
        detail_responses.join(
            broadcast_if_small(required_ids), "response_id", "left_semi"
        )
    )
    markup = when(is_page, extract_intro_html("payload")).otherwise(
        col("work_description")
    )
    return details.select(
        *join_keys,
        coalesce(html_to_snippet(markup), when(is_page, sharing_text("payload"))).alias(
            "detail"
        ),
    )


def select_best_matches(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Select the best hit per search, filling missing descriptions from the detail pages in ``responses``.

    Portal hits must have a cover, and their detail page is used only if the match confidence is above low.
    """
    is_portal = col("source") == "portal"
    hits = extract_provider_candidates(
        with_query_keys(searches, *QUERY_COLUMNS), *PROVIDER_PARSERS
    )
    matches = filter_matching_candidates(
        hits.filter(~is_portal | isnotnull("cover_url"))
    )
    cleaned = materialize(
        matches.withColumn("description", html_to_snippet("description"))
    )
    trusted_detail = when(~is_portal | (col("confidence") != "low"), col("detail"))
    enriched = lookup_join(
        cleaned,
        _extract_detail_descriptions(responses, cleaned),
        ["source", "detail_url"],
    ).withColumn("description", coalesce("description", trusted_detail))
    return select_best_candidate(enriched, ["response_id"], "hit_no", FETCHABLE_FIELDS)


def best_metadata_matches(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the best hit of each stored search, ranked by match quality and metadata completeness."""
    responses = read_successful_responses(spark, source)
    best_matches = select_best_matches(
        filter_provider_searches(responses, *PROVIDER_PARSERS), responses
    )
    return best_matches.select(
        "response_id",
        "source",
        "hit_no",
        "confidence",
        "score_tenths",
        *FETCHABLE_FIELDS,
    )


def _collect_provider_offers(
    target_books: DataFrame, responses: DataFrame
) -> DataFrame:
    """Collect the best hit of each provider's latest search into ``offers`` per book, in priority order.

    Response IDs are selected first, without payloads, so only the required payloads are parsed.
    """
    searches = filter_provider_searches(responses, *PROVIDER_PARSERS)
    latest_searches = (
        _rename_query_columns(searches)
        .groupBy("source", *BOOK_KEYS)
        .agg(F.max("response_id").alias("response_id"))
        .join(target_books, BOOK_KEYS)
    )
    best_matches = select_best_matches(
        searches.join(latest_searches, "response_id", "left_semi"), responses
    )
    offer = struct("source", "confidence", *FETCHABLE_FIELDS)
    offers = (
        best_matches.withColumn(
            "priority", array_position(lit(list(PROVIDER_PARSERS)), col("source"))
        )
        .groupBy(*QUERY_COLUMNS)
        .agg(collect_in_order(offer, "priority").alias("offers"))
    )
    return _rename_query_columns(offers)


def _with_local_offer(with_offers: DataFrame, books: DataFrame) -> DataFrame:
    """Append each book's matching catalog entry, if any, to the providers' ``offers``."""
    fields = (f"found.{name}" for name in FETCHABLE_FIELDS)
    local_offer = struct(
        lit(LOCAL_SOURCE).alias("source"), col("tier").alias("confidence"), *fields
    )
    offers = array_append(
        coalesce("offers", array()), when(isnotnull("tier"), local_offer)
    )
    return find_in_catalog(with_offers, books).withColumn(
        "offers", array_compact(offers)
    )


def _is_low_confidence(offer: Column) -> Column:
    """Check whether the author is unconfirmed and the match is either on a partial title or a local one."""
    is_local_title_match = (offer["source"] == LOCAL_SOURCE) & (
        offer["confidence"] == "medium"
    )
    return (offer["confidence"] == "low") | is_local_title_match


def merge_metadata(
    target_books: DataFrame, books: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return a description and cover for each distinct trimmed ``title`` and ``author`` in ``target_books``.

    Providers are used in priority order, with the catalog as the last fallback. If a cover was downloaded
    and stored, its stored path replaces the URL.
    """
    target_books = (
        target_books.select(*(strip(name).alias(name) for name in BOOK_KEYS))
        .filter((col("title") != "") & (col("author") != ""))
        .distinct()
    )
    with_offers = target_books.join(
        materialize(_collect_provider_offers(target_books, responses)),
        BOOK_KEYS,
        "left",
    )
    merged = merge_sources(
        _with_local_offer(with_offers, books), "offers", FETCHABLE_FIELDS
    )
    downloads = _rename_query_columns(
        build_asset_manifest(responses)
    ).withColumnRenamed("url", "cover_url")
    return merged.join(downloads, [*BOOK_KEYS, "cover_url"], "left").select(
        *BOOK_KEYS,
        "description",
        coalesce("stored_path", "cover_url").alias("cover_url"),
        "sources",
        "confidence",
        exists("offers", _is_low_confidence).alias("needs_review"),
    )


def merged_book_metadata(spark: SparkSession, source: Folders) -> DataFrame:
    """Return one description and cover per existing or requested book, with sources and confidence."""
    books = read_table(spark, source, "books")
    add_requests = read_table(spark, source, "book_requests").filter(
        col("request_kind") == "add"
    )
    target_books = books.select(*BOOK_KEYS).unionByName(add_requests.select(*BOOK_KEYS))
    return merge_metadata(target_books, books, read_successful_responses(spark, source))
