"""Extract fields from stored HTML pages. Truncated pages and unexpected layouts yield nulls."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.categories import derive_tier
from tallyloom.functions.markup import (
    between,
    decode_entities,
    html_to_text,
    replace_tags,
)
from tallyloom.functions.text import (
    WHITESPACE_PATTERN,
    extract_all_matches,
    empty_to_null,
    null_to_empty,
    extract_first_match,
    truncate_text,
    strip,
    normalize_whitespace,
)
from tallyloom.functions.urls import decode_component
from tallyloom.operators.skew import spread
from tallyloom.plans.enrichment.responses import (
    QUERY_COLUMNS,
    filter_by_kind,
    read_successful_responses,
)
from tallyloom.sources.tables import Folders, read_table

SNIPPET_LENGTH = 300

# Short paragraphs, attributions and bracketed headings are excluded from descriptions.
MIN_PARAGRAPH_LENGTH = 5
NON_PROSE_PATTERN = "^(--|【)"
MAX_PARAGRAPHS = 5


class PageLayout(NamedTuple):
    """Regex patterns for parsing a site's pages. The defaults match the book portal."""

    # Book fields on a detail page.
    title: str = r'<span property="v:itemreviewed">([^<]+)</span>'
    info_block: str = "(?i)" + between('<div id="info"[^>]*>', "</div>")
    author_link: str = (
        rf'(?i)<a{WHITESPACE_PATTERN}[^>]*href="/author/[^"]*"[^>]*>([^<]+)</a>'
    )
    intro_block: str = between('<div class="intro">', "</div>")
    paragraph: str = "(?i)" + between("<p>", "</p>")
    cover_link: str = (
        r'(?is)<div id="mainpic"[^>]*>.*?<a class="nbg"[^>]*href="([^"]+)"'
    )
    sharing_text: str = (
        rf"""(?i)<meta{WHITESPACE_PATTERN}[^>]*(?:property|name)=["']og:description["']"""
        r"""[^>]*content=["']([^"']*)["'][^>]*>"""
    )
    # Links on a search page: redirects, detail pages (plain or percent-encoded) and images.
    redirect_link: str = r'href="https://www\.portal\.example/link2/\?url=([^&"]+)'
    detail_link: str = r"(https?://book\.portal\.example/subject/\d+/)"
    encoded_subject: str = r"%2Fsubject%2F(\d+)%2F"
    detail_prefix: str = "https://book.portal.example/subject/"
    image_link: str = (
        r"(https?://img\d+\.portal\.example/view/subject/[lms]/public/[a-zA-Z0-9]+\.(?:jpg|png|webp))"
    )


PORTAL_LAYOUT = PageLayout()


def html_to_snippet(html: ColumnOrName) -> Column:
    """Convert HTML to plain text truncated to ``SNIPPET_LENGTH``, or null if the result is empty."""
    return empty_to_null(truncate_text(html_to_text(html), SNIPPET_LENGTH))


def page_snippets(
    spark: SparkSession, source: Folders, max_length: int = SNIPPET_LENGTH
) -> DataFrame:
    """Convert each stored web page to plain text, then truncate it to ``max_length`` characters."""
    pages = spread(read_table(spark, source, "pages"), "page_id")
    return pages.withColumn("text", html_to_text(null_to_empty("html"))).select(
        "page_id",
        truncate_text("text", max_length).alias("snippet"),
        (length("text") > max_length).alias("was_cut"),
    )


def extract_intro_html(
    page: ColumnOrName, layout: PageLayout = PORTAL_LAYOUT
) -> Column:
    """Extract a detail page's intro block. If there are several, use the second, as the first is a teaser."""
    return try_element_at(
        F.slice(extract_all_matches(page, layout.intro_block), 1, 2), lit(-1)
    )


def sharing_text(page: ColumnOrName, layout: PageLayout = PORTAL_LAYOUT) -> Column:
    """Extract a detail page's Open Graph description, with entities decoded and no truncation."""
    return empty_to_null(
        strip(decode_entities(regexp_extract(page, layout.sharing_text, 1)))
    )


def extract_page_descriptions(
    responses: DataFrame, layout: PageLayout = PORTAL_LAYOUT
) -> DataFrame:
    """Extract a short ``description`` from each detail page and record its source element in ``found_in``."""
    candidates = {
        "intro": html_to_snippet(extract_intro_html("payload", layout)),
        "meta": sharing_text("payload", layout),
    }
    found_in = derive_tier({name: isnotnull(name) for name in candidates})
    return (
        filter_by_kind(responses, "portal_page")
        .withColumns(candidates)
        .select(
            "response_id",
            "url",
            coalesce(*candidates).alias("description"),
            found_in.alias("found_in"),
        )
    )


def portal_page_descriptions(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each stored detail page's cleaned intro, falling back to its Open Graph description."""
    return extract_page_descriptions(read_successful_responses(spark, source))


def _pick_longer(best: Column, text: Column) -> Column:
    return when(length(text) > length(best), text).otherwise(best)


def _is_prose(paragraph: Column) -> Column:
    return (length(paragraph) >= MIN_PARAGRAPH_LENGTH) & ~paragraph.rlike(
        NON_PROSE_PATTERN
    )


def extract_page_records(
    responses: DataFrame, layout: PageLayout = PORTAL_LAYOUT
) -> DataFrame:
    """Extract ``title``, ``author``, ``description`` and ``cover_url`` per detail page, without decoding entities."""
    info_block = regexp_extract("payload", layout.info_block, 1)
    authors = array_distinct(
        array_remove(
            transform(
                extract_all_matches(info_block, layout.author_link),
                normalize_whitespace,
            ),
            "",
        )
    )
    longest_intro = aggregate(
        extract_all_matches("payload", f"(?i){layout.intro_block}"),
        lit(""),
        _pick_longer,
    )
    html_paragraphs = extract_all_matches(longest_intro, layout.paragraph)
    paragraphs = transform(
        html_paragraphs, lambda html: normalize_whitespace(replace_tags(html))
    )
    first_paragraphs = F.slice(F.filter(paragraphs, _is_prose), 1, MAX_PARAGRAPHS)
    return filter_by_kind(responses, "portal_page").select(
        "response_id",
        "url",
        empty_to_null(
            normalize_whitespace(regexp_extract("payload", layout.title, 1))
        ).alias("title"),
        empty_to_null(array_join(authors, "、")).alias("author"),
        empty_to_null(array_join(first_paragraphs, "\n")).alias("description"),
        extract_first_match("payload", layout.cover_link).alias("cover_url"),
    )


def portal_page_records(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the title, authors, opening paragraphs and cover URL of each stored detail page."""
    return extract_page_records(read_successful_responses(spark, source)).drop("url")


def extract_page_links(
    responses: DataFrame, layout: PageLayout = PORTAL_LAYOUT
) -> DataFrame:
    """Extract the first redirect, detail page and image links from each search page.

    ``has_redirect`` indicates whether the page has a result link, and ``redirect_url`` is that link's target,
    or null if it cannot be decoded. ``detail_url`` is the first plain detail page link, falling back to a
    percent-encoded one. ``image_url`` is the first cover URL, rewritten to the large size.
    """
    subject_id = extract_first_match("payload", layout.encoded_subject)
    detail_url = coalesce(
        extract_first_match("payload", layout.detail_link),
        concat(lit(layout.detail_prefix), subject_id, lit("/")),
    )
    image_url = regexp_replace(
        extract_first_match("payload", layout.image_link), "/[ms]/public/", "/l/public/"
    )
    return (
        filter_by_kind(responses, "portal_search")
        .withColumn("target", extract_first_match("payload", layout.redirect_link))
        .select(
            "response_id",
            *QUERY_COLUMNS,
            isnotnull("target").alias("has_redirect"),
            decode_component("target").alias("redirect_url"),
            detail_url.alias("detail_url"),
            image_url.alias("image_url"),
        )
    )


def portal_search_links(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the first result link, detail page URL and large cover URL of each stored search page."""
    return extract_page_links(read_successful_responses(spark, source)).drop(
        *QUERY_COLUMNS
    )
