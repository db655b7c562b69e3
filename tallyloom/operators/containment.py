"""Substring containment joins, implemented with equi-joins only.

If a needle occurs in a haystack, its prefix (the anchor) occurs at the same position. Each haystack position
is therefore looked up in an anchor index, which gives the possible lengths of a needle starting there. Only
substrings of those lengths are then looked up among the needles. Both lookups have one row per join key, so
a common prefix never causes a cross product of needles and haystacks, and even the shortest matches are found.

Positions far outnumber texts, and almost none of them match. For large inputs, positions are first filtered
against the anchors' initial characters, using a lookup table whose size is bounded by the alphabet.

A short haystack is copied to each of its position rows. That would take quadratic space for a long haystack,
so its rows hold only a digest and a window of the surrounding text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    rpad,
    sequence,
    sha2,
    substr,
    when,
)

from tallyloom.functions.categories import derive_tier
from tallyloom.functions.matching import (
    build_author_keys,
    authors_match,
    match_confidence,
    build_match_key,
)
from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.operators.skew import fits_broadcast, salted_join, collect_if_small
from tallyloom.session import materialize

# Texts with more characters than this are treated as long.
LONG_TEXT_LENGTH = 128
# A needle's anchor uses the first of these lengths that fits. Longer anchors are more selective.
ANCHOR_LENGTHS = (LONG_TEXT_LENGTH, 8, 4, 2, 1)


def _text_join_key(text: Column) -> Column:
    """Return the text itself if short, otherwise a digest padded so it cannot collide with a short text."""
    return when(F.length(text) <= LONG_TEXT_LENGTH, text).otherwise(
        rpad(sha2(text, 256), LONG_TEXT_LENGTH + 1, ".")
    )


def _anchor_width(needle_col: str) -> Column:
    return derive_tier(
        {width: F.length(needle_col) >= width for width in ANCHOR_LENGTHS}
    )


def _build_anchor_index(needles: DataFrame) -> DataFrame:
    """Return each ``anchor`` with the distinct ``lengths`` of the needles that start with it."""
    anchor = F.left("text", _anchor_width("text")).alias("anchor")
    return needles.groupBy("on_left", anchor).agg(
        collect_set(F.length("text")).alias("lengths")
    )


def _build_initial_index(needles: DataFrame) -> DataFrame | None:
    """Return each ``initial`` character with its anchors' ``widths``, or None if too large to broadcast."""
    initial = F.left("text", lit(1)).alias("initial")
    widths = collect_set(_anchor_width("text"))
    return collect_if_small(
        needles.groupBy("on_left", initial).agg(widths.alias("widths"))
    )


def _explode_positions(texts: DataFrame, initial_index: DataFrame | None) -> DataFrame:
    """Explode each text, treated as a haystack, into one row per position and candidate ``anchor``.

    A position is a ``start`` within the ``window`` at some ``offset``. Windows overlap by half, so each
    contains every short needle that starts in its first half. A short haystack is its own window.
    Without ``initial_index``, every anchor width is tried at every position.
    """
    size = col("size")
    offset = col("offset")
    start = col("start")
    width = col("width")
    window = coalesce("window", "haystack")
    positions = (
        texts.withColumns(
            {"haystack": _text_join_key(col("text")), "size": F.length("text")}
        )
        .withColumn(
            "offset", explode(sequence(lit(0), size - 1, lit(LONG_TEXT_LENGTH)))
        )
        .withColumn(
            "window",
            when(
                size > LONG_TEXT_LENGTH,
                substr("text", offset + 1, lit(2 * LONG_TEXT_LENGTH)),
            ),
        )
        .select((~col("on_left")).alias("on_left"), "haystack", size, offset, "window")
        .withColumn(
            "start",
            explode(sequence(lit(1), least(size - offset, lit(LONG_TEXT_LENGTH)))),
        )
    )
    if initial_index is None:
        positions = positions.withColumn("widths", lit(list(ANCHOR_LENGTHS)))
    else:
        positions = positions.withColumn("initial", substr(window, start, lit(1)))
        positions = lookup_join(
            positions, broadcast(initial_index), ["initial", "on_left"]
        )
    return (
        positions.withColumn("width", explode(coalesce("widths", array())))
        .filter(offset + start + width - 1 <= size)
        .withColumn("anchor", substr(window, start, width))
    )


def _candidates(
    texts: DataFrame, long_texts: DataFrame, initial_index: DataFrame | None
) -> DataFrame:
    """Return, as ``text``, the substrings that match the anchor and length of a needle on the other side."""
    absolute_start = col("offset") + col("start")
    length = col("length")
    window_substring = substr(coalesce("window", "haystack"), "start", length)
    substring = when(length <= LONG_TEXT_LENGTH, window_substring).otherwise(
        substr("long_text", absolute_start, length)
    )
    # Spark estimates the exploded positions to be as small as the texts and might broadcast them in an inner join.
    # Use an outer join instead; unmatched positions have no lengths and are dropped by the explode.
    # The anchor is the first join key because sorting is only fast when the leading key is selective.
    spans = (
        lookup_join(
            _explode_positions(texts, initial_index),
            _build_anchor_index(texts),
            ["anchor", "on_left"],
        )
        .withColumn("length", explode(coalesce("lengths", array())))
        .filter(absolute_start + length - 1 <= col("size"))
    )
    return lookup_join(spans, long_texts, ["haystack"]).select(
        "on_left", "haystack", substring.alias("text")
    )


def find_containment_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct ``left``, ``right`` pairs of non-empty texts where one contains or equals the other.

    Each input must have one column. Both directions are searched together; ``on_left`` marks which side
    the needle comes from.
    """
    on_left, text = col("on_left"), col("text")
    left = left.toDF("text").withColumn("on_left", lit(True))
    right = right.toDF("text").withColumn("on_left", lit(False))
    all_texts = left.unionByName(right).filter(text != "")
    texts = all_texts.distinct()
    keyed_texts = texts.select(
        _text_join_key(text).alias("haystack"), text.alias("long_text")
    )
    long_texts = materialize(
        keyed_texts.filter(F.length("long_text") > LONG_TEXT_LENGTH).distinct()
    )
    long_texts = broadcast(long_texts) if fits_broadcast(long_texts) else long_texts

    # For small inputs the anchor index itself can be broadcast, so the initial index would only waste memory.
    initial_index = (
        None if fits_broadcast(all_texts) else _build_initial_index(all_texts)
    )
    matches = semi_join(
        _candidates(texts, long_texts, initial_index), texts, ["text", "on_left"]
    ).distinct()
    haystack = coalesce("long_text", "haystack")
    # Equal texts match in both directions; keep only one to avoid duplicates.
    pairs = lookup_join(matches, long_texts, ["haystack"]).filter(
        on_left | (text != haystack)
    )
    return pairs.select(
        when(on_left, text).otherwise(haystack).alias("left"),
        when(on_left, haystack).otherwise(text).alias("right"),
    )


def fuzzy_link(
    queries: DataFrame, query_id: str, catalog: DataFrame, catalog_id: str
) -> DataFrame:
    """Link each query record to all catalog rows whose ``title`` equals, contains or is contained in its own.

    Returns both IDs, ``title_match`` (``exact`` or ``partial``), ``author_match`` and ``confidence``.
    Each distinct title is matched once, regardless of how many rows share it.
    """
    query_keys = {
        "left": build_match_key("title"),
        "author": build_match_key("author"),
        "names": build_author_keys("author"),
    }
    queries = materialize(queries.withColumns(query_keys).select(query_id, *query_keys))
    catalog_keys = {
        "right": build_match_key("title"),
        "listed_author": build_match_key("author"),
    }
    catalog = materialize(
        catalog.withColumns(catalog_keys).select(catalog_id, *catalog_keys)
    )

    title_pairs = materialize(
        find_containment_pairs(queries.select("left"), catalog.select("right"))
    )
    links = salted_join(salted_join(queries, title_pairs, "left"), catalog, "right")
    is_exact = col("left") == col("right")
    return links.withColumn(
        "author_match", authors_match("author", "names", "listed_author")
    ).select(
        query_id,
        catalog_id,
        when(is_exact, "exact").otherwise("partial").alias("title_match"),
        "author_match",
        match_confidence(is_exact, col("author_match")).alias("confidence"),
    )
