"""Record enrichment: match, rank and merge candidates from multiple sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    isnotnull,
    nullifzero,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions.categories import derive_tier, map_values
from tallyloom.functions.matching import (
    CONFIDENCE_RANKS,
    build_author_keys,
    authors_match,
    keys_overlap,
    match_confidence,
    build_match_key,
)
from tallyloom.operators.ordering import first_n_per_key

TENTHS_PER_RANK = 10
TENTHS_PER_FIELD = 2


def with_query_keys(queries: DataFrame, title_col: str, author_col: str) -> DataFrame:
    """Add ``sought``, a struct of the query's match keys. Call this before expanding a query into many rows."""
    keys = struct(
        build_match_key(title_col).alias("title"),
        build_match_key(author_col).alias("author"),
        build_author_keys(author_col).alias("names"),
    )
    return queries.withColumn("sought", keys)


def filter_matching_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose ``title`` matches ``sought``, adding a ``confidence`` that also uses ``authors``."""
    is_exact = col("_title") == col("sought.title")
    return (
        candidates.withColumn("_title", build_match_key("title"))
        .filter(keys_overlap("_title", "sought.title"))
        .withColumn("_authors", build_match_key("authors"))
        .withColumn(
            "_same_author", authors_match("sought.author", "sought.names", "_authors")
        )
        .withColumn("confidence", match_confidence(is_exact, col("_same_author")))
        .drop("sought", "_title", "_authors", "_same_author")
    )


def select_best_candidate(
    candidates: DataFrame, keys: Sequence[str], order_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return each key's top-scoring candidate with at least one non-null field. Ties go to the earliest.

    ``score_tenths`` is 10, 20 or 30 depending on confidence, plus 2 for each non-null field.
    """
    non_null_count = sum(isnotnull(field).cast("int") for field in fields)
    score = (
        map_values("confidence", CONFIDENCE_RANKS) * TENTHS_PER_RANK
        + non_null_count * TENTHS_PER_FIELD
    )
    scored = candidates.filter(non_null_count > 0).withColumn("score_tenths", score)
    return first_n_per_key(scored, keys, [desc("score_tenths"), order_col])


def _first_offer_position(candidates_col: str, field: str) -> Column:
    """Return the 1-based position of the first candidate with a non-empty ``field``, or null if none has one."""
    has_field = transform(candidates_col, lambda candidate: candidate[field] != "")
    return nullifzero(array_position(has_field, True)).cast("int")


def merge_sources(
    records: DataFrame, candidates_col: str, fields: Sequence[str]
) -> DataFrame:
    """Take each field from the first candidate that has it, stopping once all fields are filled.

    ``candidates_col`` is a priority-ordered array of structs with ``source``, ``confidence`` and the fields.
    It is truncated to the candidates read. Adds the fields and those candidates' ``sources`` and highest
    ``confidence``.
    """
    position_cols = {field: f"_place_of_{field}" for field in fields}
    last_needed = array_max(
        array(
            *(
                coalesce(position, size(candidates_col))
                for position in position_cols.values()
            )
        )
    )
    levels_desc = sorted(CONFIDENCE_RANKS, key=CONFIDENCE_RANKS.get, reverse=True)
    has_level = {
        level: array_contains(f"{candidates_col}.confidence", level)
        for level in levels_desc
    }
    return (
        records.withColumns(
            {
                position: _first_offer_position(candidates_col, field)
                for field, position in position_cols.items()
            }
        )
        .withColumn(candidates_col, F.slice(candidates_col, 1, last_needed))
        .withColumns(
            {
                **{
                    field: try_element_at(candidates_col, position)[field]
                    for field, position in position_cols.items()
                },
                "sources": when(
                    size(candidates_col) > 0,
                    array_join(f"{candidates_col}.source", "+"),
                ),
                "confidence": derive_tier(has_level, "none"),
            }
        )
        .drop(*position_cols.values())
    )
