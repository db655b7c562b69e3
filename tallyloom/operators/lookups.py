"""Lookups by alternate names rather than by primary key. All OR conditions are executed as equi-joins."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    count,
    explode,
    isnotnull,
    posexplode_outer,
    struct,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.categories import derive_tier
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import collect_in_order, first_n_per_key
from tallyloom.operators.skew import broadcast_if_small, salted_join


class MatchRule(NamedTuple):
    """A match condition: the probe's ``key`` equals any element of a lookup row's ``names`` array."""

    key: Column
    names: Column


def lookup_best_match(
    probes: DataFrame,
    lookup_df: DataFrame,
    rule: MatchRule,
    prefer: Column,
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the struct ``name`` with the ``columns`` of the first matching row ordered by ``prefer``, or null.

    The lookup table is deduplicated by name before the join, so a name shared by many rows causes no fan-out.
    """
    index = lookup_df.withColumn("_key", explode(rule.names)).filter(isnotnull("_key"))
    best_matches = first_n_per_key(index, ["_key"], [prefer]).select(
        "_key", struct(*columns).alias(name)
    )
    return lookup_join(
        probes.withColumn("_key", rule.key), best_matches, ["_key"]
    ).drop("_key")


def tiered_lookup(
    probes: DataFrame,
    lookup_df: DataFrame,
    tiers: Mapping[str, MatchRule],
    prefer: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Apply several match rules in priority order.

    Adds ``tier``, the name of the first rule that matches, and ``found``, a struct of the matched row's columns.
    """
    match_cols = {tier: f"_found_{tier}" for tier in tiers}
    for tier, rule in tiers.items():
        probes = lookup_best_match(
            probes, lookup_df, rule, prefer, columns, match_cols[tier]
        )
    first_tier = derive_tier(
        {tier: isnotnull(match_col) for tier, match_col in match_cols.items()}
    )
    result = probes.withColumns(
        {"tier": first_tier, "found": coalesce(*match_cols.values())}
    )
    return result.drop(*match_cols.values())


def join_on_any_name(
    entities: DataFrame, names: ColumnOrName, items: DataFrame, join_key: str
) -> DataFrame:
    """Join each entity to every item whose ``join_key`` is in the entity's ``names`` array, once per item."""
    exploded = entities.withColumn(join_key, explode(array_distinct(names)))
    return salted_join(
        exploded.dropna(subset=join_key), items.dropna(subset=join_key), join_key
    )


def resolve_array_refs(
    df: DataFrame, key: str, refs_col: str, dimension: DataFrame
) -> DataFrame:
    """Look up each element of the array ``refs_col`` in a two-column dimension table (unique key, value).

    Returns ``key``, ``resolved`` (the matched values, in order) and ``dangling`` (the unmatched count).
    """
    elements = df.select(key, posexplode_outer(refs_col).alias("_place", "_ref"))
    joined = lookup_join(
        elements, broadcast_if_small(dimension.toDF("_ref", "_target")), ["_ref"]
    )
    return joined.groupBy(key).agg(
        array_compact(collect_in_order("_target", "_place")).alias("resolved"),
        (count("_place") - count("_target")).cast("int").alias("dangling"),
    )
