"""Inserts, updates and deletes on keyed tables. Each operator returns a new snapshot without modifying its input."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.categories import derive_tier
from tallyloom.functions.text import empty_to_null, extract_first_match
from tallyloom.operators.joins import lookup_join, anti_join
from tallyloom.operators.ordering import running_total


def highest(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the maximum of ``column`` in ``df``, or 0 if there is none, as a scalar subquery."""
    return df.agg(zeroifnull(F.max(as_column(column).cast("bigint")))).scalar()


def assign_ids(
    existing: DataFrame,
    new_rows: DataFrame,
    order: str,
    id_column: str,
    prefix: str = "",
) -> DataFrame:
    """Number new rows from 1 in ``serial`` and assign sequential ids after the maximum id in ``existing``.

    With a prefix, ids are strings such as ``book-007``, and existing ids in other formats are ignored.
    """
    numbered = running_total(new_rows, "serial", order)
    if not prefix:
        return numbered.withColumn(
            id_column, highest(existing, id_column) + col("serial")
        )
    max_id = highest(
        existing,
        extract_first_match(id_column, rf"\A{re.escape(prefix)}([0-9]{{1,18}})\z"),
    )
    return numbered.withColumn(
        id_column, format_string("%s%03d", lit(prefix), max_id + col("serial"))
    )


def latest_value_aggs(fields: Sequence[str], order: str) -> list[Column]:
    """Build aggregates that reduce a key's changes to ``new_<field>``, the latest non-null value of each field.

    Out-of-order and duplicate changes do not affect the result.
    """
    return [
        max_by(name, when(isnotnull(name), col(order))).alias(f"new_{name}")
        for name in fields
    ]


def upsert_patch(
    target: DataFrame,
    patches: DataFrame,
    key: str,
    fields: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Update fields with the non-null ``new_<field>`` values from ``patches``, which has one row per key.

    Other columns of ``patches`` are added. ``how`` is ``left`` to keep unpatched rows, ``inner`` to return
    only patched rows, or ``full`` to also insert rows for new keys.
    """
    return (
        target.join(patches, key, how)
        .withColumns({field: coalesce(f"new_{field}", field) for field in fields})
        .drop(*(f"new_{field}" for field in fields))
    )


def cascade_delete(
    deleted: DataFrame, key: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Return each table without the rows that reference a deleted key."""
    deleted_keys = deleted.select(key).distinct()
    return {
        name: anti_join(table, deleted_keys, [key]) for name, table in tables.items()
    }


def fill_missing_fields(
    records: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    fallbacks: Mapping[str, Column],
) -> DataFrame:
    """Fill each null or empty field from the matching row of ``lookup_df``, or else with its fallback.

    ``<field>_from`` records the source: ``supplied``, ``fetched`` or ``fallback``. Other columns of
    ``lookup_df`` are added.
    """
    aliases = {field: f"_found_{field}" for field in fallbacks}
    filled_cols = {}
    for field, fallback in fallbacks.items():
        supplied = empty_to_null(field)
        fetched = empty_to_null(aliases[field])
        filled_cols[field] = coalesce(supplied, fetched, fallback)
        filled_cols[f"{field}_from"] = derive_tier(
            {"supplied": supplied.isNotNull(), "fetched": fetched.isNotNull()},
            "fallback",
        )
    joined = lookup_join(records, lookup_df.withColumnsRenamed(aliases), keys)
    return joined.withColumns(filled_cols).drop(*aliases.values())


def replace_placeholders(
    records: DataFrame, field: str, source_col: str, is_placeholder: Column
) -> DataFrame:
    """Replace placeholders in ``field`` with the value of ``source_col`` and record the result in ``outcome``.

    The outcome is ``skipped`` (no placeholder), ``not_found``, ``unchanged`` or ``updated``.
    """
    outcomes = {
        "skipped": ~is_placeholder.eqNullSafe(True),
        "not_found": isnull(source_col),
        "unchanged": col(source_col) == col(field),
    }
    classified = records.withColumn("outcome", derive_tier(outcomes, "updated"))
    return classified.withColumn(
        field, coalesce(when(col("outcome") == "updated", col(source_col)), field)
    )
