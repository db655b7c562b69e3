"""First-come, first-served allocation across several unique columns, such as a username and an email.

A claim is granted unless an earlier granted claim holds one of its values. Rejected claims block nothing,
so a decision can depend on an arbitrarily long chain of earlier claims. Most claims are the earliest for all
their values, or conflict with one that is, and are resolved by joins. Each later pass range-partitions the
pending claims and scans the partitions in parallel, resolving every claim that does not depend on an earlier
partition. The first partition is always fully resolved, so the loop terminates without an iteration limit.

Conflict chains that span many partitions would need one pass per partition. While many claims are pending,
passes therefore rotate through two other strategies: range summaries, which resolve any narrow conflict graph
in one pass, and pointer jumping, which resolves trees of single conflicts in a logarithmic number of steps.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tallyloom.functions import all_of
from tallyloom.functions.categories import derive_tier
from tallyloom.operators.claim_summaries import resolve_claims_by_summaries
from tallyloom.operators.joins import lookup_join, semi_join, with_match_flag, anti_join
from tallyloom.operators.ordering import first_n_per_key, collect_ordered_by_key
from tallyloom.session import materialize, save_step
from tallyloom.tasks.claims import resolve_claims

log = logging.getLogger(__name__)

CHUNK_ROWS = 1_000_000
# Approximate cost of summaries and pointer jumping, measured in plain range passes.
MIN_RANGES_FOR_SUMMARIES = 2
MIN_RANGES_FOR_POINTER_JUMPING = 8


def _encode_by_first_claim(
    claims: DataFrame, order_col: str, unique_cols: Sequence[str]
) -> DataFrame:
    """Replace each value with the ID of the earliest claim to it."""
    encoded = claims
    for column in unique_cols:
        first_claims = claims.groupBy(column).agg(F.min(order_col).alias("_first"))
        encoded = (
            lookup_join(encoded, first_claims, [column], "inner")
            .withColumn(column, col("_first"))
            .drop("_first")
        )
    return encoded


def _resolve_within_ranges(
    claims: DataFrame,
    order_col: str,
    unique_cols: Sequence[str],
    chunk_rows: int,
    num_ranges: int,
) -> DataFrame:
    """Add ``granted``, which is null where the decision depends on an earlier range partition."""
    encoded = _encode_by_first_claim(claims, order_col, unique_cols)
    partitioned = encoded.repartitionByRange(num_ranges, order_col)
    schema = ", ".join(
        [*(f"{name} bigint" for name in (order_col, *unique_cols)), "granted boolean"]
    )
    return partitioned.sortWithinPartitions(order_col).mapInArrow(
        partial(resolve_claims, chunk_rows=chunk_rows), schema
    )


def _with_conflicts(
    claims: DataFrame, order_col: str, unique_cols: Sequence[str]
) -> DataFrame:
    """Add ``rivals``, the earlier conflicting claims. Two per value are enough to distinguish one from many."""
    claimant_cols = {column: f"_claimants_of_{column}" for column in unique_cols}
    joined = claims
    for column, name in claimant_cols.items():
        earliest = collect_ordered_by_key(
            first_n_per_key(claims, [column], [order_col], 2),
            [column],
            order_col,
            order_col,
            name,
        )
        joined = lookup_join(joined, earliest, [column], "inner")
    conflicts = F.filter(
        concat(*claimant_cols.values()), lambda claim_id: claim_id < col(order_col)
    )
    return joined.select(*claims.columns, array_distinct(conflicts).alias("rivals"))


def _resolve_conflict_chains(
    claims: DataFrame, order_col: str, unique_cols: Sequence[str]
) -> DataFrame:
    """Add ``granted``, which is null unless a chain of single conflicts leads to a conflict-free claim.

    A claim with exactly one conflict gets the opposite decision to that claim. ``follows`` points to an
    ancestor and ``opposed`` records whether their decisions differ. Each iteration replaces the pointer
    with the ancestor's own pointer (pointer jumping).
    """
    has_one_conflict = size("rivals") == 1
    pointers = _with_conflicts(claims, order_col, unique_cols).select(
        *claims.columns,
        when(size("rivals") == 0, True).alias("root_granted"),
        when(has_one_conflict, get("rivals", 0)).alias("follows"),
        has_one_conflict.alias("opposed"),
    )
    checkpoint = None
    while (
        not (pointers := save_step(pointers, replaces=checkpoint))
        .filter(isnotnull("follows"))
        .isEmpty()
    ):
        checkpoint = pointers
        pointer = struct("root_granted", "follows", "opposed")
        ancestors = pointers.select(
            col(order_col).alias("follows"), pointer.alias("ahead")
        )
        pointers = lookup_join(pointers, ancestors, ["follows"]).select(
            *claims.columns,
            coalesce("root_granted", "ahead.root_granted").alias("root_granted"),
            "ahead.follows",
            (col("opposed") != col("ahead.opposed").eqNullSafe(True)).alias("opposed"),
        )
    return pointers.select(
        *claims.columns, (col("root_granted") != col("opposed")).alias("granted")
    )


def get_granted_claims(
    claims: DataFrame,
    order_col: str,
    unique_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the ``order_col`` of each granted claim.

    ``order_col`` must be a unique ``bigint``, and ``unique_cols`` must not contain nulls.
    """
    is_earliest = all_of(col(column) == col(order_col) for column in unique_cols)
    encoded = _encode_by_first_claim(
        claims.select(order_col, *unique_cols), order_col, unique_cols
    )
    decisions = encoded.withColumn("granted", when(is_earliest, True))
    granted_dfs = []
    strategies = cycle(["summaries", "jumping", "ranges"])
    checkpoint = None
    while True:
        decisions = materialize(decisions)
        granted_dfs.append(decisions.filter(col("granted")))
        pending = decisions.filter(isnull("granted")).drop("granted")
        for column in unique_cols:
            pending = anti_join(pending, granted_dfs[-1], [column])
        checkpoint = pending = save_step(pending, replaces=checkpoint)
        if not (num_ranges := math.ceil(pending.count() / chunk_rows)):
            return reduce(DataFrame.unionByName, granted_dfs).select(order_col)
        log.info(
            "Pass %d leaves %d ranges of claims open", len(granted_dfs), num_ranges
        )
        strategy = next(strategies)
        if strategy == "summaries" and num_ranges > MIN_RANGES_FOR_SUMMARIES:
            encoded = _encode_by_first_claim(pending, order_col, unique_cols)
            decisions = resolve_claims_by_summaries(
                encoded, order_col, unique_cols, chunk_rows
            )
        elif strategy == "jumping" and num_ranges > MIN_RANGES_FOR_POINTER_JUMPING:
            decisions = _resolve_conflict_chains(pending, order_col, unique_cols)
        else:
            decisions = _resolve_within_ranges(
                pending, order_col, unique_cols, chunk_rows, num_ranges
            )


def check_unique_constraints(
    existing: DataFrame,
    incoming: DataFrame,
    order_col: str,
    error_codes: Mapping[str, str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``clash`` to the incoming rows, processed in ``order_col`` order. It is null for insertable rows.

    ``error_codes`` maps each unique column to the code reported when an existing row or an earlier inserted
    row has the same value. The first applicable code is used.
    """
    checked = incoming
    for column in error_codes:
        checked = with_match_flag(
            checked, existing.select(column).distinct(), [column], f"_has_{column}"
        )
    checked = materialize(checked)

    candidates = checked.filter(
        all_of(~col(f"_has_{column}") for column in error_codes)
    )
    inserted = semi_join(
        candidates,
        get_granted_claims(candidates, order_col, list(error_codes), chunk_rows),
        [order_col],
    )
    violations = {}
    for column, code in error_codes.items():
        checked = lookup_join(
            checked,
            inserted.select(column, col(order_col).alias(f"_took_{column}")),
            [column],
        )
        violations[code] = col(f"_has_{column}") | (
            col(f"_took_{column}") < col(order_col)
        )
    return checked.select(*incoming.columns, derive_tier(violations).alias("clash"))
