"""Assign sequential ids that follow the highest id currently in use, so a deleted id can be reused.

Each addition increments the maximum serial number, and only deleting that maximum decreases it. If the total
decrease is ``n``, a deletion more than ``n`` below the maximum computed without decreases has no effect. This
prunes most deletions, which tightens the bound on the total decrease, which prunes more. The few that remain
are processed sequentially, and a running total of increments and decreases numbers the additions.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnull, lit, when, zeroifnull

from tallyloom.functions.text import extract_first_match
from tallyloom.operators.ordering import running_total
from tallyloom.session import GROUP_ROWS_CONF, get_limit, save_step
from tallyloom.tasks.serials import find_max_serial_decreases


def _filter_reachable_deletions(deletions: DataFrame, max_gaps: int) -> DataFrame:
    """Prune deletions whose ``depth`` exceeds the largest possible decrease: ``max_gaps`` plus 1 per deletion."""
    count = deletions.count()
    while count > get_limit(deletions, GROUP_ROWS_CONF):
        deletions = deletions.filter(col("depth") <= max_gaps + count)
        previous_count = count
        if 2 * (count := deletions.count()) > previous_count:
            break
    return deletions


def assign_sequential_ids(
    existing: DataFrame,
    additions: DataFrame,
    deletions: DataFrame,
    order_col: str,
    id_col: str,
    prefix: str,
) -> DataFrame:
    """Return each addition's ``order_col`` and, in ``id_col``, the id after the highest in use at that point.

    Ids are strings such as ``book-007``; ids in other formats are ignored. ``order_col`` must be unique across
    additions and deletions. Deleting an id that is not in use is a no-op.
    """

    def format_id(value: Column) -> Column:
        return format_string("%s%03d", lit(prefix), value)

    number = (
        extract_first_match(id_col, rf"\A{re.escape(prefix)}([0-9]{{1,18}})\z")
        .cast("bigint")
        .alias("number")
    )
    increments = additions.select(col(order_col).alias("at"), lit(1).alias("step"))
    deletions = deletions.select(
        col(order_col).alias("at"), lit(0).alias("step"), id_col, number
    )
    first_deletions = deletions.groupBy(id_col).agg(F.min("at").alias("gone_at"))
    freed_at = when(F.count("gone_at") == F.count("*"), F.max("gone_at")).alias(
        "freed_at"
    )
    initial = save_step(
        existing.select(id_col, number)
        .join(first_deletions, id_col, "left")
        .groupBy("number")
        .agg(freed_at)
    )
    never_freed = when(isnull("freed_at"), col("number"))
    initial_max, floor = initial.agg(
        zeroifnull(F.max("number")), zeroifnull(F.max(never_freed))
    ).first()

    initial, deletions = (
        df.filter(col("number") > floor) for df in (initial, deletions)
    )
    deltas = increments
    if not deletions.isEmpty():
        cumulative = running_total(
            increments.unionByName(deletions, True), "additions", "at", weight="step"
        )
        candidates = cumulative.withColumn(
            "depth", initial_max + col("additions") - col("number")
        ).filter("depth >= 0")
        frees_initial = initial.select(
            col("freed_at").alias("at"), lit(True).alias("frees_initial")
        )
        decreases = (
            _filter_reachable_deletions(save_step(candidates), initial_max - floor)
            .join(frees_initial, "at", "left")
            .withColumn("frees_added", col(id_col) == format_id(col("number")))
            .unionByName(initial.select("number"), allowMissingColumns=True)
            .repartition(1)
            .sortWithinPartitions("at", "number")
            .mapInArrow(
                partial(find_max_serial_decreases, floor=floor),
                "at bigint, step bigint",
            )
        )
        deltas = increments.union(save_step(decreases))
    numbered = running_total(deltas, "height", "at", weight="step").filter("step > 0")
    return numbered.select(
        col("at").alias(order_col), format_id(initial_max + col("height")).alias(id_col)
    )
