"""Quotas, vote counts and leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    lit,
    rank,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import divide_half_up
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import (
    collect_ordered_by_key,
    id_blocks,
    running_total,
)
from tallyloom.operators.skew import broadcast_if_small


def apply_quota(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Keep the first ``limit`` distinct rows per key and add the quota ``slot`` that each one uses.

    Rows that tie on ``order_col`` must be duplicates. This takes one shuffle, and Spark pushes the limit
    below it, so each task shuffles only the first few rows of a hot key, along with their duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    is_first_copy = row_number().over(window) == rank().over(window)
    return (
        df.withColumns(
            {"slot": dense_rank().over(window), "_is_first_copy": is_first_copy}
        )
        .filter((col("slot") <= limit) & col("_is_first_copy"))
        .drop("_is_first_copy")
    )


def remaining_quota(used: ColumnOrName, limit: int, clamp: bool = True) -> Column:
    """Return the remaining quota, clamped at 0. Without ``clamp``, it is negative if the quota is exceeded."""
    remaining = (limit - as_column(used)).cast("int")
    return greatest(remaining, lit(0)) if clamp else remaining


def with_quota_usage(
    holders: DataFrame,
    admitted: DataFrame,
    keys: Sequence[str],
    order_col: str,
    item_col: str,
    limit: int,
    clamp: bool = True,
) -> DataFrame:
    """Add ``used``, ``left`` and the ordered ``items`` to each quota holder, from ``apply_quota`` output."""
    return (
        holders.join(
            collect_ordered_by_key(admitted, keys, order_col, item_col, "items"),
            list(keys),
            "left",
        )
        .withColumn("items", coalesce("items", array()))
        .withColumns(
            {
                "used": size("items"),
                "left": remaining_quota(size("items"), limit, clamp),
            }
        )
    )


def count_votes(votes: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Count ``votes`` per key, including repeat votes."""
    return votes.groupBy(*keys).agg(count("*").alias("votes"))


def with_vote_totals(
    items: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``total_votes`` and ``top_votes``, the sum and maximum of ``counts`` per key, defaulting to 0."""
    totals = counts.groupBy(*keys).agg(
        F.sum("votes").alias("total_votes"), F.max("votes").alias("top_votes")
    )
    joined = lookup_join(items, broadcast_if_small(totals), keys, match_nulls=True)
    return joined.fillna(0, ["total_votes", "top_votes"])


def share_of_total(votes_col: str = "votes", total_col: str = "total_votes") -> Column:
    """Return an integer percentage, rounded half up, or 0 if the total is 0. Shares may not sum to 100."""
    return zeroifnull(divide_half_up(col(votes_col) * 100, col(total_col))).cast("int")


def is_leader() -> Column:
    """Return whether a ``with_vote_totals`` row has the highest vote count (ties included) and at least one vote."""
    return (col("votes") == col("top_votes")) & (col("votes") > 0)


def find_leaders(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the items with the most votes per key, including ties, without ranking the rest."""
    return with_vote_totals(counts, counts, keys).filter(is_leader())


def build_leaderboard(
    items: DataFrame, keys: Sequence[str], tiebreak_col: str, num_badges: int
) -> DataFrame:
    """Rank items by ``votes``, then by the unique integer ``tiebreak_col``, adding ``place`` and ``badge``.

    The top ``num_badges`` items earn a badge if they have votes. Ranking is done in blocks, even within the
    large group of items tied at 0 votes.
    """
    negated_votes = -col("votes")
    standings = items.withColumn("_standing", struct(negated_votes, tiebreak_col))
    blocks = [negated_votes, *id_blocks(items, tiebreak_col)]
    ranked = running_total(standings, "place", "_standing", keys, blocks=blocks).drop(
        "_standing"
    )
    earns_badge = (col("place") <= num_badges) & (col("votes") > 0)
    return ranked.withColumn("badge", when(earns_badge, col("place").cast("int")))
