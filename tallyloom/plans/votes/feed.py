"""Change feed for the vote counters, grouped by daily load.

A load is one day of the log. Each attempt is assigned to the day of the event-time high-water mark at its
arrival, so late-arriving votes never change an earlier load. A round closing is assigned to the load of the
attempt that triggers it, and a deletion to the day it was first requested.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tallyloom.functions.times import date_of
from tallyloom.operators.columns import stack
from tallyloom.operators.joins import semi_join, zero_fill_join
from tallyloom.operators.ordering import high_water_mark
from tallyloom.operators.ranking import count_votes
from tallyloom.operators.skew import broadcast_if_small
from tallyloom.plans.votes.ballots import CANDIDATE_KEYS, VOTE_QUOTA, Election
from tallyloom.plans.votes.ledger import (
    update_ledgers,
    sequence_closings,
    replay_election,
    add_vote_status,
)
from tallyloom.plans.votes.store import (
    ROUND_KEYS,
    LedgerVersions,
    VoteStore,
    is_accepted,
)
from tallyloom.session import create_constant_table, save_step
from tallyloom.sources.tables import Folders, read_table

CHANGE_TYPES = ("added", "removed", "archived")


def compute_counter_changes(
    decisions: DataFrame,
    deletions: DataFrame,
    closings: DataFrame,
    counters: DataFrame | None = None,
    last_load_date: date | None = None,
) -> DataFrame:
    """Compute the change feed rows for a log segment, starting from ``counters`` as of ``last_load_date``.

    All votes for a book in a round share the same status, so they are aggregated before the status lookup.
    """
    watermarked = high_water_mark(
        decisions.withColumn("day", unix_date(date_of("voted_at"))), "day", "attempt_id"
    )
    with_load_date = watermarked.withColumn(
        "load_date", greatest(date_from_unix_date("day"), lit(last_load_date))
    )
    accepted_book_id = when(is_accepted(), col("book_id")).alias("book_id")
    load_counts = save_step(
        with_load_date.groupBy("load_date", "round_no", accepted_book_id).agg(
            count("*").alias("votes"), F.min("attempt_id").alias("closed_before")
        )
    )
    round_starts = (
        load_counts.groupBy("round_no")
        .agg(F.min("closed_before"), F.min("load_date"))
        .drop("round_no")
    )
    closings = closings.join(
        round_starts.toDF("closed_before", "closed_on"), "closed_before", "left"
    )
    votes = load_counts.filter(isnotnull("book_id")).drop("closed_before")
    votes = (
        votes
        if counters is None
        else votes.unionByName(counters, allowMissingColumns=True)
    )

    end_date = when(col("fate") == "archived", col("closed_on")).otherwise(
        date_of("requested_at")
    )
    change_events = [
        {
            "change": when(isnotnull("load_date"), "added"),
            "load_date": col("load_date"),
        },
        {
            "change": col("fate"),
            "load_date": greatest(end_date, "load_date", lit(last_load_date)),
        },
    ]
    change_totals = (
        F.sum(when(col("change") == name, col("votes")).otherwise(0)).alias(name)
        for name in CHANGE_TYPES
    )
    changes = (
        add_vote_status(votes, deletions, closings)
        .select("book_id", "votes", stack(change_events))
        .filter(col("change").isin(*CHANGE_TYPES))
        .groupBy("load_date", "book_id")
        .agg(*change_totals)
    )
    return _add_running_balances(changes, counters)


def _add_running_balances(changes: DataFrame, counters: DataFrame | None) -> DataFrame:
    """Add ``votes_before`` and ``votes_after``. Each book's window partition has at most one row per day."""
    if counters is None:
        with_opening_balance = changes.withColumn("votes", lit(0))
    else:
        changes = save_step(changes)
        affected_counters = semi_join(
            counters,
            broadcast_if_small(changes.select("book_id").distinct()),
            ["book_id"],
        )
        opening_balances = affected_counters.groupBy("book_id").agg(
            F.sum("votes").alias("votes")
        )
        with_opening_balance = zero_fill_join(changes, opening_balances, ["book_id"])
    delta = col("added") - col("removed") - col("archived")
    balance = col("votes") + F.sum(delta).over(
        Window.partitionBy("book_id").orderBy("load_date")
    )
    return with_opening_balance.select(
        "load_date",
        "book_id",
        (balance - delta).alias("votes_before"),
        *CHANGE_TYPES,
        balance.alias("votes_after")
    )


def vote_counter_feed(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA, cascade: bool = True
) -> DataFrame:
    """Return each daily load's counter changes from votes, deletions and closings, with before and after values."""
    election = Election.read(spark, source, quota)
    decisions, *events = replay_election(
        election, read_table(spark, source, "book_requests"), cascade
    )
    return compute_counter_changes(
        save_step(decisions.drop("member_id", "votes_left")), *events
    )


def _append_to_feed(store: VoteStore) -> None:
    """Append the changes recorded in the ledgers since the feed was last written."""
    checkpoint = store.reflected_by("counter_feed")
    current = store.position()
    if checkpoint == current:
        return
    checkpoint = checkpoint or LedgerVersions()
    loads_table = store.table("counter_loads")
    decisions = store.ledger(since=checkpoint)
    # Load dates are keyed by ledger version, so a retry ignores the row left by a run that fails after this write.
    committed = loads_table.read_or_empty("version int, load_date date").filter(
        col("version") <= checkpoint.vote_ledger
    )
    (last_load_date,) = committed.agg(F.max("load_date")).first()
    load_columns = lit(current.vote_ledger).alias("version"), F.max(
        date_of("voted_at")
    ).alias("load_date")
    loads_table.append(decisions.agg(*load_columns), label=current.label)

    closings = create_constant_table(
        store.spark, [], "round_no int, closed_before bigint"
    )
    if checkpoint.closed_rounds != current.closed_rounds:
        sequenced_closings = sequence_closings(
            store.in_open_rounds(store.ledger(), at=checkpoint)
        )
        closings = semi_join(
            sequenced_closings, store.ledger("closed_rounds", checkpoint), ROUND_KEYS
        )
    if store.reflected_by("vote_counters") == checkpoint:
        counters = store.table("vote_counters").read().filter(col("votes") > 0)
    else:
        counters = count_votes(store.live_votes_at(checkpoint), CANDIDATE_KEYS)
    changes = compute_counter_changes(
        decisions,
        store.ledger("deleted_books", checkpoint),
        closings,
        counters,
        last_load_date,
    )
    store.table("counter_feed").append(changes, label=current.label)


def run_vote_counter_feed(
    spark: SparkSession,
    source: Folders,
    output: str,
    quota: int = VOTE_QUOTA,
    cascade: bool = True,
) -> None:
    """Ingest new loads into the ``VoteStore`` and append their changes to ``counter_feed`` exactly once.

    The source may contain only the new loads or the full log. Only the ``vote_counters`` affected by a load
    are written. A day split across two runs produces two rows for a book, with the second starting from the
    first row's ending balance.
    """
    election = Election.read(spark, source, quota)
    store = VoteStore(spark, output)
    update_ledgers(store, election, read_table(spark, source, "book_requests"), cascade)
    _append_to_feed(store)
    store.publish()
