"""Maintain the vote log across interleaved votes, book deletions and voting round closings.

A deletion takes effect before the first attempt with an equal or later timestamp, and releases the quota used
by the book's live votes. The first attempt in a later round closes all earlier rounds. Both event types are
mapped to positions in the attempt id sequence, so that each voter can be processed independently.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    when,
)

from tallyloom.functions.categories import derive_tier
from tallyloom.functions.times import to_micros
from tallyloom.operators.intervals import NEVER, admit_with_capacity
from tallyloom.operators.joins import MAX_INLINE_VALUES, lookup_join
from tallyloom.operators.ordering import (
    first_n_per_key,
    collect_ordered_by_key,
    suffix_min,
)
from tallyloom.plans.votes.ballots import (
    ACCEPTED,
    BOOK_NOT_FOUND,
    LIMIT_REACHED,
    LOG_COLUMNS,
    VOTE_QUOTA,
    VOTER_KEYS,
    Election,
)
from tallyloom.plans.votes.store import (
    ROUND_KEYS,
    LEDGER_SCHEMAS,
    LedgerVersions,
    VoteStore,
    is_accepted,
)
from tallyloom.session import create_constant_table, save_step
from tallyloom.sources.tables import Folders, read_table

# In a time bucket with more deletions than this, attempts keep their exact timestamps instead of being floored.
DELETIONS_PER_STRETCH = 64


def find_books_to_delete(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the ``book_id``, ``pos`` and earliest ``requested_at`` of each book with a delete request."""
    requests_by_book = requests.filter(col("request_kind") == "delete").groupBy(
        "book_id"
    )
    return requests_by_book.agg(F.min("requested_at").alias("requested_at")).join(
        books.select("book_id", "pos"), "book_id"
    )


def _floor_attempt_times(attempts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Round each attempt's timestamp ``at`` down without crossing a deletion's timestamp.

    The time range is split into as many buckets as there are deletions, leaving few distinct values to shuffle.
    """
    min_at, max_at, num_deletions = deletions.agg(
        F.min("at"), F.max("at"), count("*")
    ).first()
    width = (max_at - min_at) // num_deletions + 1
    bucket = (
        least("at", lit(max_at)) - pmod(least("at", lit(max_at)), lit(width))
    ).alias("stretch")
    earliest = first_n_per_key(
        deletions.select(bucket, "at"), ["stretch"], ["at"], DELETIONS_PER_STRETCH + 1
    )
    bucketed = attempts.withColumn("at", greatest("at", lit(min_at - 1))).select(
        "*", bucket
    )
    prev_deletion_at = array_max(F.filter("times", lambda time: time <= col("at")))
    floored_at = coalesce(
        when(size("times") > DELETIONS_PER_STRETCH, col("at")),
        prev_deletion_at,
        "stretch",
    )
    deletion_times = collect_ordered_by_key(earliest, ["stretch"], "at", "at", "times")
    return lookup_join(bucketed, deletion_times, ["stretch"]).select(
        floored_at.alias("at"), "attempt_id"
    )


def sequence_deletions(
    requests: DataFrame, election: Election, cascade: bool = True
) -> DataFrame:
    """Build a ``deleted_books`` row per listed book to delete. Deletions later than every attempt apply last."""
    to_delete = save_step(
        find_books_to_delete(requests, election.books).withColumn(
            "at", to_micros("requested_at")
        )
    )
    if to_delete.isEmpty():
        return create_constant_table(
            to_delete.sparkSession, [], LEDGER_SCHEMAS["deleted_books"]
        )
    attempts = election.attempts.select(to_micros("voted_at").alias("at"), "attempt_id")
    id_bounds = F.min("attempt_id").alias("attempt_id"), F.max("attempt_id").alias(
        "last_id"
    )
    ids_by_time = save_step(
        _floor_attempt_times(attempts, to_delete).groupBy("at").agg(*id_bounds)
    )
    shifted = to_delete.withColumn("at", col("at") - 1)
    next_attempts = suffix_min(
        ids_by_time.unionByName(shifted, allowMissingColumns=True),
        [],
        "at",
        "attempt_id",
    )
    fallback_id = ids_by_time.agg(coalesce(F.max("last_id") + 1, lit(-NEVER))).scalar()
    before_attempt = coalesce("attempt_id", fallback_id).alias("before_attempt")
    return lookup_join(shifted, next_attempts, ["at"]).select(
        "book_id", "pos", before_attempt, lit(cascade).alias("cascade"), "requested_at"
    )


def sequence_closings(attempts: DataFrame) -> DataFrame:
    """Return every round except the latest, with the id of the attempt that closes it as ``closed_before``."""
    round_starts = attempts.groupBy("round_no").agg(
        F.min("attempt_id").alias("closed_before")
    )
    if (
        len(rows := sorted(round_starts.take(MAX_INLINE_VALUES + 1), reverse=True))
        > MAX_INLINE_VALUES
    ):
        return save_step(
            suffix_min(
                save_step(round_starts), [], "round_no", "closed_before"
            ).dropna()
        )
    closings = zip(
        (row.round_no for row in rows[1:]),
        accumulate((row.closed_before for row in rows), min),
    )
    return create_constant_table(attempts.sparkSession, closings, round_starts.schema)


def _join_deletions(df: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add ``before_attempt``, and the ``end`` at which a vote for the row's book stops using quota."""
    end = when(col("cascade"), col("before_attempt")).otherwise(NEVER)
    return (
        lookup_join(df, deletions.drop("pos"), ["book_id"])
        .withColumn("end", end)
        .drop("cascade")
    )


def _find_attempts_at_quota(
    rejected: DataFrame, admitted: DataFrame, prior_votes: DataFrame, quota: int
) -> DataFrame:
    """Return the rejected attempts that were made while the voter's quota was exhausted."""
    exhausted = admitted.filter(col("left") == 0).select(
        *VOTER_KEYS, "start", "next_free"
    )
    latest_first = first_n_per_key(
        prior_votes, VOTER_KEYS, [desc("end")], max(quota, 1), "place"
    )
    exhausted_at_start = latest_first.filter(col("place") == quota).select(
        *VOTER_KEYS, lit(-NEVER), "end"
    )
    intervals = exhausted.union(exhausted_at_start).toDF(
        "member", "round", "from", "to"
    )
    same_voter = equal_null("member_id", "member") & equal_null("round_no", "round")
    in_interval = col("attempt_id").between(col("from"), col("to") - 1)
    return (
        rejected.join(intervals, same_voter & in_interval, "left_semi")
        if quota
        else rejected
    )


def replay_attempts(
    election: Election,
    deletions: DataFrame,
    closings: DataFrame,
    prior_votes: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct attempt with its ``outcome`` and ``votes_left``, given the accepted ``prior_votes``."""
    enriched = lookup_join(
        _join_deletions(election.attempts.distinct(), deletions), closings, ROUND_KEYS
    )
    is_open, is_listed = (
        col("attempt_id") < coalesce(cutoff, lit(NEVER))
        for cutoff in ("closed_before", "before_attempt")
    )
    validated = save_step(
        election.with_refusals(enriched, is_open, is_listed).select(
            *LOG_COLUMNS, "refusal", "end"
        )
    )
    eligible = validated.filter(isnull("refusal")).select(
        *VOTER_KEYS, col("attempt_id").alias("start"), "end"
    )
    prior_intervals = (
        eligible.limit(0)
        if prior_votes is None
        else _join_deletions(prior_votes, deletions)
    )
    admitted = admit_with_capacity(
        eligible, prior_intervals, VOTER_KEYS, election.quota
    )
    outcomes = admitted.select(
        col("start").alias("attempt_id"), lit(ACCEPTED).alias("outcome"), "left"
    )
    if election.quota_first:
        unlisted = validated.filter(col("refusal") == BOOK_NOT_FOUND)
        over_quota = _find_attempts_at_quota(
            unlisted, admitted, prior_intervals, election.quota
        )
        outcomes = outcomes.union(
            over_quota.select("attempt_id", lit(LIMIT_REACHED), lit(None))
        )
    outcome = coalesce("outcome", "refusal", lit(LIMIT_REACHED)).alias("outcome")
    return validated.join(outcomes, "attempt_id", "left").select(
        *LOG_COLUMNS, outcome, col("left").alias("votes_left")
    )


def add_vote_status(
    votes: DataFrame, deletions: DataFrame, closings: DataFrame
) -> DataFrame:
    """Join each row to its book's deletion and its round's closing, and add the status column ``fate``.

    The status is ``archived``, ``removed`` (deleted with its book before the round closed) or ``live``.
    """
    enriched = lookup_join(_join_deletions(votes, deletions), closings, ROUND_KEYS)
    status_conditions = {
        "archived": col("closed_before") < col("end"),
        "removed": col("end") < NEVER,
    }
    return enriched.withColumn("fate", derive_tier(status_conditions, "live"))


def replay_election(
    election: Election, requests: DataFrame, cascade: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay the full log and return its decisions, deletions and closings."""
    deletions = save_step(sequence_deletions(requests, election, cascade))
    closings = sequence_closings(election.attempts)
    return replay_attempts(election, deletions, closings), deletions, closings


def vote_ledger_replay(
    spark: SparkSession,
    source: Folders,
    quota: int = VOTE_QUOTA,
    quota_first: bool = False,
    cascade: bool = True,
) -> DataFrame:
    """Return each attempt's outcome and each vote's status, with deletions and closings applied between votes.

    With ``quota_first`` the quota is checked before the catalog. Without ``cascade`` a deleted book's votes
    remain as orphans and still count against the quota.
    """
    election = Election.read(spark, source, quota, quota_first)
    decisions, *events = replay_election(
        election, read_table(spark, source, "book_requests"), cascade
    )
    status = when(is_accepted(), col("fate")).alias("fate")
    return add_vote_status(decisions, *events).select(
        *decisions.drop("voted_at").columns, status
    )


def update_ledgers(
    store: VoteStore, election: Election, requests: DataFrame, cascade: bool = True
) -> None:
    """Append the deletions, decisions and closings that result from new attempts and requests.

    They are committed in that order, deletions with their sequence positions, so retrying an interrupted run
    gives the same result. New attempts are ordered after all previously processed ones, regardless of id.
    """
    new_attempts = save_step(store.unseen(election.attempts))
    new_deletions = sequence_deletions(
        requests, election.of(new_attempts, store.listed(election.books)), cascade
    )
    store.record("deleted_books", new_deletions)
    published = store.reflected_by("vote_log") or LedgerVersions()
    applied_deletions = store.ledger("deleted_books", at=published).withColumn(
        "before_attempt", lit(-NEVER)
    )
    deletions = store.ledger("deleted_books", since=published).unionByName(
        applied_deletions, allowMissingColumns=True
    )

    closings = sequence_closings(
        store.in_open_rounds(store.ledger())
        .select(*LOG_COLUMNS)
        .unionByName(new_attempts)
    )
    if not new_attempts.isEmpty():
        is_past_round = col("round_no") < lit(store.latest_round())
        effective_closings = closings.withColumn(
            "closed_before", when(is_past_round, -NEVER).otherwise(col("closed_before"))
        )
        prior_votes = store.unsettled_votes(voters=new_attempts)
        decisions = replay_attempts(
            election.of(new_attempts, election.books),
            deletions,
            effective_closings,
            prior_votes,
        )
        store.table("vote_ledger").append(decisions, ROUND_KEYS)

    cleared_votes = add_vote_status(
        store.unsettled_votes(), deletions, closings
    ).filter(col("fate") == "archived")
    store.close(
        closings.select("round_no"), cleared_votes, store.listed(election.books)
    )


def run_vote_ledger_replay(
    spark: SparkSession,
    source: Folders,
    output: str,
    quota: int = VOTE_QUOTA,
    quota_first: bool = False,
    cascade: bool = True,
) -> None:
    """Incrementally update the ``VoteStore`` and ``books`` with new attempts and deletions."""
    election = Election.read(spark, source, quota, quota_first)
    store = VoteStore(spark, output)
    update_ledgers(store, election, read_table(spark, source, "book_requests"), cascade)
    store.publish()
    store.table("books").replace_if_changed(store.listed(election.books))
