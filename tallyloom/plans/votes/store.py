"""Persistent state of the voting jobs in an output folder.

Three ledgers are append-only: ``vote_ledger`` holds one decision per attempt, ``deleted_books`` the applied
deletions, and ``closed_rounds`` the closed voting rounds. Jobs can therefore be interrupted, retried and
chained in any order: none of them changes a decision, restores a book or reopens a round.

``vote_log``, ``vote_counters`` and the ``judged_ids`` bitmaps are derived from the ledgers. Each write to them
is labelled with the ``LedgerVersions`` it reflects, and the next write applies only the rows appended since.
A run thus writes only what its new rows affect, and reads no data from previously closed rounds.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallyloom.functions.times import timestamp_literal
from tallyloom.operators.joins import MAX_INLINE_VALUES, semi_join, anti_join
from tallyloom.operators.maintain import cascade_delete
from tallyloom.operators.ranking import count_votes
from tallyloom.operators.skew import broadcast_if_small
from tallyloom.plans.votes.ballots import (
    ACCEPTED,
    CANDIDATE_KEYS,
    LOG_COLUMNS,
    VOTER_KEYS,
    Election,
)
from tallyloom.session import save_step
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.seen_ids import SeenIds
from tallyloom.sources.stored import StoredTable

ROUND_KEYS = ["round_no"]
LEDGER_SCHEMAS = {
    "vote_ledger": f"{SCHEMAS['vote_attempts']}, outcome string, votes_left int",
    # A deletion applies to attempts from ``before_attempt`` onward. Without ``cascade`` the book's votes are kept.
    "deleted_books": (
        "book_id string, pos bigint, before_attempt bigint, cascade boolean, requested_at timestamp_ntz"
    ),
    "closed_rounds": "round_no int",
    "added_books": "request_id bigint, book_id string, pos bigint",
}


class LedgerVersions(NamedTuple):
    """The state of a store at a point in time: the number of the last write to each ledger."""

    vote_ledger: int = 0
    deleted_books: int = 0
    closed_rounds: int = 0
    added_books: int = 0

    @property
    def label(self) -> str:
        """The label for a write that reflects these versions."""
        return ".".join(map(str, self))


def is_accepted() -> Column:
    """Return a predicate that is true for accepted attempts."""
    return col("outcome") == ACCEPTED


def summarise_closed_rounds(
    rounds: DataFrame, cleared_votes: DataFrame, books: DataFrame
) -> DataFrame:
    """Summarise ``cleared_votes`` per round: vote, voter and book counts, and first and last vote times."""
    totals = cleared_votes.groupBy("round_no").agg(
        count("*").alias("votes_cleared"),
        count_distinct("member_id").alias("voters"),
        count_distinct("book_id").alias("books_voted"),
        F.min("voted_at").alias("first_vote_at"),
        F.max("voted_at").alias("last_vote_at"),
    )
    return rounds.join(totals, "round_no", "left").select(
        "round_no",
        *(
            zeroifnull(name).alias(name)
            for name in ("votes_cleared", "voters", "books_voted")
        ),
        books.agg(count("*")).scalar().alias("books_reset"),
        "first_vote_at",
        "last_vote_at",
        isnotnull("first_vote_at").alias("archived"),
    )


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*CANDIDATE_KEYS).agg(F.sum("votes").alias("votes"))


def _union_with_tombstones(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    return upserts.withColumn("gone", lit(False)).unionByName(
        deletes.withColumn("gone", lit(True))
    )


class VoteStore:
    """Reads and writes the voting tables in one output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._judged_ids = SeenIds(self.table("judged_ids"), "attempt_id")
        self._closed_rounds: dict[int, list[int]] = {0: []}

    def table(self, name: str) -> StoredTable:
        """Return the named table in the output folder."""
        return StoredTable(self.spark, self.output, name)

    def position(self) -> LedgerVersions:
        """Return the current version of each ledger."""
        return LedgerVersions(
            *(self.table(name).last_write()[0] for name in LedgerVersions._fields)
        )

    def reflected_by(self, name: str) -> LedgerVersions | None:
        """Return the ledger versions that a derived table reflects, or ``None`` if it needs a full rebuild."""
        _, label = self.table(name).last_write()
        return LedgerVersions(*map(int, label.split("."))) if label else None

    def ledger(
        self,
        name: str = "vote_ledger",
        since: LedgerVersions | None = None,
        at: LedgerVersions | None = None,
    ) -> DataFrame:
        """Read a ledger from ``LEDGER_SCHEMAS``, optionally only rows appended after ``since`` or up to ``at``."""
        bounds = {"after": since, "through": at}
        version_range = {
            bound: getattr(versions, name)
            for bound, versions in bounds.items()
            if versions
        }
        return self.table(name).read_appends(LEDGER_SCHEMAS[name], **version_range)

    def unseen(self, attempts: DataFrame) -> DataFrame:
        """Return the attempts that have no decision yet."""
        not_in_bitmaps = self.ledger(since=self.reflected_by("judged_ids"))
        return anti_join(
            self._judged_ids.unseen(attempts), not_in_bitmaps, ["attempt_id"]
        )

    def listed(self, books: DataFrame) -> DataFrame:
        """Return the books that have not been deleted."""
        return anti_join(books, self.ledger("deleted_books"), ["book_id"])

    def in_open_rounds(
        self, df: DataFrame, at: LedgerVersions | None = None
    ) -> DataFrame:
        """Filter to open rounds. Closed rounds' partitions are pruned, unless there are too many to inline."""
        at = at or self.position()
        closed_rounds = self.ledger("closed_rounds", at=at).select("round_no")
        if at.closed_rounds not in self._closed_rounds:
            self._closed_rounds[at.closed_rounds] = [
                round_no for (round_no,) in closed_rounds.take(MAX_INLINE_VALUES + 1)
            ]
        if (
            len(closed_round_nos := self._closed_rounds[at.closed_rounds])
            > MAX_INLINE_VALUES
        ):
            return anti_join(df, closed_rounds, ROUND_KEYS)
        return df.filter(isnull("round_no") | ~col("round_no").isin(closed_round_nos))

    def latest_round(self) -> int | None:
        """Return the highest round number with a decision. No job closes that round."""
        return self.in_open_rounds(self.ledger()).agg(F.max("round_no")).first()[0]

    def _cascades(
        self, since: LedgerVersions | None = None, at: LedgerVersions | None = None
    ) -> DataFrame:
        """Return the ids of books whose deletion cascades to their votes."""
        return (
            self.ledger("deleted_books", since, at).filter("cascade").select("book_id")
        )

    def _new_votes(
        self, since: LedgerVersions | None, at: LedgerVersions | None = None
    ) -> DataFrame:
        return (
            self.ledger(since=since, at=at).filter(is_accepted()).select(*LOG_COLUMNS)
        )

    def _surviving(
        self,
        df: DataFrame,
        since: LedgerVersions | None,
        at: LedgerVersions | None = None,
    ) -> DataFrame:
        return anti_join(
            self.in_open_rounds(df, at), self._cascades(since, at), ["book_id"]
        )

    def live_votes_at(self, versions: LedgerVersions) -> DataFrame:
        """Reconstruct the live votes from the ledgers as of the given versions."""
        return self._surviving(self._new_votes(None, versions), None, versions)

    def unsettled_votes(self, voters: DataFrame | None = None) -> DataFrame:
        """Return the votes in open rounds, whether published to the log or pending, optionally only for ``voters``.

        Deletions that the log does not reflect yet are not applied.
        """
        since = self.reflected_by("vote_log")
        votes = self._new_votes(since)
        votes = self.in_open_rounds(
            votes.unionByName(self.table("vote_log").read()) if since else votes
        )
        if voters is None or not self.table("vote_ledger").exists():
            return votes
        return semi_join(
            votes, broadcast_if_small(voters.select(*VOTER_KEYS).distinct()), VOTER_KEYS
        )

    def live_votes(self, voters: DataFrame | None = None) -> DataFrame:
        """Return the accepted votes that were neither cleared by a round closing nor deleted with their book."""
        deleted_books = self._cascades(since=self.reflected_by("vote_log"))
        return anti_join(self.unsettled_votes(voters), deleted_books, ["book_id"])

    def _decide(self, election: Election, new_attempts: DataFrame) -> DataFrame:
        """Decide new attempts. Live votes count against the quota, and closed rounds accept no more votes."""
        quota_used = count_votes(
            self.live_votes(voters=new_attempts), VOTER_KEYS
        ).withColumnRenamed("votes", "used")
        pending = election.of(new_attempts, self.listed(election.books))
        decisions = pending.decisions(
            quota_used, closed_rounds=self.ledger("closed_rounds")
        )
        return decisions.withColumn(
            "votes_left", when(is_accepted(), col("votes_left"))
        )

    def judge(self, election: Election) -> None:
        """Append a decision to ``vote_ledger`` for each attempt that does not have one yet."""
        new_attempts = self.unseen(election.attempts)
        if not (self.table("vote_ledger").exists() and new_attempts.isEmpty()):
            self.table("vote_ledger").append(
                self._decide(election, new_attempts), ROUND_KEYS
            )

    def counted_votes(self, election: Election) -> DataFrame:
        """Return the votes of all rounds as they would be after ingesting new attempts, without storing anything."""
        if not self.table("vote_ledger").exists():
            return election.accepted_votes()
        decisions = self.ledger().unionByName(
            self._decide(election, self.unseen(election.attempts))
        )
        return anti_join(decisions.filter(is_accepted()), self._cascades(), ["book_id"])

    def record(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> None:
        """Append ``df`` to a ledger or the archive, skipping the write if it is empty."""
        df = save_step(df)
        if not df.isEmpty():
            self.table(name).append(df, partition_by or ())

    def close(
        self,
        rounds: DataFrame,
        cleared_votes: DataFrame,
        books: DataFrame,
        archive: bool = True,
        closed_at: datetime | None = None,
    ) -> None:
        """Permanently close rounds, after appending any ``cleared_votes`` not yet in ``vote_archive``.

        Rounds that are already closed are skipped.
        """
        rounds = self.in_open_rounds(rounds)
        if rounds.isEmpty():
            return
        cleared_votes = save_step(semi_join(cleared_votes, rounds, ROUND_KEYS))
        if archive:
            to_archive = cleared_votes.select(
                *LOG_COLUMNS,
                timestamp_literal(closed_at or datetime.now(UTC)).alias("closed_at"),
            )
            archived = self.in_open_rounds(
                self.table("vote_archive").read_or_empty(to_archive.schema)
            )
            self.record(
                "vote_archive",
                anti_join(to_archive, archived, ["attempt_id"]),
                ROUND_KEYS,
            )
        summary = summarise_closed_rounds(rounds, cleared_votes, books)
        self.record(
            "closed_rounds", summary.withColumn("archived", col("archived") & archive)
        )

    def purge_archive(self, books: DataFrame) -> None:
        """Delete the given books' votes from ``vote_archive``."""
        archive = self.table("vote_archive")
        if (
            archive.exists()
            and not semi_join(archive.read(), books, ["book_id"]).isEmpty()
        ):
            archive.replace(
                cascade_delete(books, "book_id", kept=archive.read())["kept"],
                ROUND_KEYS,
            )

    def publish(self) -> None:
        """Refresh the derived tables from the ledgers, skipping those that are already up to date."""
        current = self.position()
        updaters = {
            "judged_ids": self._note_ids,
            "vote_log": self._keep_log,
            "vote_counters": self._keep_counters,
        }
        for name, update in updaters.items():
            if (since := self.reflected_by(name)) != current:
                update(since, current)

    def _note_ids(self, since: LedgerVersions | None, current: LedgerVersions) -> None:
        if (since or LedgerVersions()).vote_ledger != current.vote_ledger:
            self._judged_ids.add(self.ledger(since=since), current.label)

    def _keep_log(self, since: LedgerVersions | None, current: LedgerVersions) -> None:
        """Upsert changes into ``vote_log``, or write a new snapshot after a round closing, which drops most rows."""
        log = self.table("vote_log")
        if not since or since.closed_rounds != current.closed_rounds:
            log.replace(self.live_votes(), ROUND_KEYS, label=current.label)
            return
        deletes = semi_join(log.read(), self._cascades(since), ["book_id"])
        changes = _union_with_tombstones(
            self._surviving(self._new_votes(since), since), deletes
        )
        log.upsert(
            changes, ["round_no", "attempt_id"], current.label, "gone", ROUND_KEYS
        )

    def _keep_counters(
        self, since: LedgerVersions | None, current: LedgerVersions
    ) -> None:
        """Increment the counters with new votes, and drop the counters of deleted books and closed rounds.

        An added book has a counter in the latest round even before its first vote.
        """
        counters = self.table("vote_counters")
        deltas = save_step(
            count_votes(self._surviving(self._new_votes(since), since), CANDIDATE_KEYS)
        )
        existing = self.in_open_rounds(counters.read()) if since else deltas.limit(0)
        deletes = semi_join(
            existing.filter("votes > 0"), self._cascades(since), ["book_id"]
        )
        if current.added_books:
            zero_cols = lit(self.latest_round()).cast("int"), "book_id", lit(0)
            zero_counts = (
                self.listed(self.ledger("added_books"))
                .select(*zero_cols)
                .toDF(*deltas.columns)
            )
            deltas = deltas.union(
                anti_join(zero_counts, existing, CANDIDATE_KEYS, match_nulls=True)
            )
            stale = anti_join(
                existing.filter("votes = 0"),
                zero_counts.union(deltas),
                CANDIDATE_KEYS,
                match_nulls=True,
            )
            deletes = deletes.union(stale)
        if not since or since.closed_rounds != current.closed_rounds:
            retained = anti_join(existing, deletes, CANDIDATE_KEYS, match_nulls=True)
            counters.replace(
                _sum_counters(deltas.unionByName(retained)),
                ROUND_KEYS,
                label=current.label,
            )
            return
        affected = counters.read(
            only=broadcast_if_small(deltas.select(*CANDIDATE_KEYS))
        )
        changes = _union_with_tombstones(
            _sum_counters(deltas.unionByName(affected)), deletes
        )
        counters.upsert(changes, CANDIDATE_KEYS, current.label, "gone", ROUND_KEYS)
