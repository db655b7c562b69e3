"""Voting rules shared by all voting jobs.

Each member has three votes per voting round and may vote for the same book more than once. Attempts are
processed in arrival order, regardless of event time. Redelivered attempts are deduplicated, and rejected
attempts do not consume quota.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    rand,
    when,
)

from tallyloom.functions.categories import first_failed_rule
from tallyloom.functions.text import WHITESPACE_PATTERN
from tallyloom.operators.joins import semi_join, with_match_flag, zero_fill_join
from tallyloom.operators.ordering import running_total
from tallyloom.operators.ranking import apply_quota, remaining_quota
from tallyloom.operators.skew import HOT_KEY_SAMPLE_HITS, HotKeys, collect_if_small
from tallyloom.session import GROUP_ROWS_CONF, materialize, get_limit
from tallyloom.sources.tables import Folders, read_table

VOTE_QUOTA = 3
# Spark sorts fastest when the leading key has high cardinality, so member_id comes first.
VOTER_KEYS = ("member_id", "round_no")
CANDIDATE_KEYS = ("round_no", "book_id")
LOG_COLUMNS = ("attempt_id", "round_no", "member_id", "book_id", "voted_at")

ACCEPTED = "ACCEPTED"
UNAUTHORIZED = "UNAUTHORIZED"
ROUND_CLOSED = "ROUND_CLOSED"
INVALID_BOOK_ID = "INVALID_BOOK_ID"
BOOK_NOT_FOUND = "BOOK_NOT_FOUND"
LIMIT_REACHED = "VOTE_LIMIT_REACHED"


@dataclass(frozen=True)
class Election:
    """The input tables for vote validation and the vote quota per member and round.

    If ``quota_first`` is true, the quota is checked before the catalog. This affects only the rejection reason.
    """

    attempts: DataFrame
    members: DataFrame
    books: DataFrame
    quota: int = VOTE_QUOTA
    quota_first: bool = False

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: Folders,
        quota: int = VOTE_QUOTA,
        quota_first: bool = False,
    ) -> "Election":
        """Read the tables with their declared schemas."""
        tables = (
            read_table(spark, source, name)
            for name in ("vote_attempts", "members", "books")
        )
        return cls(*tables, quota, quota_first)

    def of(self, attempts: DataFrame, books: DataFrame) -> "Election":
        """Return a copy with the given attempts and books, keeping the members and rules."""
        return replace(self, attempts=attempts, books=books)

    @cached_property
    def _by_round(self) -> DataFrame:
        """One row per voting round, from a single scan. ``has_flood`` flags a heavily duplicated attempt."""
        is_sampled = rand(0) < HOT_KEY_SAMPLE_HITS / get_limit(
            self.attempts, GROUP_ROWS_CONF
        )
        round_stats = (
            self.attempts.select(
                "round_no", when(is_sampled, col("attempt_id")).alias("sampled")
            )
            .groupBy("round_no", "sampled")
            .agg(count("sampled").alias("copies"))
            .groupBy("round_no")
            .agg((F.max("copies") > HOT_KEY_SAMPLE_HITS).alias("has_flood"))
        )
        collected = collect_if_small(round_stats)
        return materialize(round_stats) if collected is None else collected

    @property
    def rounds(self) -> DataFrame:
        """The distinct ``round_no`` values in the attempts."""
        return self._by_round.select("round_no")

    def accepted_votes(self) -> DataFrame:
        """Return the accepted attempts, each with the quota ``slot`` it consumes.

        This is much cheaper than ``decisions`` because attempts beyond a member's quota are dropped before
        the shuffle. The members join runs last, when only a few attempts per member remain.
        """
        attempts = self.attempts.filter(isnotnull("member_id"))
        # apply_quota handles a few duplicates. Only heavy duplication justifies an extra shuffle to deduplicate.
        if not self._by_round.filter("has_flood").isEmpty():
            attempts = attempts.distinct()
        within_quota = apply_quota(
            semi_join(attempts, self.books, ["book_id"]),
            VOTER_KEYS,
            "attempt_id",
            self.quota,
        )
        return within_quota.join(self.members.select("member_id"), "member_id")

    def decisions(
        self,
        used_quota: DataFrame | None = None,
        drop_copies: bool = True,
        closed_rounds: DataFrame | None = None,
    ) -> DataFrame:
        """Return every attempt with its ``outcome`` and the voter's ``votes_left`` after it.

        ``used_quota`` holds each voter's count of previously accepted votes. If the attempts are already
        deduplicated, pass ``drop_copies=False`` to avoid a shuffle.
        """
        hot_keys = HotKeys.of(self.attempts, VOTER_KEYS)
        is_open = lit(True)
        attempts = hot_keys.mark(self.attempts)
        attempts = attempts.distinct() if drop_copies else attempts
        if closed_rounds is not None:
            attempts = with_match_flag(
                attempts, closed_rounds, ["round_no"], "is_closed"
            )
            is_open = ~col("is_closed")
        validated = self.with_refusals(attempts, is_open, lit(True))
        quota_cost = isnull("refusal").cast("int")
        with_totals = running_total(
            validated,
            "claims",
            "attempt_id",
            VOTER_KEYS,
            weight=quota_cost,
            marked_by=hot_keys,
        )
        valid_count = col("claims")
        if used_quota is not None:
            with_totals = zero_fill_join(with_totals, used_quota, VOTER_KEYS)
            valid_count = col("used") + valid_count
        quota_outcome = when(valid_count <= self.quota, ACCEPTED).otherwise(
            LIMIT_REACHED
        )
        is_quota_override = (
            (col("refusal") == BOOK_NOT_FOUND)
            & (valid_count >= self.quota)
            & self.quota_first
        )
        return with_totals.select(
            *self.attempts.columns,
            coalesce(
                when(is_quota_override, LIMIT_REACHED), "refusal", quota_outcome
            ).alias("outcome"),
            remaining_quota(valid_count, self.quota).alias("votes_left"),
        )

    def with_refusals(
        self, attempts: DataFrame, is_open: Column, is_still_listed: Column
    ) -> DataFrame:
        """Add a ``refusal`` column with each attempt's first failed validation rule. The quota is not checked."""
        flagged = with_match_flag(attempts, self.members, ["member_id"], "is_member")
        flagged = with_match_flag(flagged, self.books, ["book_id"], "is_book")
        rules = {
            UNAUTHORIZED: col("is_member"),
            ROUND_CLOSED: is_open,
            INVALID_BOOK_ID: col("book_id").rlike(f"[^{WHITESPACE_PATTERN}]"),
            BOOK_NOT_FOUND: col("is_book") & is_still_listed,
        }
        return flagged.withColumn("refusal", first_failed_rule(rules))
