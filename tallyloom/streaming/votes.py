"""Streaming jobs for vote attempts: running counts, quota decisions and hourly traffic.

Duplicates can arrive arbitrarily late, so the streams track every seen id in bitmaps and set no
watermark. The catalog and members are joined per micro-batch, where Spark can split a hot key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull

from tallyloom.functions.times import truncate_to_hour
from tallyloom.operators.id_sets import get_updated_words, build_bitmap
from tallyloom.operators.joins import semi_join, with_match_flag
from tallyloom.plans.votes.ballots import (
    ACCEPTED,
    CANDIDATE_KEYS,
    VOTE_QUOTA,
    UNAUTHORIZED,
    VOTER_KEYS,
    Election,
)
from tallyloom.session import save_step
from tallyloom.sources.seen_ids import SeenIds
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table
from tallyloom.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_and_read_table,
    run_deduplicated_stream,
    record_out_of_order_ids,
    read_log_stream,
    read_state_for_batch,
)

TALLY_SCHEMA = "round_no int, book_id string, votes bigint, last_vote_at timestamp_ntz"
DECISIONS_SCHEMA = (
    "attempt_id bigint, round_no int, member_id bigint, outcome string, votes_left int"
)
HOURLY_SCHEMA = "hour_start timestamp_ntz, attempts bigint, anonymous bigint, unknown_book bigint, senders bigint"
HOUR_KEYS = ["hour_start"]
SENDER_BITMAP_KEYS = [*HOUR_KEYS, "word"]


def run_stream_vote_tally(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain running vote counts in ``live_tally``."""
    tally_table = StoredTable(spark, output, "live_tally")
    seen_ids = SeenIds(StoredTable(spark, output, "live_tally_ids"), "attempt_id")

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*CANDIDATE_KEYS)
            .agg(F.sum("votes"), F.max("last_vote_at"))
            .toDF(*counts.columns)
        )

    def write_batch(attempts: DataFrame, label: str) -> None:
        votes = attempts.selectExpr(
            *CANDIDATE_KEYS, "1L AS votes", "voted_at AS last_vote_at"
        )
        counts = semi_join(
            aggregate_counts(votes), read_table(spark, source, "books"), ["book_id"]
        )
        if (
            previous_counts := read_state_for_batch(
                attempts, tally_table, CANDIDATE_KEYS, prune_by="round_no"
            )
        ) is not None:
            counts = aggregate_counts(counts.unionByName(previous_counts))
        tally_table.upsert(counts, CANDIDATE_KEYS, label, partition_by=["round_no"])

    attempts_stream = read_log_stream(spark, source, "vote_attempts", pace).drop(
        "member_id"
    )
    run_deduplicated_stream(
        attempts_stream, seen_ids, write_batch, output, "vote_tally", pace
    )


def stream_vote_tally(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the running count of attempts per round and known book, without quota or login checks."""
    return run_and_read_table(
        spark, source, run_stream_vote_tally, "live_tally", TALLY_SCHEMA
    )


def run_stream_vote_quota(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    quota: int = VOTE_QUOTA,
) -> None:
    """Append each attempt's decision to ``vote_decisions`` and maintain per-voter counts in ``quota_used``.

    The counts are stored in a table rather than per-key stream state, so that a high-volume voter's attempts
    can be split across tasks. Decisions are committed first, so a retried batch starts from the
    same counts.
    """
    decisions_table = StoredTable(spark, output, "vote_decisions")
    usage_table = StoredTable(spark, output, "quota_used")
    seen_ids = SeenIds(StoredTable(spark, output, "vote_decisions_ids"), "attempt_id")
    out_of_order_table = StoredTable(spark, output, "vote_decisions_overtaken")

    def write_batch(attempts: DataFrame, label: str) -> None:
        record_out_of_order_ids(
            attempts, "attempt_id", seen_ids.highest(), out_of_order_table, label
        )
        members = read_table(spark, source, "members")
        books = read_table(spark, source, "books")
        election = Election(attempts, members, books, quota)
        previous_usage = read_state_for_batch(
            attempts, usage_table, VOTER_KEYS, prune_by="round_no"
        )
        decisions = save_step(
            election.decisions(previous_usage, drop_copies=False).drop("book_id")
        )
        member_votes_left = when(col("outcome") != UNAUTHORIZED, col("votes_left"))
        decisions_table.append(
            decisions.withColumn("votes_left", member_votes_left), label=label
        )
        accepted_by_voter = decisions.filter(col("outcome") == ACCEPTED).groupBy(
            *VOTER_KEYS
        )
        updated_usage = accepted_by_voter.agg(
            (quota - F.min("votes_left")).alias("used")
        )
        usage_table.upsert(updated_usage, VOTER_KEYS, label, partition_by=["round_no"])

    attempts_stream = read_log_stream(spark, source, "vote_attempts", pace).drop(
        "voted_at"
    )
    run_deduplicated_stream(
        attempts_stream, seen_ids, write_batch, output, "vote_quota", pace
    )


def stream_vote_quota(spark: SparkSession, source: Folders) -> DataFrame:
    """Accept or reject each vote under the three-vote quota and report the votes left. Decisions are final."""
    return run_and_read_table(
        spark, source, run_stream_vote_quota, "vote_decisions", DECISIONS_SCHEMA
    )


def _aggregate_hourly_counts(attempts: DataFrame, books: DataFrame) -> DataFrame:
    flagged_attempts = with_match_flag(attempts, books, ["book_id"], "is_book")
    return flagged_attempts.groupBy(*HOUR_KEYS).agg(
        count("*").alias("attempts"),
        count_if(isnull("member_id")).alias("anonymous"),
        count_if(~col("is_book")).alias("unknown_book"),
    )


def run_stream_hourly_votes(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Merge each batch into the hourly totals in ``hourly_votes``, no matter how late its events are.

    ``hourly_senders`` stores a bitmap of each hour's members, so the exact distinct count increases by the number
    of newly set bits. The hourly totals are committed first, so a retried batch sets the same bits.
    """
    hourly_table = StoredTable(spark, output, "hourly_votes")
    senders_table = StoredTable(spark, output, "hourly_senders")
    seen_ids = SeenIds(StoredTable(spark, output, "hourly_votes_ids"), "attempt_id")

    def write_batch(attempts: DataFrame, label: str) -> None:
        batch_bitmap = save_step(build_bitmap(attempts, "member_id", HOUR_KEYS))
        updated_words = get_updated_words(
            read_state_for_batch(
                batch_bitmap, senders_table, SENDER_BITMAP_KEYS, prune_by="hour_start"
            ),
            batch_bitmap,
            HOUR_KEYS,
        )
        partial_counts = _aggregate_hourly_counts(
            attempts, read_table(spark, source, "books")
        ).unionByName(
            updated_words.select(*HOUR_KEYS, col("gained").alias("senders")),
            allowMissingColumns=True,
        )
        if (
            previous_counts := read_state_for_batch(
                attempts, hourly_table, HOUR_KEYS, prune_by="hour_start"
            )
        ) is not None:
            partial_counts = partial_counts.unionByName(previous_counts)
        sum_exprs = (
            zeroifnull(F.sum(column)).alias(column)
            for column in partial_counts.drop(*HOUR_KEYS).columns
        )
        hourly_table.upsert(
            partial_counts.groupBy(*HOUR_KEYS).agg(*sum_exprs), HOUR_KEYS, label
        )
        senders_table.upsert(updated_words.drop("gained"), SENDER_BITMAP_KEYS, label)

    attempts_stream = read_log_stream(spark, source, "vote_attempts", pace)
    hourly_stream = attempts_stream.withColumn(
        "hour_start", truncate_to_hour("voted_at")
    ).drop("round_no", "voted_at")
    run_deduplicated_stream(
        hourly_stream, seen_ids, write_batch, output, "hourly_votes", pace
    )


def stream_hourly_votes(spark: SparkSession, source: Folders) -> DataFrame:
    """Count total, anonymous and unknown-book attempts and distinct senders per event-time hour."""
    return run_and_read_table(
        spark, source, run_stream_hourly_votes, "hourly_votes", HOURLY_SCHEMA
    )
