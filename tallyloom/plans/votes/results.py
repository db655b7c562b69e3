"""Voting results: leaderboards, leaders and trends. Ties are broken by catalog order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, trunc

from tallyloom.functions.numbers import percent
from tallyloom.functions.times import date_of
from tallyloom.operators.joins import cross_join_values, zero_fill_join
from tallyloom.operators.ordering import first_n_per_key
from tallyloom.operators.ranking import (
    is_leader,
    build_leaderboard,
    find_leaders,
    share_of_total,
    count_votes,
    with_vote_totals,
)
from tallyloom.plans.votes.ballots import CANDIDATE_KEYS, VOTE_QUOTA, Election
from tallyloom.plans.votes.store import VoteStore
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_table

PODIUM_SIZE = 3
PERIODS = ("week", "month")


def results_board(election: Election, votes: DataFrame) -> DataFrame:
    """Build one row per book and round, with its votes, share, rank, badge and leader flag."""
    candidates = cross_join_values(
        election.books.select("book_id", "pos"), election.rounds
    )
    counts = materialize(
        zero_fill_join(candidates, count_votes(votes, CANDIDATE_KEYS), CANDIDATE_KEYS)
    )
    return with_vote_totals(
        build_leaderboard(counts, ["round_no"], "pos", PODIUM_SIZE),
        counts,
        ["round_no"],
    ).select(
        *CANDIDATE_KEYS,
        "votes",
        "total_votes",
        share_of_total().alias("share_pct"),
        "place",
        "badge",
        is_leader().alias("is_leader"),
    )


def vote_results_board(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return the full results of each round: every book's votes, share, rank, badge and leader flag."""
    election = Election.read(spark, source, quota)
    return results_board(election, election.accepted_votes())


def run_vote_results_board(
    spark: SparkSession, source: Folders, output: str, quota: int = VOTE_QUOTA
) -> None:
    """Write ``results_board``, with titles and authors, and ``top_three``, both partitioned by round.

    Decisions already stored in the output folder take precedence. A round without votes has no top three.
    """
    election = Election.read(spark, source, quota)
    book_details = election.books.select("book_id", "title", "author")
    votes = VoteStore(spark, output).counted_votes(election)
    board = materialize(results_board(election, votes).join(book_details, "book_id"))
    top_three = board.filter((col("place") <= PODIUM_SIZE) & (col("total_votes") > 0))
    publish(output, partition_by=["round_no"], results_board=board, top_three=top_three)


def vote_leaders(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return the books tied for the most votes in each round, without ranking the rest."""
    election = Election.read(spark, source, quota)
    counts = materialize(count_votes(election.accepted_votes(), CANDIDATE_KEYS))
    return (
        find_leaders(counts, ["round_no"])
        .join(election.books, "book_id")
        .select(
            *CANDIDATE_KEYS,
            "title",
            "votes",
            "total_votes",
            share_of_total().alias("share_pct"),
        )
    )


def open_vote_tally(spark: SparkSession, source: Folders) -> DataFrame:
    """Count votes per book with no login or quota checks, adding the grand total and the number of books."""
    attempts = (
        read_table(spark, source, "vote_attempts")
        .select("attempt_id", "book_id")
        .distinct()
    )
    books = read_table(spark, source, "books").select("book_id", "title")
    counts = materialize(
        zero_fill_join(books, count_votes(attempts, ["book_id"]), ["book_id"])
    )
    totals = counts.agg(
        struct(F.sum("votes").alias("total_votes"), count("*").alias("books"))
    )
    return counts.withColumn("totals", totals.scalar()).select(
        *counts.columns, "totals.*"
    )


def top_books_by_period(
    votes: DataFrame, books: DataFrame, top_n: int = PODIUM_SIZE
) -> DataFrame:
    """Return the ``top_n`` books by votes for each item type in every calendar week and month."""
    group_keys = ["period_kind", "period_start", "item_type"]
    period_starts = {period: trunc(date_of("voted_at"), period) for period in PERIODS}
    by_period = votes.withColumns(period_starts).unpivot(
        "book_id", list(PERIODS), "period_kind", "period_start"
    )
    counts = count_votes(by_period, ["period_kind", "period_start", "book_id"]).join(
        books, "book_id"
    )
    top_books = first_n_per_key(
        counts, group_keys, [desc("votes"), "pos"], top_n, rank="place"
    )
    return top_books.select(*group_keys, "place", "book_id", "title", "votes")


def period_leaderboards(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return the top three books by votes for each item type in every calendar week and month."""
    election = Election.read(spark, source, quota)
    return top_books_by_period(election.accepted_votes(), election.books)


def compute_daily_trend(votes: DataFrame) -> DataFrame:
    """Compute ``votes``, ``running_votes`` and ``day_share_pct`` per round, book and ``vote_date``."""
    daily = materialize(
        count_votes(votes, [*CANDIDATE_KEYS, date_of("voted_at").alias("vote_date")])
    )
    # Window partitions stay small: a book has one row per day here, regardless of its vote count.
    running_window = Window.partitionBy(*CANDIDATE_KEYS).orderBy("vote_date")
    return with_vote_totals(daily, daily, ["round_no", "vote_date"]).select(
        *daily.columns,
        F.sum("votes").over(running_window).alias("running_votes"),
        percent("votes", "total_votes").alias("day_share_pct"),
    )


def daily_vote_trend(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return each book's daily votes, running total within the round, and share of the day's votes."""
    return compute_daily_trend(Election.read(spark, source, quota).accepted_votes())
