"""Per-member voting views: quota usage and vote documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, struct

from tallyloom.functions.times import format_iso_timestamp
from tallyloom.operators.joins import cross_join_values
from tallyloom.operators.ranking import with_quota_usage
from tallyloom.plans.votes.ballots import VOTE_QUOTA, VOTER_KEYS, Election
from tallyloom.plans.votes.store import ROUND_KEYS, VoteStore
from tallyloom.sources.json_documents import build_nested_json
from tallyloom.sources.tables import Folders


def member_quota_usage(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return votes used, votes left and books chosen per member and round, including members who did not vote."""
    election = Election.read(spark, source, quota)
    voters = cross_join_values(election.members.select("member_id"), election.rounds)
    return with_quota_usage(
        voters, election.accepted_votes(), VOTER_KEYS, "attempt_id", "book_id", quota
    ).select(
        "round_no",
        "member_id",
        col("used").alias("votes_used"),
        col("left").alias("votes_left"),
        array_join("items", ",").alias("books_chosen"),
    )


def _build_voter_documents(votes: DataFrame) -> DataFrame:
    vote = struct(
        col("book_id").alias("bookId"),
        format_iso_timestamp("voted_at").alias("createdAt"),
    )
    documents = build_nested_json(
        votes, VOTER_KEYS, "attempt_id", {"userId": "member_id"}, "votes", vote
    )
    return documents.select("round_no", "member_id", "total", "document")


def member_vote_documents(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Return one JSON document per voter and round, with their accepted votes in order and the total."""
    return _build_voter_documents(Election.read(spark, source, quota).accepted_votes())


def run_member_vote_documents(
    spark: SparkSession, source: Folders, output: str, quota: int = VOTE_QUOTA
) -> None:
    """Overwrite ``member_votes`` with the documents as UTF-8 JSON Lines, partitioned by round.

    Decisions already stored in the output folder take precedence.
    """
    store = VoteStore(spark, output)
    documents = _build_voter_documents(
        store.counted_votes(Election.read(spark, source, quota))
    )
    store.table("member_votes").replace(
        documents.select("document", "round_no"), ROUND_KEYS, "text"
    )
