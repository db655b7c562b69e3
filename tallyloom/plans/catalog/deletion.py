"""Cascading deletes of books and their votes, refunding the quota those votes used.

Votes are evaluated against the pre-deletion catalog, so a delete never causes a rejected attempt to be accepted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyloom.operators.intervals import NEVER
from tallyloom.operators.joins import with_match_flag, anti_join
from tallyloom.operators.ranking import remaining_quota
from tallyloom.plans.votes.ballots import VOTE_QUOTA, Election
from tallyloom.plans.votes.ledger import find_books_to_delete
from tallyloom.plans.votes.store import VoteStore, is_accepted
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders, read_requests, read_table


def _read_delete_requests(spark: SparkSession, source: Folders) -> DataFrame:
    return read_requests(spark, source, "book_requests", "delete", columns=["book_id"])


def quota_refunds(
    votes: DataFrame, deletions: DataFrame, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Count removed votes, retained votes and remaining quota per voter and round after the deletions."""
    flagged_votes = with_match_flag(
        votes, deletions.select("book_id").distinct(), ["book_id"], "is_deleted"
    )
    retained_count = count_if(~col("is_deleted"))
    return flagged_votes.groupBy("round_no", "member_id").agg(
        count_if("is_deleted").cast("int").alias("votes_removed"),
        retained_count.cast("int").alias("votes_kept"),
        remaining_quota(retained_count, quota).alias("votes_left"),
    )


def book_delete_cascade(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA, cascade: bool = True
) -> DataFrame:
    """Return each voter's removed votes, retained votes and remaining quota after the requested deletions.

    If ``cascade`` is false, the votes remain as orphaned records and still count against the quota.
    """
    votes = Election.read(spark, source, quota).accepted_votes()
    return quota_refunds(
        votes, _read_delete_requests(spark, source).filter(lit(cascade)), quota
    )


def run_book_delete_cascade(
    spark: SparkSession,
    source: Folders,
    output: str,
    quota: int = VOTE_QUOTA,
    cascade: bool = True,
) -> None:
    """Delete the requested books from ``vote_log``, ``vote_counters``, ``vote_archive`` and ``books``.

    Pending vote attempts are evaluated first. Deletions are recorded in ``deleted_books``, making them
    permanent and the job idempotent. Also writes ``quota_refunds``, and ``unknown_deletions`` for requests
    that match no book. The catalog is written last so that an interrupted run cannot leave orphaned votes.
    If ``cascade`` is false, books are only removed from the catalog.
    """
    election = Election.read(spark, source, quota)
    store = VoteStore(spark, output)
    requests = materialize(_read_delete_requests(spark, source))
    store.judge(election)
    books_to_delete = find_books_to_delete(
        read_table(spark, source, "book_requests"), store.listed(election.books)
    )
    deletion_cols = {"before_attempt": lit(-NEVER), "cascade": lit(cascade)}
    store.record(
        "deleted_books",
        books_to_delete.withColumns(deletion_cols).select(
            "book_id", "pos", *deletion_cols, "requested_at"
        ),
    )

    deleted_books = store.ledger("deleted_books")
    store.purge_archive(deleted_books.filter("cascade"))
    store.publish()
    tables = {
        "quota_refunds": quota_refunds(
            store.ledger().filter(is_accepted()), deleted_books.filter("cascade"), quota
        ),
        "unknown_deletions": anti_join(
            store.listed(requests), election.books, ["book_id"]
        ),
        "books": store.listed(election.books),
    }
    for name, df in tables.items():
        store.table(name).replace_if_changed(df)
