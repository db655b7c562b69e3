"""Vote intake: accept or reject each attempt, and update the vote log and counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.ordering import running_total
from tallyloom.plans.votes.ballots import LOG_COLUMNS, VOTE_QUOTA, Election
from tallyloom.plans.votes.store import ROUND_KEYS, VoteStore, is_accepted
from tallyloom.session import materialize
from tallyloom.sources.tables import Folders


def build_receipts(decisions: DataFrame) -> DataFrame:
    """Build the response to each attempt. ``votes_left`` and ``book_votes`` are null for rejected attempts."""
    accepted = decisions.filter(is_accepted())
    rejected = decisions.filter(~is_accepted()).drop("votes_left")
    with_totals = running_total(
        accepted, "book_votes", "attempt_id", ["book_id", "round_no"]
    )
    return with_totals.unionByName(rejected, allowMissingColumns=True)


def vote_intake(
    spark: SparkSession,
    source: Folders,
    quota: int = VOTE_QUOTA,
    quota_first: bool = False,
) -> DataFrame:
    """Validate each vote attempt against membership, the catalog and the vote quota, in that order.

    Accepted votes also include the member's remaining votes and the book's running total for the round. If
    ``quota_first`` is true, the quota is checked before the catalog.
    """
    decisions = Election.read(spark, source, quota, quota_first).decisions()
    return build_receipts(materialize(decisions.drop("voted_at")))


def run_vote_intake(
    spark: SparkSession,
    source: Folders,
    output: str,
    quota: int = VOTE_QUOTA,
    quota_first: bool = False,
) -> None:
    """Write ``vote_log``, ``vote_counters`` and ``refused_votes``, each partitioned by voting round.

    Only attempts not yet in the ``VoteStore`` are processed, and decisions are final. Reruns therefore never
    double-count a vote, and quota freed by a deletion is available only to new attempts.
    """
    store = VoteStore(spark, output)
    store.judge(Election.read(spark, source, quota, quota_first))
    store.publish()
    checkpoint = store.reflected_by("refused_votes")
    current = store.position()
    if not checkpoint or checkpoint.vote_ledger != current.vote_ledger:
        table = store.table("refused_votes")
        rejected = store.ledger(since=checkpoint).filter(~is_accepted())
        write = table.append if checkpoint else table.replace
        write(
            rejected.select(*LOG_COLUMNS, col("outcome").alias("reason")),
            ROUND_KEYS,
            label=current.label,
        )
