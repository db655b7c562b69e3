"""Close finished voting rounds. The latest round stays open; all earlier rounds are closed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.plans.votes.ballots import VOTE_QUOTA, Election
from tallyloom.plans.votes.store import VoteStore, summarise_closed_rounds
from tallyloom.session import save_step
from tallyloom.sources.tables import Folders


def _is_round_finished(rounds: DataFrame) -> Column:
    """Return a predicate matching rounds before the latest. Comparing to a literal enables predicate pushdown."""
    (open_round,) = rounds.agg(F.max("round_no")).first()
    return col("round_no") < lit(open_round)


def vote_round_close(
    spark: SparkSession, source: Folders, quota: int = VOTE_QUOTA
) -> DataFrame:
    """Summarise what closing each finished round clears and archives: votes, voters, books and timestamps."""
    election = Election.read(spark, source, quota)
    is_finished = _is_round_finished(election.rounds)
    cleared_votes = election.accepted_votes().filter(is_finished)
    return summarise_closed_rounds(
        election.rounds.filter(is_finished), cleared_votes, election.books
    )


def run_vote_round_close(
    spark: SparkSession,
    source: Folders,
    output: str,
    archive: bool = True,
    closed_at: datetime | None = None,
    quota: int = VOTE_QUOTA,
) -> None:
    """Move the stored votes of finished rounds to ``vote_archive`` and append the rounds to ``closed_rounds``.

    Pending attempts are processed first. Closing a round is final and idempotent. If ``archive`` is false,
    the votes are removed from the log and the counters without being archived.
    """
    election = Election.read(spark, source, quota)
    store = VoteStore(spark, output)
    store.judge(election)
    open_rounds = save_step(
        store.in_open_rounds(store.ledger()).select("round_no").distinct()
    )
    finished_rounds = open_rounds.filter(_is_round_finished(open_rounds))
    store.close(
        finished_rounds,
        store.live_votes(),
        store.listed(election.books),
        archive,
        closed_at,
    )
    store.publish()
