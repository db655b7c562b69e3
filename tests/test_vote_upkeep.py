"""Tests for incremental vote table updates: each decision is recorded once and only affected rows are written."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyloom.plans import catalog, votes
from tallyloom.sources.stored import StoredTable
from tests.helpers import (
    at,
    books,
    fail_commits_to,
    get_file_mtimes,
    members,
    make_records,
    rows,
    read_stored_rows,
    write_tables,
)
from tests.test_ledgers import (
    VOTING_TABLES,
    ReferenceVoteLedger,
    make_skewed_election,
    deduplicate_and_sort,
    sample,
)


class ReferenceIncrementalLedger(ReferenceVoteLedger):
    """Reference vote ledger that also tracks changes to each book's counter by load date."""

    def __init__(self, tables: dict):
        super().__init__(tables)
        self.changes = defaultdict(Counter)
        self.load = date.min
        deletions = (
            row for row in tables["book_requests"] if row["request_kind"] == "delete"
        )
        latest_first = sorted(
            deletions, key=lambda row: row["requested_at"], reverse=True
        )
        self.deleted_on = {
            row["book_id"]: row["requested_at"].date() for row in latest_first
        }
        self.archived = []

    def end_votes(self, status: str, book_id: str | None = None) -> None:
        if status == "archived":
            self.archived = list(self.live)
        elif count := sum(vote["book_id"] == book_id for vote in self.live):
            self.changes[self.deleted_on[book_id], book_id]["removed"] += count
        super().end_votes(status, book_id)

    def judge(self, attempt: dict) -> tuple:
        self.load = max(self.load, attempt["voted_at"].date())
        while self.archived:
            self.changes[self.load, self.archived.pop()["book_id"]]["archived"] += 1
        if (decision := super().judge(attempt))[0] == "ACCEPTED":
            self.changes[self.load, attempt["book_id"]]["added"] += 1
        return decision

    def feed(self, tables: dict) -> list[tuple]:
        self.replay(tables)
        counters, feed_rows = Counter(), []
        for (load_date, book_id), change in sorted(self.changes.items()):
            votes_before = counters[book_id]
            counts = [change[name] for name in ("added", "removed", "archived")]
            counters[book_id] += 2 * counts[0] - sum(counts)
            feed_rows.append(
                (load_date, book_id, votes_before, *counts, counters[book_id])
            )
        return feed_rows


def write_vote_attempts(source: str, *attempts: tuple) -> str:
    records = make_records(
        "attempt_id round_no member_id book_id", *attempts, voted_at=at(0)
    )
    write_tables(
        source,
        vote_attempts=records,
        members=members(*range(99)),
        books=books(*"abc"),
        book_requests=[],
    )
    return source


def read_last_written_rows(spark, output: str, table_name: str) -> list[dict]:
    latest_dir = Path(
        StoredTable(spark, output, table_name).folders()[-1].removeprefix("file:")
    )
    return [
        row
        for part_file in latest_dir.rglob("part-*")
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]


def test_late_and_out_of_order_votes_are_rejected_once_without_reclosing_round(
    spark, source, output
):
    log = [(1, 1, 1, "a"), (2, 1, 1, "a"), (3, 1, 1, "b"), (10, 2, 1, "a")]
    for late_attempts in ([], [(11, 1, 2, "a")], [(12, 1, 2, "a"), (5, 1, 1, "a")]):
        votes.run_vote_ledger_replay(
            spark, write_vote_attempts(source, *(log := log + late_attempts)), output
        )
    votes.run_vote_intake(
        spark, write_vote_attempts(source, *log, (13, 1, 3, "a")), output
    )
    assert read_stored_rows(spark, output, "refused_votes", "attempt_id reason") == [
        (attempt_id, "ROUND_CLOSED") for attempt_id in (5, 11, 12, 13)
    ]
    assert read_stored_rows(spark, output, "vote_ledger", "attempt_id") == list(
        zip([1, 2, 3, 5, 10, 11, 12, 13])
    )
    assert read_stored_rows(
        spark, output, "closed_rounds", "round_no votes_cleared"
    ) == [(1, 3)]
    assert read_stored_rows(spark, output, "vote_archive", "attempt_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert read_stored_rows(spark, output, "vote_counters") == [(2, "a", 1)]


def test_new_attempt_skips_closed_round_partitions_and_writes_one_counter(
    spark, source, output
):
    log = [
        (attempt_id, 1 + attempt_id // 90, attempt_id % 90, "abc"[attempt_id % 3])
        for attempt_id in range(270)
    ]
    votes.run_vote_counter_feed(spark, write_vote_attempts(source, *log), output)
    votes.run_vote_intake(spark, source, output)
    for part_file in Path(output).rglob("round_no=[12]/part-*"):
        # Deliberately corrupt the closed rounds' files so that any job that reads them fails.
        part_file.write_bytes(b"unreadable")
    for run_no, job in enumerate(
        [votes.run_vote_counter_feed, votes.run_vote_intake], start=1
    ):
        job(
            spark,
            write_vote_attempts(source, *(log := [*log, (300 + run_no, 3, 1, "b")])),
            output,
        )
        assert [
            row["attempt_id"]
            for row in read_last_written_rows(spark, output, "vote_log")
        ] == [300 + run_no]
        assert [
            row["votes"]
            for row in read_last_written_rows(spark, output, "vote_counters")
        ] == [30 + run_no]
    assert read_stored_rows(spark, output, "vote_counters") == [
        (3, "a", 30),
        (3, "b", 32),
        (3, "c", 30),
    ]


def test_chained_jobs_over_random_batches_record_each_vote_exactly_once(
    spark, source, output
):
    tables = make_skewed_election()
    rng = random.Random(8)
    log = deduplicate_and_sort(tables["vote_attempts"], "attempt_id")
    jobs = [
        votes.run_vote_intake,
        votes.run_vote_ledger_replay,
        catalog.run_book_delete_cascade,
        votes.run_vote_round_close,
        votes.run_vote_ledger_replay,
    ]
    for step, job in enumerate(jobs, start=1):
        attempts = [
            row for row in log[: 120 * step] if step == len(jobs) or rng.random() < 0.9
        ]
        write_tables(
            source,
            **tables
            | {
                "vote_attempts": attempts,
                "book_requests": tables["book_requests"][: 9 * step],
            },
        )
        job(spark, [output, source], output)

    decisions = read_stored_rows(
        spark, output, "vote_ledger", "attempt_id round_no book_id outcome"
    )
    assert [attempt_id for attempt_id, *_ in decisions] == [
        row["attempt_id"] for row in log
    ]
    assert read_stored_rows(spark, output, "closed_rounds", "round_no") == [(1,), (2,)]
    deleted_ids = {
        book_id
        for (book_id,) in read_stored_rows(spark, output, "deleted_books", "book_id")
    }
    valid_votes = [
        row[:3]
        for row in decisions
        if row[3] == "ACCEPTED" and row[2] not in deleted_ids
    ]
    live_votes, archived_votes = (
        read_stored_rows(spark, output, name, "attempt_id round_no book_id")
        for name in ("vote_log", "vote_archive")
    )
    assert (
        live_votes
        and sorted(
            live_votes + [row for row in archived_votes if row[2] not in deleted_ids]
        )
        == valid_votes
    )
    assert dict(
        read_stored_rows(spark, output, "vote_counters", "book_id votes")
    ) == Counter(row[2] for row in live_votes)
    assert (
        max(Counter(read_stored_rows(spark, output, "vote_log", "member_id")).values())
        <= 3
    )


def test_counter_feed_matches_reference_on_sample_data(spark, data_dir):
    tables = sample(data_dir / "sf0.01", *VOTING_TABLES)
    assert rows(
        votes.vote_counter_feed(spark, str(data_dir / "sf0.01"))
    ) == ReferenceIncrementalLedger(tables).feed(tables)


def test_counter_feed_matches_reference_across_incremental_runs_and_commit_failures(
    spark, source, output
):
    tables = make_skewed_election()
    tables["book_requests"] = [
        row for row in tables["book_requests"] if row["request_id"] % 20 < 17
    ]
    log = deduplicate_and_sort(tables["vote_attempts"], "attempt_id")
    load_dates = list(accumulate((row["voted_at"].date() for row in log), max))
    runs = [
        (date.min, load_dates[150], []),
        (load_dates[150], load_dates[330], ["vote_counters"]),
        (load_dates[330], date.max, ["counter_feed"]),
    ]
    for start_date, end_date, failing_tables in runs:
        attempts = [
            row
            for row, load_date in zip(log, load_dates)
            if start_date <= load_date < end_date
        ]
        deletions = [
            row
            for row in tables["book_requests"]
            if start_date <= row["requested_at"].date() < end_date
        ]
        write_tables(
            source,
            **tables
            | {"vote_attempts": attempts + log[:3], "book_requests": deletions},
        )
        for table_name in failing_tables:
            with fail_commits_to(table_name), pytest.raises(
                OSError, match="made-up crash"
            ):
                votes.run_vote_counter_feed(spark, source, output)
        if failing_tables != ["vote_counters"]:
            votes.run_vote_counter_feed(spark, source, output)
    reference = ReferenceIncrementalLedger(tables)
    assert read_stored_rows(spark, output, "counter_feed") == reference.feed(tables)
    assert dict(
        read_stored_rows(spark, output, "vote_counters", "book_id votes")
    ) == Counter(vote["book_id"] for vote in reference.live)
    mtimes_before = get_file_mtimes(output)
    votes.run_vote_counter_feed(spark, source, output)
    assert get_file_mtimes(output) == mtimes_before
