"""Streaming results must match the batch SQL over the full log, across micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.registry import JOBS, QUERIES
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.arrivals import TriggerConfig
from tests.helpers import (
    at,
    books,
    members,
    make_records,
    rows,
    read_stored_rows,
    write_rows,
    write_tables,
)

# Stream name -> (source log, result table, last table committed in each micro-batch).
STREAMS = {
    "stream_vote_tally": ("vote_attempts", "live_tally", "live_tally"),
    "stream_vote_quota": ("vote_attempts", "vote_decisions", "quota_used"),
    "stream_hourly_votes": ("vote_attempts", "hourly_votes", "hourly_votes"),
    "stream_resend_cooldown": (
        "member_requests",
        "resend_decisions",
        "resend_decisions",
    ),
    "stream_code_lifecycle": ("member_requests", "redemptions", "redemptions"),
    "stream_funnel_progress": ("site_events", "funnel_positions", "funnel_positions"),
    "stream_catalog_changes": ("book_requests", "live_books", "live_books"),
}
NUM_BATCHES = 4


def write_log_batch(log: pa.Table, folder: Path, batch_index: int) -> None:
    """Write one batch of a log as a Parquet file, with duplicates of every seventh previously delivered row.

    Later batches get a modification time a month older than the first, to simulate a restored backlog.
    """
    start, end = (
        log.num_rows * boundary // NUM_BATCHES
        for boundary in (batch_index, batch_index + 1)
    )
    path = folder / f"{batch_index}.parquet"
    pq.write_table(log.take([*range(start, end), *range(0, start, 7)]), path)
    os.utime(path, (1_700_000_000 + batch_index - 30 * 86_400 * (batch_index > 0),) * 2)


def test_rejected_request_does_not_reset_cooldown(spark, source):
    request_times = [
        (request_id, at(seconds))
        for request_id, seconds in enumerate([0, 40, 70, 130, 10])
    ]
    requests = make_records(
        "request_id requested_at",
        *request_times,
        request_kind="code_request",
        login_name=" Ann\t",
    )
    write_tables(source, member_requests=requests)
    assert rows(QUERIES["stream_resend_cooldown"](spark, source)) == [
        (0, "ann", True, 0),
        (1, "ann", False, 20),
        (2, "ann", True, 0),
        (3, "ann", True, 0),
        (4, "ann", False, 180),
    ]


def test_late_arriving_visit_updates_funnel_position(spark, source, output):
    def process_batch(file_stem: str, *events: tuple) -> list[tuple]:
        batch = make_records("event_id event_kind occurred_at", *events, visitor_id=1)
        write_rows(
            f"{source}/site_events.parquet/{file_stem}.parquet", "site_events", batch
        )
        JOBS["stream_funnel_progress"](spark, source, output)
        return read_stored_rows(
            spark,
            output,
            "funnel_positions",
            "deepest_stage visit_at register_at trial_at",
        )

    initial_events = [
        (1, "register", at(10)),
        (2, "trial", at(10)),
        (3, "trial", at(20)),
        (4, "visit", at(30)),
    ]
    assert process_batch("first", *initial_events) == [(1, at(30), None, None)]
    assert process_batch("late", (5, "visit", at(0))) == [(3, at(0), at(10), at(20))]


def test_only_candidate_funnel_steps_are_stored_for_high_volume_visitor(
    spark, source, output
):
    visits = [(event_id, "visit", at(event_id)) for event_id in range(10, 500)]
    other_events = [
        (1, "register", at(1)),
        (2, "register", at(20)),
        (3, "register", at(30)),
        (4, "pay", at(40)),
    ]
    events = make_records(
        "event_id event_kind occurred_at", *visits, *other_events, visitor_id=1
    )
    write_tables(source, site_events=events)
    JOBS["stream_funnel_progress"](spark, source, output)
    assert read_stored_rows(spark, output, "funnel_steps", "at step") == [
        (at(1), "register"),
        (at(10), "visit"),
        (at(20), "register"),
        (at(40), "pay"),
    ]


def test_running_stream_picks_up_new_files(spark, source, output):
    write_tables(source, books=books("a"))
    Path(source, "vote_attempts.parquet").mkdir()
    tally_table = StoredTable(spark, output, "live_tally")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_vote_tally"],
            spark,
            source,
            output,
            TriggerConfig(every="1 second"),
        )
        try:
            for batch_id in range(2):
                attempt = {
                    "attempt_id": batch_id,
                    "round_no": 1,
                    "book_id": "a",
                    "voted_at": at(batch_id),
                }
                write_rows(f"{source}/draft", "vote_attempts", [attempt])
                Path(source, "draft").rename(
                    f"{source}/vote_attempts.parquet/{batch_id}.parquet"
                )
                deadline = time.monotonic() + 120
                while not (
                    tally_table.has(f"vote_tally.{batch_id}")
                    or future.done()
                    or time.monotonic() > deadline
                ):
                    time.sleep(0.2)
                assert rows(tally_table.read(), "votes") == [(batch_id + 1,)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()


def test_empty_source_directory_returns_empty_result(spark, source):
    Path(source, "vote_attempts.parquet").mkdir()
    assert QUERIES["stream_vote_tally"](spark, source).isEmpty()


def test_out_of_order_attempt_is_evaluated_and_reported(spark, source, output):
    write_tables(source, books=books("a"), members=members(1))
    for file_stem, attempt_ids in {"first": [0, 1, 3], "second": [2, 3, 4]}.items():
        attempts = make_records(
            "attempt_id", *zip(attempt_ids), round_no=1, member_id=1, book_id="a"
        )
        write_rows(
            f"{source}/vote_attempts.parquet/{file_stem}.parquet",
            "vote_attempts",
            attempts,
        )
        JOBS["stream_vote_quota"](spark, source, output)
    assert read_stored_rows(spark, output, "vote_decisions", "attempt_id outcome")[
        2
    ] == (2, "VOTE_LIMIT_REACHED")
    assert read_stored_rows(spark, output, "vote_decisions_overtaken") == [(2, 3)]


def test_superseded_steps_are_dropped(spark, source, output, monkeypatch):
    monkeypatch.setattr("tallyloom.streaming.funnel.MAX_PENDING_UPSERTS", 1)
    for event_id in (2, 1):
        visit = make_records(
            "event_id occurred_at",
            (event_id, at(event_id)),
            visitor_id=1,
            event_kind="visit",
        )
        write_rows(
            f"{source}/site_events.parquet/{event_id}.parquet", "site_events", visit
        )
        JOBS["stream_funnel_progress"](spark, source, output)
    assert read_stored_rows(spark, output, "funnel_steps", "at") == [(at(1),)]
