"""Tests for the voting jobs, using a small election dataset."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyloom.plans import catalog, votes
from tallyloom.sources.stored import StoredTable
from tests.helpers import (
    START_TIME,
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

VOTE_ATTEMPTS = [
    (1, 1, 1, "a"),
    (2, 1, 1, "A"),
    (3, 1, 1, "a"),
    (3, 1, 1, "a"),
    (4, 1, 1, "\t"),
    (5, 1, 1, "b"),
    (6, 1, 1, "c"),
    (7, 1, None, None),
    (8, 1, 2, "b"),
    (9, 2, 99, "a"),
    (10, 3, 1, "c"),
]


def write_election_tables(source: str, attempts=VOTE_ATTEMPTS) -> str:
    """Write the election source tables and return the source path.

    Timestamps decrease as attempt_id increases, to verify that jobs use arrival order rather than event time.
    """
    timestamped_attempts = [(*attempt, at(-attempt[0])) for attempt in attempts]
    records = make_records(
        "attempt_id round_no member_id book_id voted_at", *timestamped_attempts
    )
    write_tables(
        source,
        vote_attempts=records,
        members=members(1, 2, 3),
        books=books("a", "b", "c", "d"),
    )
    return source


def test_intake_validates_attempts_and_is_idempotent(spark, source, output):
    outcomes_df = votes.vote_intake(spark, write_election_tables(source))
    assert rows(outcomes_df, "attempt_id outcome votes_left book_votes") == [
        (1, "ACCEPTED", 2, 1),
        (2, "BOOK_NOT_FOUND", None, None),
        (3, "ACCEPTED", 1, 2),
        (4, "INVALID_BOOK_ID", None, None),
        (5, "ACCEPTED", 0, 1),
        (6, "VOTE_LIMIT_REACHED", None, None),
        (7, "UNAUTHORIZED", None, None),
        (8, "ACCEPTED", 2, 2),
        (9, "UNAUTHORIZED", None, None),
        (10, "ACCEPTED", 2, 1),
    ]
    for _ in range(2):
        votes.run_vote_intake(spark, source, output)
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [
        (1,),
        (3,),
        (5,),
        (8,),
        (10,),
    ]
    assert read_stored_rows(spark, output, "vote_counters") == [
        (1, "a", 2),
        (1, "b", 2),
        (3, "c", 1),
    ]
    assert len(read_stored_rows(spark, output, "refused_votes", "reason")) == 5


def test_applies_custom_quota(spark, source):
    outcomes_df = votes.vote_intake(spark, write_election_tables(source), quota=1)
    assert rows(
        outcomes_df.filter("outcome = 'ACCEPTED'"), "attempt_id votes_left"
    ) == [(1, 0), (8, 0), (10, 0)]
    usage_df = votes.member_quota_usage(spark, source, quota=5).filter("round_no = 1")
    assert rows(usage_df, "member_id votes_left books_chosen") == [
        (1, 1, "a,a,b,c"),
        (2, 4, "b"),
        (3, 5, ""),
    ]


def test_open_tally_and_flood_alerts_count_distinct_attempts(spark, source):
    tally_df = votes.open_vote_tally(spark, write_election_tables(source))
    assert rows(tally_df, "book_id votes") == [("a", 3), ("b", 2), ("c", 2), ("d", 0)]
    assert set(rows(tally_df, "total_votes books")) == {(7, 4)}
    assert rows(
        votes.vote_flood_alerts(spark, source, daily_limit=6), "member_id attempts"
    ) == [(1, 7)]
    assert votes.vote_flood_alerts(spark, source, daily_limit=7).isEmpty()


def test_ties_share_the_lead_and_keep_catalog_order(spark, source):
    attempts = [
        (attempt_id, 1, 1 + attempt_id // 3, book_id)
        for attempt_id, book_id in enumerate("bbbaaacc")
    ]
    board_df = votes.vote_results_board(spark, write_election_tables(source, attempts))
    assert rows(board_df, "place book_id share_pct badge is_leader") == [
        (1, "a", 38, 1, True),
        (2, "b", 38, 2, True),
        (3, "c", 25, 3, False),
        (4, "d", 0, None, False),
    ]


def test_results_job_writes_board_and_top_three(spark, source, output):
    votes.run_vote_results_board(spark, write_election_tables(source), output)
    assert (
        len(read_stored_rows(spark, output, "results_board", "round_no title author"))
        == 12
    )
    assert read_stored_rows(
        spark, output, "top_three", "round_no place title badge"
    ) == [
        (1, 1, "A", 1),
        (1, 2, "B", 2),
        (1, 3, "C", None),
        (3, 1, "C", 1),
        (3, 2, "A", None),
        (3, 3, "B", None),
    ]


def test_round_close_archives_each_vote_exactly_once(spark, source, output):
    write_election_tables(source)
    with fail_commits_to("vote_log"), pytest.raises(OSError, match="made-up crash"):
        votes.run_vote_round_close(spark, source, output, closed_at=START_TIME)
    votes.run_vote_round_close(spark, source, output)
    archived_rows = read_stored_rows(
        spark, output, "vote_archive", "attempt_id closed_at"
    )
    assert archived_rows == [(attempt_id, START_TIME) for attempt_id in (1, 3, 5, 8)]
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [(10,)]
    assert read_stored_rows(spark, output, "vote_counters") == [(3, "c", 1)]
    assert read_stored_rows(spark, output, "closed_rounds") == [
        (1, 4, 2, 2, 4, at(-8), at(-1), True),
        (2, 0, 0, 0, 4, None, None, False),
    ]

    mtimes_before = get_file_mtimes(output)
    votes.run_vote_round_close(spark, source, output)
    assert get_file_mtimes(output) == mtimes_before

    votes.run_vote_round_close(
        spark, write_election_tables(source, [(10, 3, 1, "c"), (11, 4, 2, "d")]), output
    )
    assert read_stored_rows(spark, output, "vote_archive", "round_no") == [(1,)] * 4 + [
        (3,)
    ]
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [(11,)]


def test_round_close_with_archiving_disabled(spark, source, output):
    votes.run_vote_round_close(
        spark, write_election_tables(source), output, archive=False
    )
    assert not StoredTable(spark, output, "vote_archive").exists()
    assert read_stored_rows(spark, output, "closed_rounds", "archived") == [
        (False,),
        (False,),
    ]
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [(10,)]


def test_member_vote_documents_contain_accepted_votes(spark, source, output):
    votes.run_member_vote_documents(spark, write_election_tables(source), output)
    (data_dir,) = StoredTable(spark, output, "member_votes").folders()
    part_files = Path(data_dir.removeprefix("file:"), "round_no=1").glob("part-*")
    first_doc, second_doc = sorted(
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    )
    assert [vote["bookId"] for vote in json.loads(first_doc)["votes"]] == [
        "a",
        "a",
        "b",
    ]
    assert (
        second_doc
        == '{"userId":2,"total":1,"votes":[{"bookId":"b","createdAt":"2025-03-09T02:29:52.000Z"}]}'
    )


def test_book_deletion_refunds_quota_without_accepting_rejected_votes(
    spark, source, output
):
    deletions = make_records(
        "request_id book_id",
        (1, "a"),
        (2, "a"),
        (3, "B"),
        (4, None),
        request_kind="delete",
    )
    write_tables(write_election_tables(source), book_requests=deletions)
    for _ in range(2):
        catalog.run_book_delete_cascade(spark, source, output)
    assert read_stored_rows(spark, output, "quota_refunds") == [
        (1, 1, 2, 1, 2),
        (1, 2, 0, 1, 2),
        (3, 1, 0, 1, 2),
    ]
    assert read_stored_rows(spark, output, "books", "book_id") == [
        ("b",),
        ("c",),
        ("d",),
    ]
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [
        (5,),
        (8,),
        (10,),
    ]
    assert read_stored_rows(spark, output, "vote_counters") == [
        (1, "b", 2),
        (3, "c", 1),
    ]
    assert read_stored_rows(spark, output, "unknown_deletions") == [(3, "B"), (4, None)]


def test_intake_and_deletion_respect_closed_rounds(spark, source, output):
    deletions = make_records("request_id book_id", (1, "a"), request_kind="delete")
    write_tables(write_election_tables(source), book_requests=deletions)
    votes.run_vote_round_close(spark, source, output)
    for job in (votes.run_vote_intake, catalog.run_book_delete_cascade):
        job(spark, source, output)
        assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [(10,)]
    assert read_stored_rows(spark, output, "vote_archive", "attempt_id book_id") == [
        (5, "b"),
        (8, "b"),
    ]
    mtimes_before = get_file_mtimes(output)
    for source_dirs in (source, [output, source]):
        votes.run_vote_round_close(spark, source_dirs, output)
    assert get_file_mtimes(output) == mtimes_before


def test_closed_round_rejects_late_arriving_votes(spark, source, output):
    votes.run_vote_round_close(spark, write_election_tables(source), output)
    votes.run_vote_round_close(
        spark, write_election_tables(source, [(11, 4, 2, "d")]), output
    )
    votes.run_vote_intake(
        spark,
        write_election_tables(source, [VOTE_ATTEMPTS[0], (12, 1, 3, "a")]),
        output,
    )
    assert read_stored_rows(spark, output, "closed_rounds", "round_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert read_stored_rows(spark, output, "vote_archive", "attempt_id") == [
        (1,),
        (3,),
        (5,),
        (8,),
        (10,),
    ]
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [(11,)]
    assert read_stored_rows(spark, output, "refused_votes", "attempt_id reason")[
        -1
    ] == (12, "ROUND_CLOSED")


def test_refunded_quota_applies_only_to_new_attempts(spark, source, output):
    deletions = make_records("request_id book_id", (1, "a"), request_kind="delete")
    write_tables(write_election_tables(source), book_requests=deletions)
    votes.run_vote_intake(spark, [output, source], output)
    catalog.run_book_delete_cascade(spark, [output, source], output)
    mtimes_before = get_file_mtimes(output)
    for job in (catalog.run_book_delete_cascade, votes.run_vote_intake):
        job(spark, [output, source], output)
    assert get_file_mtimes(output) == mtimes_before
    write_election_tables(
        source,
        VOTE_ATTEMPTS + [(11 + i, 1, 1, book_id) for i, book_id in enumerate("addd")],
    )
    votes.run_vote_results_board(spark, [output, source], output)
    board_rows = read_stored_rows(
        spark, output, "results_board", "round_no book_id votes"
    )
    assert board_rows[:3] == [(1, "b", 2), (1, "c", 0), (1, "d", 2)]
    votes.run_vote_intake(spark, source, output)
    assert read_stored_rows(spark, output, "vote_log", "attempt_id") == [
        (5,),
        (8,),
        (10,),
        (12,),
        (13,),
    ]


def test_non_cascading_delete_leaves_orphaned_votes_that_use_quota(
    spark, source, output
):
    write_tables(
        write_election_tables(source),
        book_requests=make_records(
            "request_id book_id", (1, "a"), request_kind="delete"
        ),
    )
    catalog.run_book_delete_cascade(spark, source, output, cascade=False)
    assert read_stored_rows(spark, output, "books", "book_id") == [
        ("b",),
        ("c",),
        ("d",),
    ]
    assert len(read_stored_rows(spark, output, "vote_log")) == 5
    assert read_stored_rows(spark, output, "quota_refunds")[0] == (1, 1, 0, 3, 0)


def test_quota_first_changes_only_the_rejection_reason(spark, source):
    outcomes_df = votes.vote_intake(
        spark,
        write_election_tables(source, [*VOTE_ATTEMPTS, (11, 1, 1, "A")]),
        quota_first=True,
    )
    unknown_book_outcomes = rows(
        outcomes_df.filter("book_id = 'A'"), "attempt_id outcome"
    )
    assert unknown_book_outcomes == [(2, "BOOK_NOT_FOUND"), (11, "VOTE_LIMIT_REACHED")]


def test_leaders_include_ties_and_exclude_rounds_without_votes(spark, source):
    assert rows(votes.vote_leaders(spark, write_election_tables(source))) == [
        (1, "a", "A", 2, 4, 50),
        (1, "b", "B", 2, 4, 50),
        (3, "c", "C", 1, 1, 100),
    ]


def test_trends_and_leaderboards_group_by_vote_date(spark, source):
    sunday = datetime(2025, 3, 30, 23, 59, 59)
    monday = datetime(2025, 3, 31)
    attempts = [
        (1, "d", monday),
        *((1 + i // 2, book_id, sunday) for i, book_id in enumerate("dcba")),
    ]
    records = make_records(
        "attempt_id member_id book_id voted_at",
        *((i, *attempt) for i, attempt in enumerate(attempts)),
        round_no=1
    )
    write_tables(write_election_tables(source), vote_attempts=records * 2)
    trend_df = votes.daily_vote_trend(spark, source).filter("book_id = 'd'")
    assert rows(trend_df, "vote_date votes running_votes day_share_pct") == [
        (sunday.date(), 1, 1, 25),
        (monday.date(), 1, 2, 100),
    ]
    assert rows(
        votes.period_leaderboards(spark, source), "period_start item_type place book_id"
    ) == [
        *(
            (date(2025, 3, 1), None, place, book_id)
            for place, book_id in enumerate("dab", start=1)
        ),
        *(
            (date(2025, 3, 24), None, place, book_id)
            for place, book_id in enumerate("abc", start=1)
        ),
        (monday.date(), None, 1, "d"),
    ]
