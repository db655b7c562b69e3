"""Tests for streaming state: ID bitmaps and per-account codes in the state store."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyloom import streaming
from tallyloom.operators.id_sets import build_bitmap, compute_turnover
from tallyloom.plans import members
from tallyloom.session import GROUP_ROWS_CONF, create_constant_table
from tallyloom.sources import seen_ids
from tallyloom.sources.seen_ids import SeenIds
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.codes import GROUPS_PER_TASK, held_codes
from tests.helpers import (
    at,
    books,
    fail_commits_to,
    get_physical_plan,
    make_records,
    rows,
    override_spark_conf,
    read_stored_rows,
    write_rows,
    write_tables,
)

FEW_TASKS_CONF = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def queries(monkeypatch) -> list[StreamingQuery]:
    """Capture each streaming query when it is stopped."""
    stopped_queries = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (stopped_queries.append(query), original_stop(query)),
    )
    return stopped_queries


def append_member_requests(source: str, *requests: tuple) -> None:
    records = make_records(
        "request_id request_kind login_name requested_at code_ok", *requests
    )
    write_rows(
        f"{source}/member_requests.parquet/{requests[0][0]}.parquet",
        "member_requests",
        records,
    )


def test_seen_ids_are_exact_across_bigint_range(spark, output, monkeypatch):
    monkeypatch.setattr(seen_ids, "MAX_PENDING_UPSERTS", 1)
    monkeypatch.setattr(seen_ids, "MAX_NAMED_RANGES", 5)
    rng = random.Random(1)
    seen = SeenIds(StoredTable(spark, output, "ids"), "id")
    added_ids = set()
    range_centres = [0, 2**16, -(2**63) + 70, 2**63 - 70]
    for step in range(1, 5):
        ids = [
            rng.choice(range_centres[:step]) + rng.randrange(-70, 70)
            for _ in range(300)
        ]
        batch_df = create_constant_table(spark, zip(ids), "id bigint")
        assert rows(seen.unseen(batch_df)) == sorted(
            (id_,) for id_ in ids if id_ not in added_ids
        )
        seen.add(batch_df, f"step.{step}")
        added_ids.update(ids)
        assert seen.highest() == max(added_ids)


def test_seen_ids_are_stored_compactly_and_filtered_without_shuffle(spark, output):
    seen = SeenIds(StoredTable(spark, output, "ids"), "id")
    seen.add(spark.range(0, 3_000_000, 3), "first")
    assert seen.table.read().count() < 50
    unseen_df = seen.unseen(spark.range(0, 3_000_003, 3))
    assert rows(unseen_df) == [(3_000_000,)]
    assert "hashpartitioning" not in get_physical_plan(unseen_df)


def test_bitmap_turnover_matches_python_sets(spark):
    rng = random.Random(3)
    ids = [-(2**63), *range(-70, 70), 2**63 - 1]
    ids_by_period = {
        period: set(rng.sample(ids, 60))
        for period in (-(2**31), 1, 2, 3, 5, 6, 2**31 - 1)
    }
    input_rows = [
        (period, id_)
        for period, current in ids_by_period.items()
        for id_ in [*current, *current, None]
    ]

    def compute_expected_turnover(period: int) -> tuple:
        current, previous, following = (
            ids_by_period.get(period + offset, set()) for offset in (0, -1, 1)
        )
        seen = set().union(
            *(ids_by_period[other] for other in ids_by_period if other < period)
        )
        return period, *map(
            len,
            (
                current,
                current - seen,
                current & previous,
                (current & seen) - previous,
                current - following,
            ),
        )

    bitmaps_df = build_bitmap(
        create_constant_table(spark, input_rows, "period int, id bigint"),
        "id",
        ["period"],
    )
    assert rows(compute_turnover(bitmaps_df, "period")) == [
        compute_expected_turnover(period) for period in ids_by_period
    ]


@pytest.mark.parametrize("unlucky", ["hourly_senders", "hourly_votes_ids"])
def test_hourly_senders_are_deduplicated_and_stored_as_bitmap_words(
    spark, source, output, unlucky
):
    def append_votes(first_id: int, senders: list) -> None:
        attempts = make_records(
            "attempt_id member_id",
            *enumerate(senders, first_id),
            book_id="a",
            voted_at=at(0),
        )
        write_rows(
            f"{source}/vote_attempts.parquet/{first_id}.parquet",
            "vote_attempts",
            attempts,
        )

    write_tables(source, books=books("a"))
    append_votes(0, [*range(640), None])
    streaming.run_stream_hourly_votes(spark, source, output)
    append_votes(1_000, [5, 640, 640, -1])
    with fail_commits_to(unlucky), pytest.raises(StreamingQueryException):
        streaming.run_stream_hourly_votes(spark, source, output)
    streaming.run_stream_hourly_votes(spark, source, output)
    assert read_stored_rows(
        spark, output, "hourly_votes", "attempts anonymous senders"
    ) == [(645, 1, 642)]
    assert read_stored_rows(spark, output, "hourly_senders", "word") == list(
        zip(range(-1, 11))
    )


@pytest.mark.parametrize(
    "job",
    [
        streaming.run_stream_vote_tally,
        streaming.run_stream_vote_quota,
        streaming.run_stream_hourly_votes,
    ],
)
def test_vote_streams_use_no_state_operators_or_arrow_udfs(
    spark, data_dir, output, queries, job
):
    job(spark, str(data_dir / "sf0.01"), output)
    (query,) = queries
    assert not query.lastProgress.stateOperators
    assert "Arrow" not in query._jsq.explainInternal(True)


@pytest.mark.parametrize(
    ("job", "log_name", "replay"),
    [
        (
            streaming.run_stream_resend_cooldown,
            "resend_decisions",
            members.resend_cooldown,
        ),
        (streaming.run_stream_code_lifecycle, "redemptions", members.code_lifecycle),
    ],
)
def test_code_state_is_migrated_when_account_becomes_hot(
    spark, source, output, job, log_name, replay
):
    rng = random.Random(2)
    request_ids = iter(range(2**60, 2**61))

    def make_requests(burst_size: int, start: int) -> list[tuple]:
        names = ["ann", "bo", "cy"] * 2 + ["ann"] * burst_size
        kinds = ["code_redeem"] * 3 + rng.choices(
            ["code_request", "code_redeem"], k=len(names) - 3
        )
        events = [*zip(kinds, names), ("code_request", "ann"), ("code_request", "bo")]
        return [
            (next(request_ids), *event, at(start + n / 2), rng.random() < 0.2)
            for n, event in enumerate(events)
        ]

    with override_spark_conf(spark, FEW_TASKS_CONF | {GROUP_ROWS_CONF: "23"}):
        for burst_size, start in [(0, 0), (300, 10), (0, 170)]:
            append_member_requests(source, *make_requests(burst_size, start))
            if burst_size:
                with fail_commits_to(f"{log_name}_busy_codes"), pytest.raises(
                    StreamingQueryException
                ):
                    job(spark, source, output)
            job(spark, source, output)
    assert read_stored_rows(spark, output, log_name) == rows(replay(spark, source))
    assert read_stored_rows(spark, output, f"{log_name}_busy_codes", "account") == [
        ("ann",)
    ]
    assert {"ann", "bo"} <= {
        account for (account,) in rows(held_codes(spark, output, log_name), "account")
    }


def test_small_batch_updates_state_only_for_its_accounts(
    spark, source, output, queries
):
    with override_spark_conf(spark, FEW_TASKS_CONF):
        for batch in (range(1_000), [1_000]):
            append_member_requests(
                source,
                *(
                    (
                        request_id,
                        "code_request",
                        f"user{request_id % 1_000}",
                        at(request_id),
                        None,
                    )
                    for request_id in batch
                ),
            )
            streaming.run_stream_resend_cooldown(spark, source, output)
    assert [
        operator.numRowsUpdated for operator in queries[-1].lastProgress.stateOperators
    ] == [1, 1]
    assert not StoredTable(spark, output, "resend_decisions_busy_codes").exists()
    codes_df = held_codes(spark, output, "resend_decisions")
    assert rows(codes_df.agg(count("*"), F.min("code.issued_by"))) == [(1_000, 1)]


def test_state_key_count_stays_bounded_when_shuffle_partitions_change_on_restart(
    spark, source, output, queries
):
    for num_partitions, first_id, seconds in [(2, 0, 0), (3, 1_000, 40)]:
        append_member_requests(
            source,
            *(
                (first_id + n, "code_request", f"user{n}", at(seconds), None)
                for n in range(1_000)
            ),
        )
        with override_spark_conf(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            streaming.run_stream_resend_cooldown(spark, source, output)
        assert (
            queries[-1].lastProgress.stateOperators[0].numRowsUpdated
            <= 2 * GROUPS_PER_TASK
        )
    wait_times = read_stored_rows(spark, output, "resend_decisions", "wait_seconds")
    assert wait_times == [(0,)] * 1_000 + [(20,)] * 1_000


def test_accounts_sharing_state_key_have_independent_codes(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr("tallyloom.streaming.codes.GROUPS_PER_TASK", 1)
    code_requests = [
        (n, "code_request", name, at(0), None)
        for n, name in enumerate(["ann", "bo", " ", None])
    ]
    invalid_redeem = (4, "code_redeem", " Ann", at(1), None)
    valid_redeem = (5, "code_redeem", "bo", at(1), True)
    final_redeems = [
        (request_id, "code_redeem", name, at(2), True)
        for request_id, name in enumerate(["ann", "bo", ""], 6)
    ]
    steps = [
        (code_requests, ["ann", "bo"]),
        ([invalid_redeem, invalid_redeem, valid_redeem], ["ann"]),
        ([*final_redeems, invalid_redeem], []),
    ]
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch, expected_accounts in steps:
            append_member_requests(source, *batch)
            streaming.run_stream_code_lifecycle(spark, source, output)
            assert rows(held_codes(spark, output, "redemptions"), "account") == list(
                zip(expected_accounts)
            )
    assert read_stored_rows(spark, output, "redemptions") == [
        (4, "ann", "invalid", 0, 2),
        (5, "bo", "used", 1, None),
        (6, "ann", "used", 0, None),
        (7, "bo", "not_found", None, None),
    ]


def test_redemption_state_key_count_stays_bounded_with_hot_account(
    spark, source, output, queries
):
    rng = random.Random(4)
    names = [*(f"user{n}" for n in range(1_000)), *["ann"] * 200, "", None]

    def make_request(request_id: int) -> tuple:
        kind = rng.choice(["code_request", "code_redeem"])
        code_ok = rng.choice([True, False, False, None])
        return request_id, kind, rng.choice(names), at(request_id / 4), code_ok

    with override_spark_conf(spark, FEW_TASKS_CONF | {GROUP_ROWS_CONF: "200"}):
        for first_id in (0, 3_000):
            requests = [
                make_request(request_id)
                for request_id in range(first_id, first_id + 3_000)
            ]
            append_member_requests(source, *requests, *requests[::7])
            streaming.run_stream_code_lifecycle(spark, source, output)
            assert (
                queries[-1].lastProgress.stateOperators[0].numRowsUpdated
                <= 2 * GROUPS_PER_TASK
            )
    assert read_stored_rows(spark, output, "redemptions") == rows(
        members.code_lifecycle(spark, source)
    )
    assert StoredTable(spark, output, "redemptions_busy_codes").exists()
