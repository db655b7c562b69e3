"""Test operators with long sequential dependency chains against row-by-row reference implementations."""

import random
from itertools import accumulate
from unittest.mock import Mock

import pytest

from tallyloom.operators.claims import get_granted_claims
from tallyloom.operators.intervals import (
    NEVER,
    admit_with_capacity,
    min_over_covering_intervals,
)
from tallyloom.operators.ordering import high_water_mark, running_max
from tallyloom.operators.serials import assign_sequential_ids
from tallyloom.session import (
    GROUP_ROWS_CONF,
    create_constant_table,
    materialize,
    save_step,
)
from tests.helpers import get_physical_plan, rows, override_spark_conf


def spy_on(monkeypatch, target: str, function) -> Mock:
    monkeypatch.setattr(f"tallyloom.operators.{target}", spy := Mock(wraps=function))
    return spy


def reference_admissions(
    claims: list[tuple], initial_holds: list[tuple], capacity: int
) -> list[tuple]:
    admitted, active_holds = [], list(initial_holds)
    for key, start, end in sorted(claims):
        active_holds = [
            (hold_key, hold_end)
            for hold_key, hold_end in active_holds
            if hold_key != key or hold_end > start
        ]
        if (
            len(
                ends := [
                    hold_end for hold_key, hold_end in active_holds if hold_key == key
                ]
            )
            < capacity
        ):
            active_holds.append((key, end))
            admitted.append((key, start, capacity - len(ends) - 1, min([*ends, end])))
    return admitted


def run_admission(
    spark, claims: list[tuple], initial_holds: list[tuple], capacity: int
) -> list[tuple]:
    claims_df = create_constant_table(
        spark, claims, "key string, start bigint, end bigint"
    )
    return rows(
        admit_with_capacity(
            claims_df,
            create_constant_table(spark, initial_holds, "key string, end bigint"),
            ["key"],
            capacity,
        )
    )


def test_admission_enforces_capacity_across_many_blocks(spark, monkeypatch):
    rng = random.Random(1)
    durations = [1, 2, 3, 5, 8, 13, 40] * 30 + [900]
    claims = [
        ("busy", start, start + rng.choice(durations))
        for start in rng.sample(range(-3_000, 9_000), 6_000)
    ]
    claims += [
        ("stuck", start, NEVER if start % 60 == 59 else start + 4)
        for start in range(300)
    ]
    initial_holds = [("busy", -2_000), ("stuck", 100), ("idle", 5)]
    save_step_spy = spy_on(monkeypatch, "places.save_step", save_step)
    with override_spark_conf(spark, {GROUP_ROWS_CONF: "50"}):
        assert run_admission(spark, claims, initial_holds, 3) == reference_admissions(
            claims, initial_holds, 3
        )
    assert save_step_spy.call_count <= 4 + 3 * (2 * (6_000 // 50).bit_length() + 1)


def test_admission_handles_thousands_of_releases_in_one_block(spark, monkeypatch):
    claims = [("busy", start, start + 5) for start in range(6_000)]
    save_step_spy = spy_on(monkeypatch, "places.save_step", save_step)
    assert run_admission(spark, claims, [], 3) == reference_admissions(claims, [], 3)
    assert save_step_spy.call_count == 4


def reference_grants(claims: list[tuple]) -> list[tuple]:
    claimed_values, granted = set(), []
    for claim_id, *values in claims:
        if claimed_values.isdisjoint(enumerate(values)):
            claimed_values.update(enumerate(values))
            granted.append((claim_id,))
    return granted


def make_conflict_chains(num_chains: int, chain_length: int, width: int) -> list[tuple]:
    """Generate interleaved chains in which each claim conflicts with several earlier claims."""
    rng = random.Random(width)
    positions = [
        (chain, step // 3)
        for step in range(chain_length)
        for chain in range(num_chains)
    ]
    return [
        (5 * i, *(f"{chain} {level + rng.randrange(width)}" for _ in "ab"))
        for i, (chain, level) in enumerate(positions)
    ]


@pytest.mark.parametrize(
    ("claims", "most_passes"),
    [(make_conflict_chains(30, 200, 3), 2), (make_conflict_chains(1, 400, 40), 9)],
)
def test_long_conflict_chains_need_fewer_passes_than_chunks(
    spark, monkeypatch, claims, most_passes
):
    materialize_spy = spy_on(monkeypatch, "claims.materialize", materialize)
    claims_df = create_constant_table(
        spark, claims, "id bigint, name string, email string"
    )
    assert rows(
        get_granted_claims(claims_df, "id", ["name", "email"], chunk_rows=40)
    ) == reference_grants(claims)
    assert materialize_spy.call_count <= most_passes


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_max_across_blocks(crowded, keys):
    rng = random.Random(2)
    ids = sorted(
        centre + offset
        for centre in (-(2**50), 0, 2**34)
        for offset in rng.sample(range(-99, 99), 80)
    )
    values = [rng.randrange(i + 1) for i in range(len(ids))]
    df = create_constant_table(
        crowded, zip(ids, values), "id bigint, value int"
    ).selectExpr("*", "1 AS key")
    maxima = [None, *accumulate(values, max)]
    result_df = running_max(df, ["value"], "id", keys, before=bool(keys))
    assert rows(result_df, "id value") == list(zip(ids, maxima if keys else maxima[1:]))


def test_min_over_covering_intervals_matches_brute_force(spark):
    rng = random.Random(3)
    points = [
        (rng.choice("aaab"), timestamp)
        for timestamp in rng.sample(range(-200, 800), 300)
    ] + [("c", 900)]
    starts = [(rng.choice("abc"), rng.randrange(-300, 900)) for _ in range(200)]
    intervals = [
        (key, start, start + rng.choice([1, 2, 9, 70]), rng.randrange(99))
        for key, start in starts
    ]
    intervals += [("b", -NEVER, 40, 50), ("c", 3, NEVER, 60)]
    covering_values = {
        ts: [
            v
            for interval_key, start, end, v in intervals
            if interval_key == key and start < ts < end
        ]
        for key, ts in points
    }
    result_df = min_over_covering_intervals(
        create_constant_table(spark, points, "key string, at bigint"),
        create_constant_table(
            spark, intervals, "key string, start bigint, end bigint, value int"
        ),
    )
    assert rows(result_df) == sorted(
        (ts, min(values)) for ts, values in covering_values.items() if values
    )


@pytest.mark.parametrize("existing", [[], ["b-002", "b-030", "b-30", "b-031", "other"]])
def test_highest_id_is_reused_after_deletion(spark, existing):
    rng = random.Random(4)
    active_ids = set(existing)
    added = []
    deleted = []
    for timestamp in range(900):
        max_serial = max(
            (int(record_id[2:]) for record_id in active_ids if record_id != "other"),
            default=0,
        )
        if rng.random() < (0.2 if timestamp < 60 else 0.6):
            active_ids.add(record_id := f"b-{max_serial + 1:03d}")
            added.append((timestamp, record_id))
        else:
            serial = max(
                max_serial
                - rng.choice(
                    [-1, 0, 0, 1, 2]
                    + [rng.randrange(max_serial + 1)] * (timestamp // 20)
                ),
                0,
            )
            active_ids.discard(
                record_id := rng.choice([f"b-{serial:03d}"] * 3 + [f"b-{serial}"])
            )
            deleted.append((timestamp, record_id))
    additions_df, deletions_df = (
        create_constant_table(spark, events, "moment bigint, id string")
        for events in (added, deleted)
    )
    with override_spark_conf(spark, {GROUP_ROWS_CONF: "16"}):
        result_df = assign_sequential_ids(
            create_constant_table(spark, zip(existing), "id string"),
            additions_df,
            deletions_df,
            "moment",
            "id",
            "b-",
        )
        assert rows(result_df) == added


@pytest.mark.parametrize(
    ("values", "max_inline"), [(0, 9), (1, 9), (8, 8), (63, 99), (9, 8)]
)
def test_high_water_mark_matches_reference_and_shuffles_only_above_max_inline(
    spark, values, max_inline
):
    rng = random.Random(values)
    ids = [-(2**63), *range(-150, 150), 2**63 - 1]
    roughly_sorted = sorted(
        (i % values for i in range(240) if values), key=lambda v: rng.gauss(v, 3)
    )
    value_by_id = dict(
        zip([*sorted(rng.sample(ids[1:-1], 239)), ids[-1]], roughly_sorted)
    )
    df = create_constant_table(
        spark,
        [(row_id, value_by_id.get(row_id)) for row_id in ids],
        "id bigint, value int",
    )
    expected_marks = accumulate((value_by_id.get(row_id, -1) for row_id in ids), max)
    result_df = high_water_mark(save_step(df), "value", "id", max_inline)
    assert result_df.dtypes == df.dtypes
    assert rows(result_df) == [
        (row_id, mark if mark >= 0 else None)
        for row_id, mark in zip(ids, expected_marks)
    ]
    assert ("Exchange" in get_physical_plan(result_df)) == (values > max_inline)
