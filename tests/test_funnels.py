"""Tests for funnel metrics, with expected values that can be verified by hand."""

from fractions import Fraction
from pathlib import Path

import pytest

from tallyloom.operators import funnel
from tallyloom.plans import funnels
from tests.helpers import (
    START_TIME,
    at,
    make_records,
    rows,
    read_stored_rows,
    write_tables,
)

STAGE_COLUMNS = "visitors registrations trials payments renewals"
SUBSCRIPTION_FUNNEL_COUNTS = (10000, 3500, 1200, 450, 280)


def write_campaigns(source, *stage_counts, **common_fields) -> str:
    campaigns = [
        (campaign_id, *counts)
        for campaign_id, counts in enumerate(stage_counts, start=1)
    ]
    write_tables(
        source,
        funnel_days=make_records(
            f"campaign_id {STAGE_COLUMNS}", *campaigns, **common_fields
        ),
    )
    return source


def test_report_job_from_csv_with_only_stage_columns(spark, source, output):
    header = STAGE_COLUMNS.replace(" ", ",")
    Path(source, "funnel_days.csv").write_text(
        f"{header}\n9000,3500,1200,450,\n1000,0,0,0,280\n"
    )
    funnels.run_funnel_report(spark, source, output)
    assert read_stored_rows(
        spark,
        output,
        "funnel_stages",
        "stage_idx lost first_step_users plus_five_users",
    ) == [
        (1, None, 10000, 10000),
        (2, 6500, 5000, 4000),
        (3, 2300, 1714, 1571),
        (4, 750, 642, 667),
        (5, 170, None, None),
    ]
    bottleneck = read_stored_rows(
        spark,
        output,
        "funnel_bottleneck",
        "most_lost_step most_lost worst_step best_step",
    )
    assert bottleneck == [(1, 6500, 2, 4)]
    assert read_stored_rows(
        spark, output, "funnel_scenario_gains", "scenario gain gain_pct"
    ) == [
        ("first_step", 192, pytest.approx(42.667, abs=1e-3)),
        ("plus_five", 217, pytest.approx(48.222, abs=1e-3)),
    ]


def test_report_fails_on_missing_input_or_stage_column(spark, source, output):
    with pytest.raises(FileNotFoundError):
        funnels.run_funnel_report(spark, source, output)
    Path(source, "funnel_days.csv").write_text(
        "visitors,registrations,payments,renewals\n4,3,2,1\n"
    )
    with pytest.raises(ValueError, match="trials"):
        funnels.run_funnel_report(spark, source, output)
    spark.range(1).toDF("visitors").write.parquet(f"{source}/funnel_days.parquet")
    with pytest.raises(ValueError, match="payments"):
        funnels.run_funnel_report(spark, source, output)
    assert not Path(output).exists()


def test_what_if_is_exact_and_stops_at_empty_stage(spark, source):
    large_count = 10**18
    write_campaigns(
        source,
        SUBSCRIPTION_FUNNEL_COUNTS,
        (98, 49, 1, 0, 0),
        (2 * large_count, large_count, large_count - 1, 3, 3),
    )
    scenario_df = funnels.funnel_what_if(spark, source)
    users = [
        users for *_, users in rows(scenario_df, "campaign_id stage_idx scenario_users")
    ]
    assert users == [
        10000,
        5000,
        1714,
        642,
        399,
        98,
        49,
        1,
        0,
        None,
        2 * large_count,
        large_count,
        large_count - 1,
        3,
        3,
    ]


def test_what_if_with_rounded_rates(spark):
    rates = {1: Fraction("0.5"), 2: Fraction("0.343"), 3: Fraction("0.375")}
    counts_df = spark.createDataFrame(
        [(list(SUBSCRIPTION_FUNNEL_COUNTS),)], "counts array<bigint>"
    )
    assert rows(counts_df.select(funnel.simulate_stage_counts(3, rates))) == [
        ([10000, 5000, 1715, 643],)
    ]


def test_finds_bottlenecks_for_any_funnel_length(spark):
    large_count = 10**18
    cases = {
        "long": ([10000, 800, 500, 260, 180, 120, 90, 36], (1, 1, 6)),
        "nearly tied": ([large_count, large_count - 1, large_count - 2], (1, 2, 1)),
        "nobody": ([0, 0, 5], (1, None, None)),
        "sales": ([100, 80, 50, 30, 15, 8], (2, 4, 1)),
        "tied": ([8, 4, 2, 1], (1, 1, 1)),
    }
    input_rows = [(name, counts) for name, (counts, _) in cases.items()]
    counts_df = spark.createDataFrame(input_rows, "name string, counts array<bigint>")
    actual = rows(
        funnel.funnel_bottleneck(counts_df), "name most_lost_step worst_step best_step"
    )
    assert actual == [(name, *steps) for name, (_, steps) in cases.items()]


def test_sensitivity(spark, source):
    gains_df = funnels.funnel_sensitivity(
        spark, write_campaigns(source, SUBSCRIPTION_FUNNEL_COUNTS)
    ).filter("target = 'renewals'")
    gains_by_step = [gain for _, gain in rows(gains_df, "lifted_step gain_pct")]
    assert gains_by_step == pytest.approx([60.3, 14.3, 14.6, 13.3, 8.0], abs=0.05)


def test_economics(spark, source):
    write_campaigns(source, (10000, 800, 90, 36, 0), ad_spend=30000.0)
    (row,) = funnels.funnel_economics(spark, source).collect()
    assert row[1:] == pytest.approx(
        (30000, 36, 30000 / 36, 4_320_000, 45, 30000 / 45, 5_400_000)
    )


def test_rate_equal_to_benchmark_is_not_below_target(spark, source):
    write_campaigns(
        source, (35, 21, 0, 4, 5), channel="mail", report_date=START_TIME.date()
    )
    gaps_df = funnels.funnel_benchmark_gaps(spark, source)
    expected = [(1, 0, False), (2, -60, True), (3, None, None), (4, 65, False)]
    assert rows(gaps_df, "step_no gap_points below_target") == expected


def test_event_funnel_counts_only_ordered_steps_within_same_month(spark, source):
    next_month = 30 * 86400
    events = make_records(
        "event_id visitor_id event_kind occurred_at campaign_id",
        (2, 1, "visit", at(0), 7),
        (1, 1, "visit", at(0), None),
        (3, 1, "register", at(0), 7),
        (4, 1, "trial", at(1), 7),
        (5, 1, "register", at(2), 7),
        (6, 1, "trial", at(next_month), 7),
        (7, None, "visit", at(0), 7),
    )
    write_tables(source, site_events=events)
    assert rows(
        funnels.funnel_from_events(spark, source),
        "campaign_id stage_idx users conversion_pct",
    ) == [
        (None, 1, 1, None),
        (None, 2, 1, 100),
        (None, 3, 0, 0),
        (None, 4, 0, None),
        (None, 5, 0, None),
    ]
