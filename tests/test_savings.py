"""Check savings projections against textbook figures."""

import pytest

from tallyloom.plans import savings
from tests.helpers import make_records, rows, read_stored_rows, write_tables


def test_projection_with_default_account_terms(spark, source, output):
    write_tables(
        source,
        savings_accounts=[{"account_id": 1, "principal": float("nan"), "frequency": 5}],
    )
    for _ in range(2):
        savings.run_savings_projection(spark, source, output)
    schedule = read_stored_rows(
        spark, output, "savings_schedule", "year_no compound_value simple_value"
    )
    assert len(schedule) == 41
    assert [round(value) for _, value, _ in schedule[::10]] == [
        10_000,
        21_589,
        46_610,
        100_627,
        217_245,
    ]
    assert schedule[30][2] == pytest.approx(34_000)
    milestones = rows(savings.growth_milestones(spark, source))
    assert milestones == [(1, 10, 10, pytest.approx(116_618.65, abs=0.01))]


def test_rates_at_and_near_zero(spark, source):
    rates = [
        (account_id, rate)
        for account_id, rate in enumerate([-1.0, 0.0, 5e-324, 1e-18, 1e-12, 0.07])
    ]
    terms = {"principal": 1000.1, "annual_contribution": 0.7, "frequency": 12}
    accounts = make_records("account_id annual_rate", *rates, **terms)
    write_tables(source, savings_accounts=accounts)
    schedule_df = savings.savings_projection(spark, source)
    assert schedule_df.filter("compound_value < simple_value").isEmpty()
    assert set(
        rows(
            schedule_df.filter("account_id < 2 OR year_no = 0"),
            "compound_gain simple_gain",
        )
    ) == {(0, 0)}
    assert schedule_df.filter("account_id < 5 AND compound_gain > 1e-6").isEmpty()
    plans_df = savings.contribution_plans(spark, source)
    assert plans_df.filter("account_id < 2 AND invested != final_value").isEmpty()


def test_contribution_plans(spark, source):
    account = {"account_id": 1, "annual_contribution": 12_000.0, "term_years": 30}
    write_tables(source, savings_accounts=[account])
    assert rows(
        savings.contribution_plans(spark, source), "plan_name invested final_value"
    ) == [
        ("early", 120_000, pytest.approx(1_889_222.07, abs=0.01)),
        ("late", 360_000, pytest.approx(1_468_150.42, abs=0.01)),
        ("monthly", 720_000, pytest.approx(2_980_718.90, abs=0.01)),
    ]


def test_decade_table_includes_each_decade_and_final_year(spark, source):
    write_tables(
        source,
        savings_accounts=make_records(
            "account_id term_years", (1, 25), (2, 10), (3, -4)
        ),
    )
    years_by_account = {1: (0, 10, 20, 25), 2: (0, 10), 3: (0, 1)}
    expected = [
        (account_id, year)
        for account_id in years_by_account
        for year in years_by_account[account_id]
    ]
    assert (
        rows(savings.growth_decade_table(spark, source), "account_id year_no")
        == expected
    )


def test_zero_interest_segment_has_no_gain(spark, source):
    terms = {"annual_rate": 0.0, "annual_contribution": 0.3}
    accounts = make_records("account_id principal", (1, 1000.1), (2, 2000.7), **terms)
    write_tables(source, savings_accounts=accounts)
    summary_df = savings.growth_summary(spark, source)
    assert rows(summary_df, "segment accounts gain_share doubling_years") == [
        (None, 2, 0, None)
    ]
