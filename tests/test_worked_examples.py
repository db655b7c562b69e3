"""Query tests on small inputs with hand-computed results, covering nulls, ties and boundary values.

All names, emails and secrets are synthetic test data.
"""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit

from tallyloom.operators import series
from tallyloom.plans import catalog, churn, funnels, learners, savings, survival
from tallyloom.plans import members as accounts
from tests.helpers import (
    at,
    make_records,
    rows,
    make_saved_files,
    read_stored_rows,
    write_tables,
)

STAGE_COLUMNS = "visitors registrations trials payments renewals"


@pytest.fixture
def result(spark, source):
    """Return a helper that writes the given tables, runs a query and returns its sorted rows."""

    def run_query(query, columns: str = "", **tables) -> list[tuple]:
        write_tables(source, **tables)
        return rows(query(spark, source), columns)

    return run_query


def make_numbered_records(columns: str, *values: tuple, **common_fields) -> list[dict]:
    """Build records whose first column is a sequential ID starting at 1."""
    return make_records(
        columns,
        *((row_id, *row) for row_id, row in enumerate(values, start=1)),
        **common_fields,
    )


def test_public_view_replaces_secrets_with_flags(result):
    member_rows = [
        (None, "Admin", "q", "h", ""),
        (" ", "admin", "q", "h", "s"),
        ("", None, None, "h", "s"),
    ]
    columns = (
        "member_id email member_role recovery_question recovery_hash recovery_salt"
    )
    members = make_numbered_records(
        columns, *member_rows, username="u", password_hash="p"
    )
    assert result(accounts.member_public_view, members=members) == [
        (1, "u", "", "user", False, False),
        (2, "u", " ", "admin", True, True),
        (3, "u", "", "user", False, False),
    ]


def test_account_lookup_matches_earliest_member_by_username_or_email(result):
    members = make_numbered_records(
        "member_id username email", ("Ann", " BO "), ("bo", ""), ("cy", "cy")
    )
    login_names = zip(["\tANN", "Bo", "cy", " ", None, "nobody"])
    logins = make_numbered_records(
        "request_id login_name", *login_names, request_kind="login"
    )
    assert result(
        accounts.account_lookup, members=members, member_requests=logins * 2
    ) == [
        (1, 1, "username"),
        (2, 1, "email"),
        (3, 3, "username"),
        *((request_id, None, None) for request_id in (4, 5, 6)),
    ]


def test_decision_tier_boundaries(result):
    cases = {
        (None, "week", "self"): (0, 1, False, False, True),
        ("NO", "year", "self"): (2, 1, False, False, False),
        ("no", "week", "self"): (3, 2, True, False, False),
        ("yes", "lifetime", "family"): (5, 2, True, False, False),
        ("no", "month", "team"): (6, 3, True, False, False),
        ("no", "year", "company"): (8, 3, True, False, False),
        ("no", "lifetime", "team"): (9, 4, True, True, False),
        ("no", "decade", "self"): (None, None, True, False, False),
        None: (None, None, False, False, False),
    }
    events = make_numbered_records(
        "event_id params", *zip(cases), event_kind="tool_saved", item="decision-check"
    )
    actual = result(
        learners.decision_scorecard,
        "event_id score tier one_way warn overthinking",
        site_events=events * 2,
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_learner_progress_ignores_repeated_completions(result):
    completions = [
        (1, "a", at(9)),
        (1, "a", at(1)),
        (1, "A", at(5)),
        (1, None, at(7)),
        (None, "a", at(0)),
    ]
    completions += [(2, item, at(0)) for item in "abcdefgh"]
    events = make_numbered_records(
        "event_id visitor_id item occurred_at", *completions, event_kind="module_done"
    )
    progress = result(learners.learner_progress, site_events=events)
    assert progress == [(1, 2, 2 / 7, at(5)), (2, 8, 8 / 7, at(0))]


def test_tool_history_keeps_latest_30_by_timestamp_then_id(result):
    saves = [(1, at(1)), *[(1, at(0))] * 31, (None, at(2))]
    events = make_numbered_records(
        "event_id visitor_id occurred_at", *saves, event_kind="tool_saved"
    )
    actual = result(
        learners.recent_tool_history, "recency event_id", site_events=events * 2
    )
    assert actual == list(enumerate([1, *range(32, 3, -1)], start=1))


def test_outcome_percentiles_are_not_interpolated(result):
    outcomes = [
        *(("a", x) for x in (0.0, 0.0, 3.0, 5.0, math.nan, math.inf, None)),
        (None, 1.0),
    ]
    events = make_numbered_records(
        "event_id item outcome", *outcomes, event_kind="tool_saved"
    )
    actual = result(
        learners.tool_outcome_summary,
        "item n mean worst best ruin_share p5 p50 p95",
        site_events=events * 2,
    )
    assert actual == [("a", 4, 2, 0, 5, 0.5, 0, 3, 5)]


def test_module_titles_preserve_order_and_duplicates(result):
    modules = [
        {"slug": "x", "title": 1},
        *({"slug": slug, "title": title} for slug, title in ["xX", "yY", "xZ"]),
    ]
    files = make_saved_files("modules", modules, [{"slug": "y", "title": "later"}], "[")
    books = make_records(
        "book_id modules", ("a", ["y", "X", None, "x", "y"]), ("b", []), ("c", None)
    )
    actual = result(catalog.library_module_titles, books=books, stored_files=files)
    assert actual == [("a", "Y | X | Y", 3, 2), ("b", "", 0, 0), ("c", "", 0, 0)]


def test_thinker_works_require_exact_author_match(result):
    profiles = [
        7,
        {"slug": "s", "name": "安", "englishName": "Ann"},
        {"slug": 1, "name": "Ann", "englishName": "Ann"},
        {"name": ""},
    ]
    authors = [
        ("a", "Ann"),
        ("b", "ann"),
        ("c", "Ann, Bo"),
        ("d", "安"),
        ("e", ""),
        ("f", None),
    ]
    tables = {
        "books": make_numbered_records("pos book_id author", *authors),
        "stored_files": make_saved_files("thinkers", profiles),
    }
    actual = result(catalog.thinker_works, "profile_no work_no book_id slug", **tables)
    assert actual == [(2, 1, "a", "s"), (2, 2, "d", "s"), (3, 1, "a", None)]


def test_neighbours_do_not_wrap_and_group_null_item_types(result):
    books = make_records(
        "book_id pos item_type", ("a", -5, None), ("b", 7, "talk"), ("c", 2**50, None)
    )
    assert result(catalog.catalog_neighbours, books=books) == [
        ("a", None, "b", None, "c"),
        ("b", "a", "c", None, None),
        ("c", "b", None, "a", None),
    ]


def test_correlations_use_pairwise_complete_rows(result):
    subscriber_rows = [
        (1, 1.0, "No"),
        (2, 3.0, None),
        (3, 2.0, "Yes"),
        (4, math.nan, "Yes"),
        (None, 9.0, "No"),
    ]
    subscribers = make_numbered_records(
        "line_no tenure monthly_charges churn", *subscriber_rows, senior_citizen=1
    )
    matrix = {
        (x, y): (n, r)
        for x, y, n, r in result(churn.churn_correlation, subscribers=subscribers)
    }
    assert len(matrix) == 25 and matrix["tenure", "tenure"] == (4, 1)
    assert (
        matrix["tenure", "monthly_charges"]
        == matrix["monthly_charges", "tenure"]
        == (3, 0.5)
    )
    assert matrix["tenure", "churn"] == (4, 0.89)
    assert (matrix["senior_citizen", "churn"], matrix["total_charges", "churn"]) == (
        (5, None),
        (0, None),
    )


def test_factor_pairs_exclude_unknown_values(result):
    subscriber_rows = [("m", 1, "Yes"), ("m", 1, "yes"), ("", 0, None), ("m", 2, None)]
    actual = result(
        churn.churn_factor_pairs,
        subscribers=make_numbered_records(
            "line_no contract senior_citizen churn", *subscriber_rows
        ),
    )
    assert actual == [("contract", "m", "senior_citizen", "Yes", 2, 1, 50, 2)]


def test_preview_rounds_half_to_even_and_imputes_from_full_table(result):
    subscriber_rows = [
        (0.125, " 1e1"),
        (2.675, "12d"),
        *[(math.inf, None)] * 6,
        (1.0, "11"),
    ]
    subscribers = make_numbered_records(
        "line_no monthly_charges total_charges", *subscriber_rows
    )
    actual = result(
        churn.churn_preview,
        "line_no monthly_charges total_charges",
        subscribers=subscribers,
    )
    assert actual == [
        (1, "0.12", "10.0"),
        (2, "2.68", "10.5"),
        *((n, None, "10.5") for n in range(3, 9)),
    ]


def test_customer_with_order_on_cutoff_date_is_not_churned(result):
    cutoff = datetime(2000, 8, 1)
    orders = make_records(
        "o_custkey o_orderdate",
        (1, cutoff),
        (1, cutoff),
        (2, cutoff - timedelta(seconds=1)),
        (3, None),
    )
    customers = make_numbered_records(
        "c_custkey c_mktsegment", *zip(["a", "a", "a", "a", None])
    )
    assert result(churn.order_churn_by_segment, customer=customers, orders=orders) == [
        ("a", 4, 3, 75)
    ]


def test_pivot_skips_null_survival_and_value_counts_are_case_sensitive(result):
    passenger_rows = [
        (1, "female", 1),
        (1, "female", 0),
        (1, "female", None),
        (1, "Male", 1),
        (None, "male", 1),
    ]
    passengers = make_numbered_records(
        "passenger_id pclass sex survived", *passenger_rows
    )
    pivot = result(
        survival.survival_pivot,
        "pclass female_n female_pct male_n male_pct",
        passengers=passengers,
    )
    assert pivot == [(1, 2, 50, 0, None)]
    counts = dict(row[1:3] for row in result(survival.passenger_value_counts))
    assert counts == {"1": 4, "Male": 1, "female": 3, "male": 1, "Rare": 5}


def test_bottlenecks_break_ties_by_earliest_step(result):
    funnel_days = make_numbered_records(
        f"campaign_id {STAGE_COLUMNS}",
        (10_000, 3_500, 1_200, 450, 280),
        (16, 8, 4, 2, 1),
        (None,) * 5,
    )
    actual = result(
        funnels.funnel_bottlenecks,
        "campaign_id most_lost_step worst_step best_step",
        funnel_days=funnel_days,
    )
    assert actual == [(1, 1, 2, 4), (2, 1, 1, 1), (3, 1, None, None)]


def test_campaign_rates_are_uncapped_and_null_after_an_empty_stage(result):
    funnel_days = (
        make_numbered_records(f"campaign_id {STAGE_COLUMNS}", (2, 3, None, 1, 1)) * 2
    )
    columns = "stage_idx month_start users lost conversion_pct drop_pct retention_pct overall_pct"
    assert result(
        funnels.funnel_campaign_metrics, columns, funnel_days=funnel_days
    ) == [
        (1, None, 4, None, None, None, 100, 50),
        (2, None, 6, -2, 150, -50, 150, 50),
        (3, None, 0, 6, 0, 100, 0, 50),
        (4, None, 2, -2, None, None, 50, 50),
        (5, None, 2, 0, 100, 0, 50, 50),
    ]


def test_step_delays_count_only_events_after_the_previous_step(result):
    steps = [
        (1, "visit", 0),
        (1, "register", 0),
        (1, "register", 10),
        (2, "visit", 5),
        (2, "register", 35),
        (2, "pay", 50),
    ]
    events = make_numbered_records(
        "event_id visitor_id event_kind occurred_at",
        *((*fields, at(seconds)) for *fields, seconds in steps),
    )
    delays = result(funnels.funnel_step_delays, site_events=events)
    assert delays == [(1, "register", 2, 20, pytest.approx(28))]


def test_rate_scenarios_apply_input_defaults_and_bounds(result):
    savings_accounts = make_numbered_records(
        "account_id principal annual_rate term_years",
        (math.nan, -1.0, 0),
        (5.0, 0.0, 1),
    )
    totals = {
        "baseline": 11_000,
        "debt": 12_980,
        "high_fee": 10_890,
        "inflation": 11_000 / 1.03,
        "low_fee": 10_989,
    }
    expected = [
        (None, scenario, 2, pytest.approx(total), pytest.approx(total - 11_000))
        for scenario, total in totals.items()
    ]
    assert result(savings.rate_scenarios, savings_accounts=savings_accounts) == expected


def test_milestone_is_recorded_despite_later_decline_and_downsampling(
    spark, source, output
):
    start_date = date(2025, 1, 1)
    daily_counts = [(5, 0), (9, 5), (10, 6), *[(1, None)] * 9]
    daily_rows = [
        (start_date + timedelta(2 * i), *counts)
        for i, counts in enumerate(daily_counts)
    ] + [(None, 99, 99)]
    write_tables(
        source,
        funnel_days=make_records(
            "report_date visitors registrations", *daily_rows, campaign_id=1
        ),
    )
    funnels.run_campaign_trend_report(spark, source, output)
    trends = read_stored_rows(
        spark, output, "campaign_trends", "period_no visitors_change is_final"
    )
    assert trends == [(0, 0, False), (10, -4, False), (11, -8, True)]
    assert read_stored_rows(spark, output, "campaign_milestones") == [
        (1, date(2025, 1, 5), date(2025, 1, 5))
    ]


def test_downsamples_generic_series_to_target_point_count(crowded):
    squares_df = crowded.range(100).select(
        lit(None).cast("int").alias("key"), (col("id") * col("id")).alias("t")
    )
    numbered_df = series.with_period_number(squares_df, ["key"], "t")
    changes_df = series.with_lookback_change(numbered_df, ["key"], "t", lookback=1)
    downsampled_df = series.downsample_series(
        changes_df, ["key"], floor(col("last_period_no") / 2)
    )
    assert rows(downsampled_df, "period_no t_change") == [
        (0, 0),
        (49, 97),
        (98, 195),
        (99, 197),
    ]


def test_cohort_retention_tracks_lapses_returns_and_inactive_weeks(
    spark, source, output
):
    sunday = datetime(2025, 1, 12, 12)
    activity = [
        (1, "pay", -1),
        (1, "register", 0),
        (1, None, 8),
        (2, "register", 0),
        (2, "pay", 1),
        (3, "visit", 0),
        (None, "visit", 22),
    ]
    events = [
        (*fields, sunday + timedelta(day_offset)) for *fields, day_offset in activity
    ]
    write_tables(
        source,
        site_events=make_numbered_records(
            "event_id visitor_id event_kind occurred_at", *events
        ),
    )
    funnels.run_signup_cohort_retention(spark, source, output)
    assert read_stored_rows(
        spark,
        output,
        "signup_cohorts",
        "week_no active lapsed returned paid retention_pct",
    ) == [
        (0, 2, 0, 0, 0, 100),
        (1, 1, 1, 0, 1, 50),
        (2, 1, 1, 1, 1, 50),
        (3, 0, 1, 0, 1, 0),
        (4, 0, 0, 0, 1, 0),
    ]


def test_retention_lists_rank_by_risk_then_charges_then_line_number(
    spark, source, output
):
    subscriber_rows = [
        ("a", 0, None, 99.0, "Yes"),
        ("a", 6, None, math.nan, None),
        ("b", 6, None, 10.0, "No"),
        ("c", 6, None, 10.0, "No"),
        ("d", 6, None, 10.0, "Yes"),
        ("e", 6, "No", 4.0, "No"),
        ("f", 6, "No", 4.0, "Yes"),
        ("g", 7, "No", 4.0, "No"),
        (None, 6, None, 4.0, "Yes"),
    ]
    write_tables(
        source,
        subscribers=make_numbered_records(
            "line_no customer_id tenure tech_support monthly_charges churn",
            *subscriber_rows,
        ),
    )
    assert churn.run_churn_retention_lists(spark, source, output) == {
        "no_customer_id": 1,
        "superseded": 1,
    }
    assert read_stored_rows(
        spark, output, "retention_lists", "measure priority customer_id revenue_at_risk"
    ) == [
        ("add_services", 1, "e", 2),
        ("onboarding", 1, "e", 2),
        ("onboarding", 2, "b", 2.5),
        ("onboarding", 3, "c", 2.5),
        ("onboarding", 4, "a", None),
    ]
    assert read_stored_rows(spark, output, "retention_totals") == [
        ("add_services", 1, 2),
        ("onboarding", 4, 7),
    ]
