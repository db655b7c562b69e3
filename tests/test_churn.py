"""Tests for the churn jobs on small datasets."""

import json
from pathlib import Path

import pytest

from tallyloom.plans import churn
from tallyloom.plans.churn.metrics import build_charge_box_and_fill_values
from tallyloom.plans.churn.subscribers import parse_charges
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import read_table
from tallyloom.sql_statements import load_statements
from tests.helpers import (
    assert_same_table,
    make_records,
    rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

CSV_HEADER = (
    "customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,InternetService,OnlineSecurity,"
    "OnlineBackup,DeviceProtection,TechSupport,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,"
    "TotalCharges,Churn"
)
# These customers are synthetic test data.
CSV_LINES = [
    'c-1,Female,0,Yes,No,0,Yes,DSL,No,No,No,No,Month-to-month,Yes,"支付宝, app",20, ,Yes',
    "c-2,Male,1,No,No,6,Yes,DSL,No,No,No,No,Month-to-month,No,Cheque,30.255,100,No",
    "c-3,Male,0,No,No,73,Yes,No,No,No,No,No,Two year,No,Cheque,70,300.5,No",
]


def build_dashboard(spark, source, output, csv_lines) -> dict:
    Path(source, "subscribers.csv").write_text(
        "\n".join([CSV_HEADER, *csv_lines]), encoding="utf-8"
    )
    folder = churn.run_churn_dashboard_build(spark, source, output)[
        "folder"
    ].removeprefix("file:")
    (json_path,) = Path(folder).glob("[!_.]*")
    return json.loads(json_path.read_text(encoding="utf-8"))


def test_dashboard_from_csv(spark, source, output):
    dashboard = build_dashboard(spark, source, output, CSV_LINES)
    overview = dashboard["overview"]
    assert (overview["rows"], overview["churn_pct"], overview["tenure_mean"]) == (
        3,
        33.3,
        26.3,
    )
    assert (overview["total_charges_filled"], overview["total_charges_median"]) == (
        1,
        200.2,
    )
    assert [
        (row["label"], row["n"], row["churn_pct"]) for row in dashboard["contract"]
    ] == [
        ("Month-to-month", 2, 50.0),
        ("One year", 0, None),
        ("Two year", 1, 0.0),
    ]
    assert [row["label"] for row in dashboard["payment_method"]] == [
        "Cheque",
        "支付宝, app",
    ]
    top_factors = [row["factor"] for row in dashboard["ranking"][:3]]
    assert top_factors == ["payment_method", "partner", "paperless_billing"]
    expected_sizes = dict(
        internet_service=3,
        ranking=15,
        tenure_histogram=12,
        tenure_curve=5,
        monthly_box=2,
    )
    assert {name: len(dashboard[name]) for name in expected_sizes} == expected_sizes
    assert len(dashboard["correlations"]) == 25
    assert [
        (row["monthly_charges"], row["total_charges"]) for row in dashboard["preview"]
    ] == [
        ("20.0", "200.25"),
        ("30.26", "100.0"),
        ("70.0", "300.5"),
    ]

    assert (
        build_dashboard(spark, source, output, CSV_LINES[:1])["overview"][
            "total_charges_median"
        ]
        is None
    )
    latest_json = "".join(
        line
        for (line,) in StoredTable(spark, output, "churn_dashboard").read().collect()
    )
    assert json.loads(latest_json)["overview"]["rows"] == 1


def test_dashboard_panels_match_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    dashboard = json.loads(
        churn.churn_dashboard_document(spark, str(sample_dir)).first().document
    )
    panel_queries = {
        "ranking": "factor_ranking",
        "correlations": "correlation",
        "preview": "preview",
    }
    for panel, query in panel_queries.items():
        sql = f"FROM ({load_statements()[f'churn_{query}']}) ORDER BY ALL"
        assert dashboard[panel] == run_sql(sample_dir, sql).to_pylist()


def test_box_plot_and_median_from_shared_scans_match_sql(either_session, data_dir):
    sample_dir = data_dir / "sf0.01"
    box_df, fill_values = build_charge_box_and_fill_values(
        parse_charges(read_table(either_session, str(sample_dir), "subscribers"))
    )
    assert_same_table(
        box_df.toArrow(), run_sql(sample_dir, load_statements()["churn_charge_box"])
    )
    clean_sql = load_statements()["subscriber_charges_clean"]
    imputed_sql = f"SELECT DISTINCT total_charges FROM ({clean_sql}) WHERE was_filled"
    assert [pytest.approx(fill_values)] == run_sql(sample_dir, imputed_sql).to_pylist()


def test_dashboard_lists_every_payment_method(spark, source, output):
    methods = [f"card {i:05d}" for i in range(10_001)]
    write_tables(
        source, subscribers=make_records("line_no payment_method", *enumerate(methods))
    )
    folder = churn.run_churn_dashboard_build(spark, source, output)[
        "folder"
    ].removeprefix("file:")
    (json_path,) = Path(folder).glob("[!_.]*")
    assert [
        row["label"] for row in json.loads(json_path.read_text())["payment_method"]
    ] == methods


def test_cleaning_reports_imputed_row_count(spark, source, output):
    subscribers = make_records(
        "line_no total_charges", (1, "\t-4 "), (2, "1e1"), (3, "12d"), (4, None)
    )
    write_tables(source, subscribers=subscribers)
    assert churn.run_subscriber_charges_clean(spark, source, output) == {
        "rows": 4,
        "filled": 2,
    }
    cleaned_rows = read_stored_rows(
        spark, output, "subscriber_charges", "line_no total_charges"
    )
    assert cleaned_rows == [(1, -4), (2, 10), (3, 3), (4, 3)]


def test_ranking_rounds_half_even_before_breaking_ties(spark, source):
    groups = {"b": (16, 1), "a": (500, 31), "c": (16, 3)}
    labels = {
        name: ["Yes"] * churned + [None] * (n - churned)
        for name, (n, churned) in groups.items()
    }
    subscribers = [(name, label) for name in groups for label in labels[name]]
    write_tables(
        source, subscribers=make_records("contract churn", *subscribers, line_no=1)
    )
    ranking_df = churn.churn_factor_ranking(spark, source)
    assert rows(ranking_df, "place factor_value churn_pct") == [
        (1, "c", 18.8),
        (2, "a", 6.2),
        (3, "b", 6.2),
    ]


def test_tenure_curve_matches_known_histogram(spark, source):
    counts = {
        "Yes": [784, 253, 177, 117, 94, 86, 83, 62, 68, 52, 43, 50],
        "No": [697, 452, 371, 359, 337, 315, 296, 321, 352, 360, 420, 894],
    }
    histogram = [
        (6 * bin_no, label, n)
        for label, bins in counts.items()
        for bin_no, n in enumerate(bins, 1)
    ]
    subscribers = [(tenure, label) for tenure, label, n in histogram for _ in range(n)]
    write_tables(
        source, subscribers=make_records("tenure churn", *subscribers, line_no=1)
    )
    curve = rows(
        churn.churn_tenure_bins(spark, source).filter("scheme = 'curve'"),
        "bin_no churn_pct",
    )
    assert [rate for _, rate in curve] == pytest.approx(
        [52.9, 35.9, 28.7, 20.4, 9.5], abs=0.05
    )


def test_box_plot_whiskers_are_iqr_fences_clamped_to_data_range(spark, source):
    charges = [(value,) for value in (1.0, 2.0, 3.0, 4.0, 100.0, float("nan"))]
    write_tables(
        source, subscribers=make_records("monthly_charges", *charges, line_no=1)
    )
    assert rows(churn.churn_charge_box(spark, source)) == [
        (False, 5, 1, 2, 3, 4, 7),
        (True, 0, *[None] * 5),
    ]
