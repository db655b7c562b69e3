"""Tests for the survival jobs, using small passenger manifests."""

from pathlib import Path

import pytest

from tallyloom.plans import survival
from tests.helpers import rows, read_stored_rows

CSV_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
)
# Synthetic passenger records.
MANIFEST_CSV = """1,1,1,"Ash, Mlle. Bea",female,80,0,0,T1,10,C1,S
2,0,1,"Birch,Mr. Cal",male,,1,2,T2,10,,C
3,,3,"Cedar, Dr. Dee",male,0,4,0,,10,,
4,1,3,Elm,Female,12,,0,T4,50,,Q
"""


@pytest.fixture
def manifest(source) -> str:
    Path(source, "passengers.csv").write_text(CSV_HEADER + MANIFEST_CSV)
    return source


def test_passenger_features(spark, manifest):
    assert rows(survival.passenger_features(spark, manifest)) == [
        (1, 80, 10, "S", "Miss", 1, "alone", "senior", 1),
        (2, 12, 10, "C", "Mr", 4, "small", "child", 1),
        (3, 0, 10, "C", "Rare", 5, "large", None, 1),
        (4, 12, 50, "Q", "Rare", None, "large", "child", 4),
    ]


def test_survival_report_job(spark, manifest, output):
    survival.run_survival_report(spark, manifest, output)
    assert read_stored_rows(spark, output, "manifest_overview") == [
        (4, 12, 12.0, "C", 3)
    ]
    assert read_stored_rows(spark, output, "survival_by_class_and_sex") == [
        (1, 1, 100, 1, 0),
        (3, 0, None, 0, None),
    ]
    report = {
        (section, label): metrics
        for section, label, *metrics in read_stored_rows(
            spark, output, "survival_report"
        )
    }
    assert report["missing", "cabin"] == [3, 75]
    assert report["overall", "all"] == [4, pytest.approx(200 / 3)]
    assert report["age_survived", "75-80"] == report["age_died", "10-15"] == [1, None]
    assert ("missing", "fare") not in report


def test_feature_report_job(spark, manifest, output):
    survival.run_survival_feature_report(spark, manifest, output)
    fare_edges = read_stored_rows(spark, output, "fare_edges")
    assert fare_edges == [
        (0, 10, False),
        (1, 10, True),
        (2, 10, True),
        (3, 20, False),
        (4, 50, False),
    ]
    survival_rates = read_stored_rows(spark, output, "survival_by_feature")
    assert len(survival_rates) == 20
    assert {("fare", "q2", 2, 0, None), ("title", "Rare", 5, 2, 1.0)} <= set(
        survival_rates
    )
    assert len(read_stored_rows(spark, output, "survival_correlation")) == 49


def test_csv_directory_load_quarantines_malformed_records(spark, source, output):
    # Synthetic malformed records.
    malformed_csv = '5,1,2,"Fir,\r\nMr. Gus",male,old,0,0,T5,1e1,"",S\r\n\r\n6,1\r\n'
    csv_dir = Path(source, "passenger_csv")
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(CSV_HEADER + MANIFEST_CSV)
    (csv_dir / "2.csv").write_bytes((CSV_HEADER + malformed_csv).encode())
    loaded_df = survival.passenger_csv_load(spark, source).filter("file_id = 2")
    assert rows(loaded_df, "record_no full_name age fare cabin") == [
        (1, "Fir,\r\nMr. Gus", None, 10, None),
        (2, None, None, None, None),
    ]

    survival.run_passenger_csv_load(spark, source, output)
    assert read_stored_rows(spark, output, "loaded_passengers", "passenger_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    quarantined_rows = read_stored_rows(spark, output, "passenger_quarantine")
    assert [row[:3] for row in quarantined_rows] == [
        (2, 1, "bad_number"),
        (2, 2, "field_count"),
    ]
    assert quarantined_rows[1][3] == ["6", "1"]
