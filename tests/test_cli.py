"""Tests for the command-line interface."""

import json

import pytest

from tallyloom.cli import main
from tallyloom.registry import JOBS, QUERIES
from tests.helpers import make_records, read_stored_rows, write_tables


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES)
    assert sum(line.startswith("*") for line in lines) == len(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_and_read(spark, data_dir, output, capsys):
    path_args = ["--input", str(data_dir / "sf0.001"), "--output", output]
    main(["run", "subscriber_charges_clean", *path_args], spark)
    assert json.loads(capsys.readouterr().out).keys() == {"rows", "filled"}

    main(["run", "survival_pivot", *path_args], spark)
    main(["read", "survival_pivot", "--output", output], spark)
    read_stdout = capsys.readouterr().out
    main(["show", "survival_pivot", *path_args[:2]], spark)
    assert "female_pct" in read_stdout
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        read_stdout.splitlines()
    )


def test_rejects_option_not_supported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "vote_intake", "--input", "in", "--output", "out", "--no-archive"])
    assert "does not take" in capsys.readouterr().err


def test_custom_search_and_filter_options(spark, source, output, capsys):
    books = [
        ("a", 1, "Sea", "book", "en"),
        ("b", 2, "Seas", "talk", "zh"),
        ("c", 3, "Sky", "talk", "en"),
    ]
    write_tables(source, books=make_records("book_id pos title item_type lang", *books))
    main(
        [
            "show",
            "library_keyword_search",
            "--input",
            source,
            "--search",
            "SEA",
            "--item-type",
            "talk",
        ],
        spark,
    )
    assert capsys.readouterr().out.count("Sea") == 1
    main(
        [
            "run",
            "library_facet_filter",
            "--input",
            source,
            "--output",
            output,
            "--lang",
            "en",
        ],
        spark,
    )
    assert read_stored_rows(spark, output, "library_facet_filter", "place book_id") == [
        (1, "a"),
        (2, "c"),
    ]


def test_match_case_makes_registration_case_sensitive(spark, source, output):
    # The names and emails are synthetic test data.
    sign_ups = make_records(
        "request_id login_name email",
        (1, "Ann", "a@x.example"),
        (2, "ann", "b@x.example"),
    )
    write_tables(
        source,
        members=[],
        member_requests=[row | {"request_kind": "register"} for row in sign_ups],
    )
    main(
        [
            "run",
            "member_registration",
            "--input",
            source,
            "--output",
            output,
            "--match-case",
        ],
        spark,
    )
    assert read_stored_rows(spark, output, "members", "username") == [
        ("Ann",),
        ("ann",),
    ]
