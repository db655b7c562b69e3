"""Tests for processing files saved by voting sites. The malformed documents are synthetic test data."""

import json
from pathlib import Path

from tallyloom.plans import sites
from tests.helpers import (
    at,
    get_file_mtimes,
    make_records,
    rows,
    make_saved_files,
    read_stored_rows,
    write_tables,
)


def make_book(book_id) -> dict:
    return {
        "id": book_id,
        "title": "T",
        "author": "A",
        "description": "",
        "coverUrl": "/c",
    }


def format_timestamp(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds") + "Z"


def test_catalog_scan_reports_invalid_entries_and_files(spark, source):
    catalog_dir = Path(source, "book_list")
    catalog_dir.mkdir()
    payloads = [
        json.dumps([make_book("a"), make_book(7), None], indent=1),
        "",
        "{}",
        "[]",
        "[] []",
        "null",
    ]
    for file_id, payload in enumerate(payloads):
        (catalog_dir / f"{file_id}.json").write_text(payload)
    assert rows(
        sites.book_file_scan(spark, source), "file_id entry_no book_id title problem"
    ) == [
        (0, 1, "a", "T", None),
        (0, 2, None, "T", "bad_entry"),
        (0, 3, None, None, "bad_entry"),
        (1, 0, None, None, "malformed"),
        (2, 0, None, None, "not_array"),
        (4, 0, None, None, "malformed"),
        (5, 0, None, None, "not_array"),
    ]


def test_startup_classifies_valid_and_invalid_stores(spark, source):
    cases = [
        (None, [("a", "created", 0)]),
        ({}, [("a", "migrated", 0)]),
        (
            {"a": 2.0, "gone": 2**53},
            [("a", "migrated", 2), ("gone", "migrated", 2**53)],
        ),
        ({"bookVotes": None, "a": "ignored"}, [("a", "current", 0)]),
        ({"userVotes": {"u": []}}, [("a", "current", 0)]),
    ]
    invalid_stores = [
        "",
        "null",
        [],
        {"bookVotes": []},
        *({"a": count} for count in (-1, 2**53 + 1, "1", None, 0.5)),
    ]
    invalid_stores += [
        {"userVotes": votes}
        for votes in (3, {"u": None}, {"u": [None]}, {"u": [{"bookId": "a"}]})
    ]
    cases += [(store, [(None, "bad_votes", None)]) for store in invalid_stores]
    book_files = make_saved_files(
        "book_list",
        *[[make_book("a"), make_book("a")]] * len(cases),
        [make_book(1)],
        None,
    )
    vote_files = make_saved_files(
        "vote_store", *(store for store, _ in cases), first_id=100
    )
    write_tables(source, stored_files=book_files + vote_files)

    site_results = [result for _, result in cases] + [
        [(None, "bad_books", None)],
        [(None, "created", None)],
    ]
    expected = [
        (site_id, *row)
        for site_id, result in enumerate(site_results, start=1)
        for row in result
    ]
    assert rows(sites.vote_store_startup(spark, source)) == expected


def test_startup_job_is_idempotent(spark, source, output):
    def write_site_file(kind: str, site_id: int, file_number: int, text: str) -> None:
        Path(source, kind, str(site_id)).mkdir(parents=True, exist_ok=True)
        Path(source, kind, str(site_id), f"{file_number}.json").write_text(text)

    user_votes = {"u": [{"bookId": "a", "votedAt": "then", "note": [1]}]}
    for site_id, store in enumerate(
        [{"b": 2}, {"userVotes": user_votes}, ["broken"]], start=1
    ):
        write_site_file("book_list", site_id, site_id, json.dumps([make_book("a")]))
        write_site_file("vote_store", site_id, 10 + site_id, json.dumps(store))
    source_mtimes = get_file_mtimes(source)
    assert sites.run_vote_store_startup(spark, source, output) == {
        "stores_changed": True
    }
    assert get_file_mtimes(source) == source_mtimes
    assert read_stored_rows(spark, output, "bad_sites") == [(3, "bad_votes")]
    written_stores = read_stored_rows(spark, output, "vote_stores")
    assert [json.loads(payload) for _, payload in written_stores] == [
        {"bookVotes": {"a": 0, "b": 2}, "userVotes": {}},
        {"bookVotes": {"a": 0}, "userVotes": user_votes},
    ]

    output_mtimes = get_file_mtimes(output)
    for site_id, payload in written_stores:
        write_site_file("vote_store", site_id, 20 + site_id, payload)
    assert sites.run_vote_store_startup(spark, source, output) == {
        "stores_changed": False
    }
    assert get_file_mtimes(output) == output_mtimes


def test_orphan_votes_count_toward_quota(spark, source):
    user_votes = {
        "u.1": {
            "total": 9,
            "votes": [{"bookId": book_id} for book_id in ("a", 7, "gone", "gone")],
        }
    }
    book_files = make_saved_files("book_list", [make_book("gone")])
    book_files += make_saved_files(
        "book_list", [make_book("a"), make_book("a")], None, [], first_id=5
    )
    write_tables(
        source,
        stored_files=book_files
        + make_saved_files(
            "user_votes", user_votes, user_votes, user_votes, first_id=10
        ),
    )
    assert rows(sites.orphan_vote_audit(spark, source)) == [
        (1, "u.1", 1, 2, 0),
        (3, "u.1", 0, 3, 0),
    ]
    flattened_df = sites.user_votes_flatten(spark, source).filter("file_id = 10")
    assert rows(flattened_df, "vote_no created_at total") == [
        (vote_no, format_timestamp(0), 3) for vote_no in (1, 2, 3)
    ]


def test_counter_audit_reports_mismatches(spark, source):
    user_votes = {
        "u": [{"bookId": "right"}, {"bookId": "absent"}, {"bookId": 1}],
        "v": {"bookId": "right"},
    }
    store = {
        "bookVotes": {"right": 1, "stale": 2, "text": "0", "zero": 0},
        "userVotes": user_votes,
    }
    write_tables(
        source, stored_files=make_saved_files("vote_store", store, {"stale": 2})
    )
    mismatches = rows(sites.vote_counter_audit(spark, source))
    assert mismatches == [(1, "absent", 0, 1), (1, "stale", 2, 0), (1, "text", None, 0)]


def test_history_job_reports_unreadable_archives(spark, source, output):
    votes = [{"userId": 1, "bookId": 2, "timestamp": "y"}, {"userId": "2"}, None]
    archive = {"archivedAt": "x", "records": votes}
    write_tables(
        source,
        stored_files=make_saved_files(
            "vote_history", [3, archive], '[{"records": [', {}, None
        ),
    )
    sites.run_vote_history_load(spark, source, output)
    assert read_stored_rows(
        spark, output, "history_records", "archive_no record_no user_no is_complete"
    ) == [
        (2, 1, 1, True),
        (2, 2, None, False),
        (2, 3, None, False),
    ]
    unreadable_archives = read_stored_rows(spark, output, "unreadable_archives")
    assert unreadable_archives == [
        (1, 1, "no_records"),
        (2, 0, "malformed"),
        (3, 0, "not_array"),
    ]


def test_token_retention_boundaries(spark, source):
    seconds_per_day = 86400
    cases = [
        ({"expiresAt": format_timestamp(0.001)}, True),
        ({"expiresAt": format_timestamp(0), "usedAt": None}, False),
        ({"expiresAt": format_timestamp(1), "usedAt": ""}, True),
        (
            {
                "expiresAt": format_timestamp(-5),
                "usedAt": format_timestamp(0.001 - seconds_per_day),
            },
            True,
        ),
        (
            {
                "expiresAt": format_timestamp(5),
                "usedAt": format_timestamp(-seconds_per_day),
            },
            False,
        ),
        ({"expiresAt": format_timestamp(5), "usedAt": 0}, False),
        ({"expiresAt": "soon", "usedAt": format_timestamp(0)}, False),
        ("token", False),
    ]
    write_tables(
        source,
        stored_files=make_saved_files("reset_tokens", [token for token, _ in cases]),
    )
    expected = [
        (entry_no,)
        for entry_no, (_, is_retained) in enumerate(cases, start=1)
        if is_retained
    ]
    assert rows(sites.reset_token_prune(spark, source), "entry_no") == expected


def test_parses_valid_json_regardless_of_length_or_depth(spark, source):
    def make_catalog_with_member(member: str) -> str:
        return f'[{json.dumps(make_book("a"))[:-1]}, {member}}}]'

    long_members = [
        f'"note": "{"x" * 20_000_001}"',
        f'"{"k" * 50_001}": 1',
        f'"count": {"9" * 5_000}',
    ]
    deep_members = [
        f'"nest": {"[" * depth}"]"{"]" * depth}' for depth in (1_100, 50_000)
    ]
    malformed_members = [
        deep_members[1][:-1],
        deep_members[1].replace('"]"', "NaN"),
        deep_members[1].replace('"]"', "1[]"),
        long_members[1] + ",",
    ]
    write_tables(
        source,
        stored_files=make_saved_files(
            "book_list",
            *map(
                make_catalog_with_member,
                long_members + deep_members + malformed_members,
            ),
        ),
    )
    actual = rows(sites.book_file_scan(spark, source), "file_id book_id problem")
    assert [row[1:] for row in actual] == [("a", None)] * 5 + [(None, "malformed")] * 4
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_store_exceeding_parser_limits_keeps_counters(spark, source):
    vote_json = (
        f'{{"bookId": "a", "votedAt": "then", "note": {"[" * 1_100}{"]" * 1_100}}}'
    )
    store_json = f'{{"bookVotes": {{"a": 2.0, "{"k" * 50_001}": 3}}, "userVotes": {{"u": [{vote_json}]}}}}'
    write_tables(
        source,
        stored_files=make_saved_files("book_list", [])
        + make_saved_files("vote_store", store_json, first_id=2),
    )
    assert rows(sites.vote_store_startup(spark, source), "status votes") == [
        ("current", 2),
        ("current", 3),
    ]


def test_file_numbers_can_repeat_across_sites_and_invalid_site_keeps_its_store(
    spark, source, output
):
    def write_book_list(relative_path: str, text: str) -> None:
        Path(source, "book_list", relative_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        Path(source, "book_list", relative_path).write_text(text)

    for relative_path, book_id in {
        "1/1.json": "a",
        "2/1.json": "old",
        "2/9.json": "older",
        "2/10.json": "b",
    }.items():
        write_book_list(relative_path, json.dumps([make_book(book_id)]))
    Path(source, "vote_store").mkdir()
    assert len(set(rows(sites.book_file_scan(spark, source), "file_id entry_no"))) == 4
    sites.run_vote_store_startup(spark, source, output)
    write_book_list("1/2.json", '[{"id": "a", "ti')
    assert sites.run_vote_store_startup(spark, [output, source], output) == {
        "stores_changed": False
    }
    assert read_stored_rows(spark, output, "bad_sites") == [(1, "bad_books")]
    counters = [
        json.loads(payload)["bookVotes"]
        for _, payload in read_stored_rows(spark, output, "vote_stores")
    ]
    assert counters == [{"a": 0}, {"b": 0}]


def test_consolidation_matches_works_across_sites_and_newer_file_replaces_site_rows(
    spark, source, output
):
    def make_book_list(*entries: tuple) -> list[dict]:
        return make_records("id title author", *entries, description="", coverUrl="")

    book_lists = make_book_list(
        ("a", "War & Peace", "Leo"), ("a", "Other", "X"), ("b", "?", "X")
    ), make_book_list(("z", "ＷＡＲ and peace", "leo"))
    user_votes = {"u": make_records("bookId", ("a",), ("a",), ("gone",), votedAt="")}
    vote_files = make_saved_files(
        "vote_store",
        {"bookVotes": {"a": 2, "gone": 4}, "userVotes": user_votes},
        {"z": 5},
        first_id=10,
    )
    write_tables(
        source,
        stored_files=make_saved_files("book_list", *book_lists, "[") + vote_files,
    )
    sites.run_site_store_consolidation(spark, source, output)
    columns = "place site_id book_id title sites votes voters"
    assert read_stored_rows(spark, output, "works", columns) == [
        (1, 1, "a", "War & Peace", 2, 7, 1),
        (2, 1, "b", "?", 1, 0, 0),
    ]
    assert read_stored_rows(spark, output, "bad_sites") == [(3, "bad_books")]
    assert read_stored_rows(spark, output, "unlisted_counters", "book_id votes") == [
        ("gone", 4)
    ]
    assert read_stored_rows(spark, output, "unlisted_votes", "user_key vote_no") == [
        ("u", 3)
    ]

    write_tables(
        source,
        stored_files=make_saved_files(
            "book_list", make_book_list(("c", "New", "Y")), first_id=20
        ),
    )
    sites.run_site_store_consolidation(spark, source, output)
    assert read_stored_rows(spark, output, "works", "place book_id votes") == [
        (1, "z", 5),
        (2, "c", 0),
    ]
    assert not read_stored_rows(spark, output, "site_votes")
