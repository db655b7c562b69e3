"""Test catalog version history and account replay against sequential reference implementations.

All names and emails are synthetic.
"""

import random
import re
from collections import defaultdict

import pytest

from tallyloom.plans import enrichment, members
from tallyloom.plans.enrichment.history import get_catalog_as_of
from tallyloom.sources.stored import StoredTable
from tests.helpers import (
    at,
    books,
    fail_commits_to,
    get_file_mtimes,
    make_records,
    rows,
    read_stored_rows,
    write_tables,
)
from tests.test_ledgers import deduplicate_and_sort, sample

FIELD_MAX_LENGTHS = {"title": 80, "author": 80, "description": 300, "cover_url": 300}
VERSION_COLUMNS = f"book_id version_no change_kind {' '.join(FIELD_MAX_LENGTHS)} from_request_id to_request_id is_current"


def reference_catalog_versions(
    tables: dict, onboarded_fields: dict[int, tuple]
) -> list[tuple]:
    """Return all book versions, given the onboarded field values for each valid add request."""
    catalog = {
        row["book_id"]: tuple(map(row.get, FIELD_MAX_LENGTHS))
        for row in tables["books"]
    }
    versions = defaultdict(
        list,
        {book_id: [("initial", *values, None)] for book_id, values in catalog.items()},
    )
    for row in deduplicate_and_sort(tables["book_requests"], "request_id"):
        kind, book_id, submitted = (
            row["request_kind"],
            row["book_id"],
            [(row.get(name) or "").strip() for name in FIELD_MAX_LENGTHS],
        )
        is_valid = all(
            0 < len(text) <= max_length
            for text, max_length in zip(submitted, FIELD_MAX_LENGTHS.values())
        )
        if row["request_id"] in onboarded_fields:
            id_suffixes = (
                int(existing_id[5:])
                for existing_id in catalog
                if re.fullmatch("book-[0-9]{1,18}", existing_id)
            )
            book_id, fields = (
                f"book-{max(id_suffixes, default=0) + 1:03d}",
                onboarded_fields[row["request_id"]],
            )
        elif book_id in catalog and kind == "delete":
            fields = (None,) * 4
        elif book_id in catalog and (kind == "patch" or kind == "replace" and is_valid):
            fields = tuple(new or old for new, old in zip(submitted, catalog[book_id]))
            if (
                fields == catalog[book_id]
                or kind == "replace"
                and not re.fullmatch(r"(/|https?://)\S*", submitted[3])
            ):
                continue
        else:
            continue
        catalog[book_id] = fields
        versions[book_id].append((kind, *fields, row["request_id"]))
        if kind == "delete":
            del catalog[book_id]
    return [
        (
            book_id,
            version_no,
            *version,
            next_version and next_version[-1],
            not next_version and version[0] != "delete",
        )
        for book_id, history in sorted(versions.items())
        for version_no, (version, next_version) in enumerate(
            zip(history, [*history[1:], None]), start=1
        )
    ]


def expected_versions(spark, folder: str, tables: dict) -> list[tuple]:
    added_df = enrichment.book_onboarding(spark, folder).filter("outcome = 'ADDED'")
    return reference_catalog_versions(
        tables,
        {
            row[0]: row[1:]
            for row in rows(added_df.select("request_id", *FIELD_MAX_LENGTHS))
        },
    )


def make_high_churn_catalog() -> dict[str, list[dict]]:
    """Build tables where frequent deletes of the newest books cause id reuse and a hot key gets half the edits."""
    rng = random.Random(1)
    kinds = [
        "add",
        "delete",
        "delete",
        "delete",
        "patch",
        "patch",
        "replace",
        "move",
        None,
    ]
    requests = []
    for index in range(400):
        kind = rng.choice(kinds)
        is_hot = kind != "delete" and rng.random() < 0.5
        book_id = "hot" if is_hot else f"book-{rng.randint(1, 4 + index // 40):03d}"
        requests.append(
            (
                3 * index,
                kind,
                at(index),
                book_id,
                rng.choice(["A", " B", "B", ""]),
                "Al",
                "text",
                "/c.png",
            )
        )
    return {
        "books": books("book-001", "book-003", "hot"),
        "book_requests": make_records(
            f"request_id request_kind requested_at book_id {' '.join(FIELD_MAX_LENGTHS)}",
            *requests,
            *requests[::9],
        ),
        "fetched_responses": [],
    }


def test_version_history_matches_reference_on_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = expected_versions(
        spark, str(folder), sample(folder, "books", "book_requests")
    )
    assert rows(enrichment.catalog_version_history(spark, str(folder))) == expected


def test_incremental_version_history_recovers_from_failed_commit(
    spark, crowded, source, output
):
    tables = make_high_churn_catalog()
    write_tables(source, **tables | {"book_requests": tables["book_requests"][:200]})
    enrichment.run_catalog_version_history(crowded, [output, source], output)
    first_snapshot = read_stored_rows(
        spark, output, "books", f"book_id {' '.join(FIELD_MAX_LENGTHS)}"
    )
    write_tables(source, **tables)
    with fail_commits_to("book_versions"), pytest.raises(
        OSError, match="made-up crash"
    ):
        enrichment.run_catalog_version_history(spark, [output, source], output)
    enrichment.run_catalog_version_history(spark, [output, source], output)

    expected = expected_versions(spark, source, tables)
    assert any(kind == "add" and version_no > 1 for _, version_no, kind, *_ in expected)
    assert read_stored_rows(spark, output, "book_versions", VERSION_COLUMNS) == expected
    assert read_stored_rows(spark, output, "books", "book_id title") == [
        (row[0], row[3]) for row in expected if row[-1]
    ]
    assert (
        rows(
            get_catalog_as_of(
                StoredTable(spark, output, "book_versions").read(), 3 * 199
            )
        )
        == first_snapshot
    )
    rejected = read_stored_rows(
        spark, output, "refused_book_requests", "request_id reason"
    )
    assert len(dict(rejected)) == len(rejected)
    assert set(dict(rejected).values()) == {
        "UNKNOWN_KIND",
        "BOOK_NOT_FOUND",
        "INVALID_BOOK_TITLE",
    }


def reference_accounts(
    member_requests: list[dict], members: list[dict], key=str.lower
) -> tuple[list, list]:
    """Return the outcome of each request and the final state of the accounts."""
    accounts = [
        row | {"origin": (row["member_id"], None)}
        for row in deduplicate_and_sort(members, "member_id")
    ]
    outcomes = []
    for row in deduplicate_and_sort(member_requests, "request_id"):
        kind, name = row["request_kind"], (row["login_name"] or "").strip()
        if kind not in ("register", "make_admin", "login"):
            continue
        raw_email = (
            name
            if kind == "login"
            else row["email"] or (kind == "make_admin") * f"{name}@example.com"
        )
        email, account = raw_email.strip().lower(), None
        name_matches = [
            member
            for member in accounts
            if name and key(member["username"]) == key(name)
        ]
        email_matches = [
            member
            for member in accounts
            if email and (member["email"] or "").strip().lower() == email
        ]
        validation_errors = {
            "INVALID_USERNAME": not re.fullmatch("[一-龥A-Za-z0-9_-]{2,32}", name),
            "INVALID_EMAIL": len(email) > 254
            or not re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email),
        }
        if kind == "login":
            account = min(
                name_matches + email_matches, key=accounts.index, default=None
            )
            outcome = "FOUND" if account else "NOT_FOUND"
        elif kind == "register":
            checks = validation_errors | {
                "USERNAME_EXISTS": name_matches,
                "EMAIL_EXISTS": email_matches,
                "ACCEPTED": True,
            }
            outcome = next(code for code, applies in checks.items() if applies)
        else:
            outcome = (
                "IGNORED"
                if any(validation_errors.values())
                else "PROMOTED" if name_matches else "CREATED"
            )
        if outcome in ("ACCEPTED", "CREATED"):
            name_matches.append({"username": name, "origin": (None, row["request_id"])})
            accounts += name_matches
        if outcome in ("ACCEPTED", "CREATED", "PROMOTED"):
            (account := name_matches[0]).update(
                email=email, member_role="user" if kind == "register" else "admin"
            )
        outcomes.append(
            (
                row["request_id"],
                kind,
                outcome,
                *(account["origin"] if account else (None, None)),
            )
        )
    return outcomes, accounts


def make_conflicting_accounts() -> dict[str, list[dict]]:
    """Build tables with few distinct emails, so admin grants often release emails that later sign-ups request."""
    rng, requests = random.Random(2), []
    for index in range(300):
        name = rng.choice(["user", "user", "USER"]) + str(rng.randrange(3 + index // 5))
        email = rng.choice(
            [f" E{rng.randrange(4 + index // 12)}@x.example"] * 3 + [None]
        )
        kind = rng.choice(
            ["register", "register", "make_admin", "login", "login", "code_request"]
        )
        login_name = email if kind == "login" and index % 2 else name
        requests.append(
            (
                index,
                kind,
                at(index),
                login_name,
                None if kind == "make_admin" and index % 3 else email,
            )
        )
    existing_members = [
        (7, "user1", "e1@x.example"),
        (5, "User1", "E1@x.example "),
        (9, "user2", None),
    ]
    return {
        "member_requests": make_records(
            "request_id request_kind requested_at login_name email",
            *requests,
            *requests[::7],
        ),
        "members": make_records(
            "member_id username email",
            *existing_members,
            password_hash="made-up",
            member_role="user",
        ),
    }


def test_account_replay_matches_reference_on_sample_data(spark, data_dir):
    expected, _ = reference_accounts(
        **sample(data_dir / "sf0.01", "member_requests", "members")
    )
    assert (
        rows(members.member_account_replay(spark, str(data_dir / "sf0.01"))) == expected
    )


def test_account_replay_supports_case_sensitive_usernames(crowded, source):
    write_tables(source, **(tables := make_conflicting_accounts()))
    expected, _ = reference_accounts(**tables, key=str)
    assert (
        rows(members.member_account_replay(crowded, source, ignore_case=False))
        == expected
    )


def test_incremental_account_replay_recovers_from_failed_commit(spark, source, output):
    tables = make_conflicting_accounts()
    write_tables(
        source, **tables | {"member_requests": tables["member_requests"][:120]}
    )
    with fail_commits_to("members"), pytest.raises(OSError, match="made-up crash"):
        members.run_member_account_replay(spark, source, output)
    write_tables(source, **tables)
    members.run_member_account_replay(spark, source, output)

    outcomes, accounts = reference_accounts(**tables)
    assert (
        read_stored_rows(
            spark,
            output,
            "account_requests",
            "request_id request_kind outcome member_id created_by",
        )
        == outcomes
    )
    stored_members = read_stored_rows(
        spark, output, "members", "member_id username email member_role"
    )
    assert [row[1:] for row in stored_members] == [
        (account["username"], account["email"], account["member_role"])
        for account in accounts
    ]
    assert len({row[0] for row in stored_members}) == len(stored_members)
    mtimes_before = get_file_mtimes(output)
    members.run_member_account_replay(spark, [output, source], output)
    assert get_file_mtimes(output) == mtimes_before
