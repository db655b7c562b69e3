"""Test the member account jobs. All names, emails and hashes are synthetic."""

from tallyloom.plans import members as jobs
from tallyloom.plans.members.registration import validate_sign_ups
from tallyloom.sources.tables import read_table
from tests.helpers import (
    at,
    members,
    make_records,
    rows,
    read_stored_rows,
    write_tables,
)

REQUEST_COLUMNS = "request_id login_name email"


def test_registration_job(spark, source, output):
    cases = [
        (1, "aa", "x@a.b", "ACCEPTED"),
        (2, "bb", " X@a.b", "EMAIL_EXISTS"),
        (3, "BB", "y@a.b", "ACCEPTED"),
        (4, "bb", "x@a.b", "USERNAME_EXISTS"),
        (5, "USER7", "z@a.b", "USERNAME_EXISTS"),
        (6, "王五", "old@a.b", "EMAIL_EXISTS"),
        (7, "é", None, "INVALID_USERNAME"),
        (8, "cc", "a b@c.d", "INVALID_EMAIL"),
        (9, "cc", "a" * 251 + "@c.d", "INVALID_EMAIL"),
    ]
    requests = make_records(
        REQUEST_COLUMNS, *(case[:3] for case in cases), request_kind="register"
    )
    write_tables(
        source,
        member_requests=requests * 2,
        members=[members(7)[0] | {"email": " Old@a.b"}],
    )
    outcomes = rows(jobs.member_registration(spark, source), "request_id outcome")
    assert outcomes == [(request_id, outcome) for request_id, *_, outcome in cases]
    for input_dirs in (source, [output, source], source):
        jobs.run_member_registration(spark, input_dirs, output)
        assert len(read_stored_rows(spark, output, "refused_sign_ups", "reason")) == 7
        assert read_stored_rows(
            spark, output, "members", "member_id username email member_role"
        ) == [
            (7, "user7", " Old@a.b", None),
            (8, "aa", "x@a.b", "user"),
            (9, "BB", "y@a.b", "user"),
        ]


def test_registration_supports_case_sensitive_usernames(spark, source):
    requests = make_records(
        REQUEST_COLUMNS,
        (1, "USER7", "x@a.b"),
        (2, "user7", "y@a.b"),
        (3, "User7", "X@a.b"),
    )
    write_tables(source, member_requests=requests, members=members(7))
    input_dfs = (
        read_table(spark, source, name) for name in ("member_requests", "members")
    )
    outcomes = rows(
        validate_sign_ups(*input_dfs, ignore_case=False), "request_id outcome"
    )
    assert outcomes == [(1, "ACCEPTED"), (2, "USERNAME_EXISTS"), (3, "EMAIL_EXISTS")]


def test_long_conflict_chain_accepts_every_other_request(spark, source):
    chain = [
        (index, f"name{(index + 1) // 2}", f"{index // 2}@a.b")
        for index in range(30_001)
    ]
    write_tables(
        source,
        member_requests=make_records(REQUEST_COLUMNS, *chain, request_kind="register"),
        members=[],
    )
    accepted_df = jobs.member_registration(spark, source).filter("outcome = 'ACCEPTED'")
    assert rows(accepted_df, "request_id") == [
        (index,) for index in range(0, 30_001, 2)
    ]


def test_admin_upsert_job(spark, source, output):
    grants = [
        (1, " USER1", "first@a.b"),
        (2, "user1", ""),
        (3, "NewOne", None),
        (4, "newone", "N@a.b"),
        (5, "user3", " "),
    ]
    accounts = members(1, 2, 3)
    accounts[1]["username"] = "User1"
    requests = make_records(REQUEST_COLUMNS, *grants, request_kind="make_admin")
    write_tables(source, member_requests=requests, members=accounts)
    for input_dirs in (source, [output, source]):
        jobs.run_admin_account_upsert(spark, input_dirs, output)
        assert read_stored_rows(
            spark,
            output,
            "members",
            "member_id username email member_role password_hash",
        ) == [
            (1, "user1", "user1@example.com", "admin", "made-up"),
            (2, "User1", None, "user", "made-up"),
            (3, "user3", None, "user", "made-up"),
            (4, "NewOne", "n@a.b", "admin", "!"),
        ]
    assert read_stored_rows(spark, output, "ignored_grants", "request_id reason") == [
        (5, "INVALID_EMAIL")
    ]


def test_reset_audit_job(spark, source, output):
    requests = make_records(
        "request_id request_kind login_name requested_at code_ok",
        (1, "code_request", " USER1", at(0), None),
        (2, "code_request", "user1", at(0.5), None),
        (3, "code_redeem", "user1", at(1), None),
        (4, "code_request", "user2", at(2), None),
        (5, "code_redeem", "user2", at(602), True),
        (6, "code_redeem", None, at(3), True),
    )
    write_tables(source, member_requests=requests * 2, members=members(1, 2))
    jobs.run_reset_code_audit(spark, source, output)
    assert read_stored_rows(spark, output, "reset_audit") == [
        (1, 1, "sent", None, None),
        (2, 1, "too_frequent", 60, None),
        (3, 1, "invalid", None, 2),
        (4, 2, "sent", None, None),
        (5, 2, "used", None, None),
        (6, None, "user_not_found", None, None),
    ]
    assert read_stored_rows(spark, output, "held_codes") == [(1, at(0), at(600), 1)]
