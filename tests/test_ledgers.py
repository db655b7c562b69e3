"""The vote ledger and the reset links against walking their logs one row at a time.

All emails and tokens are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from tallyloom.plans.members import reset_link_audit, run_reset_link_audit
from tallyloom.plans.votes import run_vote_ledger_replay, vote_ledger_replay
from tallyloom.sources import files
from tests.helpers import (
    at,
    books,
    get_file_mtimes,
    members,
    make_records,
    rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

VOTING_TABLES = ("vote_attempts", "book_requests", "members", "books")


def sample(folder, *names: str) -> dict[str, list[dict]]:
    return {name: run_sql(folder, f"FROM {name}").to_pylist() for name in names}


def deduplicate_and_sort(log: list[dict], key: str) -> list[dict]:
    return [row for _, row in sorted({row[key]: row for row in log}.items())]


class ReferenceVoteLedger:
    """The rules of the ledger, applied to one attempt after another."""

    def __init__(self, tables: dict, quota_first: bool = False, cascade: bool = True):
        self.members = {row["member_id"] for row in tables["members"]}
        self.catalog = {row["book_id"] for row in tables["books"]}
        self.quota_first = quota_first
        self.cascade = cascade
        self.live = []
        self.answers = {}
        self.fates = {}
        self.open_round = float("-inf")

    def end_votes(self, fate: str, book_id: str | None = None) -> None:
        ended = {
            vote["attempt_id"]
            for vote in self.live
            if book_id in (None, vote["book_id"])
        }
        self.fates |= dict.fromkeys(ended, fate)
        self.live = [vote for vote in self.live if vote["attempt_id"] not in ended]

    def delete(self, book_id: str) -> None:
        if book_id in self.catalog and self.cascade:
            self.end_votes("removed", book_id)
        self.catalog.discard(book_id)

    def judge(self, attempt: dict) -> tuple:
        held = sum(vote["member_id"] == attempt["member_id"] for vote in self.live)
        refusals = [
            ("UNAUTHORIZED", attempt["member_id"] not in self.members),
            ("ROUND_CLOSED", attempt["round_no"] < self.open_round),
            ("INVALID_BOOK_ID", not (attempt["book_id"] or "").strip()),
            ("VOTE_LIMIT_REACHED", held >= 3 and self.quota_first),
            ("BOOK_NOT_FOUND", attempt["book_id"] not in self.catalog),
            ("VOTE_LIMIT_REACHED", held >= 3),
        ]
        return next(
            ((reason, None) for reason, applies in refusals if applies),
            ("ACCEPTED", 2 - held),
        )

    def replay(self, tables: dict) -> list[tuple]:
        deletions = [
            row for row in tables["book_requests"] if row["request_kind"] == "delete"
        ]
        deletions.sort(key=lambda row: row["requested_at"], reverse=True)
        for attempt in deduplicate_and_sort(tables["vote_attempts"], "attempt_id"):
            if (number := attempt["attempt_id"]) in self.answers:
                continue
            while deletions and deletions[-1]["requested_at"] <= attempt["voted_at"]:
                self.delete(deletions.pop()["book_id"])
            if attempt["round_no"] > self.open_round:
                self.open_round = attempt["round_no"]
                self.end_votes("archived")
            self.answers[number] = self.judge(attempt)
            if self.answers[number][0] == "ACCEPTED":
                self.live.append(attempt)
                self.fates[number] = "live"
        for deletion in deletions:
            self.delete(deletion["book_id"])
        return sorted(
            (number, *answer, self.fates.get(number))
            for number, answer in self.answers.items()
        )


def make_skewed_election() -> dict[str, list[dict]]:
    """One member casts most votes, mostly for books that are soon deleted. Some attempts come late."""
    draw = random.Random(3)
    attempts = [
        (
            (number - 100) * 2**30,
            1 + max(number - draw.choice([0] * 9 + [40]), 0) // 200,
            draw.choice([1, 1, 1, 1, 2, 3, 9, None]),
            draw.choice(
                [f"b{number // 10 + draw.randint(-1, 3)}"] * 20 + ["", None, "other"]
            ),
            at(3_600 * (number - draw.choice([0] * 9 + [25]))),
        )
        for number in range(600)
    ]
    deletions = [(number, f"b{number}", at(36_000 * number)) for number in range(62)]
    return {
        "vote_attempts": make_records(
            "attempt_id round_no member_id book_id voted_at", *attempts, *attempts[::9]
        ),
        "book_requests": make_records(
            "request_id book_id requested_at", *deletions, request_kind="delete"
        ),
        "members": members(1, 2, 3),
        "books": books(*(f"b{number}" for number in range(64))),
    }


def test_the_sample_votes(spark, data_dir):
    tables = sample(data_dir / "sf0.01", *VOTING_TABLES)
    replayed = vote_ledger_replay(spark, str(data_dir / "sf0.01"))
    assert rows(replayed, "attempt_id outcome votes_left fate") == ReferenceVoteLedger(
        tables
    ).replay(tables)


@pytest.mark.parametrize("options", [{"quota_first": True}, {"cascade": False}])
def test_a_busy_voter_spends_freed_quota_again(crowded, source, monkeypatch, options):
    for limit in ("MAX_INLINE_VALUES", "DELETIONS_PER_STRETCH"):
        monkeypatch.setattr(f"tallyloom.plans.votes.ledger.{limit}", 0)
    write_tables(source, **(tables := make_skewed_election()))
    replayed = vote_ledger_replay(crowded, source, **options)
    assert rows(replayed, "attempt_id outcome votes_left fate") == ReferenceVoteLedger(
        tables, **options
    ).replay(tables)


def test_the_stored_ledger_continues_across_stops_and_reruns(
    spark, source, output, monkeypatch
):
    whole = make_skewed_election()
    start = whole | {
        "vote_attempts": whole["vote_attempts"][:305],
        "book_requests": whole["book_requests"][:30],
    }
    box = ReferenceVoteLedger(whole, quota_first=True)
    commit = files.create_text

    def run(stop_at: str = "no table") -> None:
        def unlucky_commit(session, path: str, text: str) -> None:
            if f"/{stop_at}/" in path:
                raise OSError("made-up crash")
            commit(session, path, text)

        monkeypatch.setattr(files, "create_text", unlucky_commit)
        run_vote_ledger_replay(spark, [output, source], output, quota_first=True)

    box.replay(start)
    write_tables(source, **start)
    run()
    expected = box.replay(whole)
    write_tables(source, **whole)
    for table in ("vote_ledger", "closed_rounds"):
        with pytest.raises(OSError, match="made-up crash"):
            run(stop_at=table)
    run()
    decisions = read_stored_rows(
        spark, output, "vote_ledger", "attempt_id outcome votes_left"
    )
    assert decisions == [row[:3] for row in expected]
    for table, fate in {"vote_log": "live", "vote_archive": "archived"}.items():
        assert read_stored_rows(spark, output, table, "attempt_id") == [
            row[:1] for row in expected if row[3] == fate
        ]
    counters = dict(read_stored_rows(spark, output, "vote_counters", "book_id votes"))
    assert counters == Counter(v["book_id"] for v in box.live)
    assert read_stored_rows(spark, output, "books", "book_id") == sorted(
        zip(box.catalog)
    )
    assert read_stored_rows(spark, output, "closed_rounds", "round_no") == [(1,), (2,)]
    before = get_file_mtimes(output)
    run()
    assert get_file_mtimes(output) == before


def reference_link_outcomes(
    link_requests: list[dict], members: list[dict]
) -> tuple[list[tuple], list[dict]]:
    """Every request's outcome, and the links that were sent."""
    owners = {
        (row["email"] or "").strip().lower(): row["member_id"]
        for row in deduplicate_and_sort(members, "member_id")[::-1]
    }
    judged, links = [], []
    for row in deduplicate_and_sort(link_requests, "request_id"):
        email, token, link = (
            (row["email"] or "").strip().lower(),
            (row["token"] or "").strip(),
            None,
        )
        if row["request_kind"] == "link_request":
            if len(email) > 254 or not re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email):
                outcome = "invalid_email"
            elif email not in owners:
                outcome = "unknown_email"
            else:
                outcome = "sent"
                link = row | {"member_id": owners[email], "spent_at": None}
                links.append(link)
        elif row["request_kind"] != "link_redeem":
            continue
        elif not token or (row["password_length"] or 0) < 6:
            outcome = "weak_password" if token else "no_token"
        elif not (
            link := next(
                (own for own in links if own["token_hash"] == hash_token(token)), None
            )
        ):
            outcome = "not_found"
        elif row["requested_at"] - link["requested_at"] >= timedelta(minutes=30):
            outcome = "expired"
        elif (outcome := "spent" if link["spent_at"] else "reset") == "reset":
            for own in links:
                if own["member_id"] == link["member_id"] and not own["spent_at"]:
                    own["spent_at"] = row["requested_at"]
        judged.append(
            (
                row["request_id"],
                outcome,
                link and link["member_id"],
                link and link["request_id"],
            )
        )
    return judged, links


def hash_token(token: str) -> str:
    return hashlib.sha256(token.encode()).hexdigest()


def make_skewed_link_requests() -> dict[str, list[dict]]:
    """Chains of overlapping links, most for one member. Tokens repeat, or come early or at expiry."""
    draw, log = random.Random(4), []
    for number in range(300):
        email = draw.choice(
            [" A@x.example"] * 6 + ["b@x.example", "c@x.example", "a@x", None]
        )
        token = draw.choice([f" t{number - draw.randint(-1, 5)}"] * 9 + ["\t", None])
        log.append(
            (
                2 * number,
                "link_request",
                at(450 * number),
                email,
                hash_token(f"t{number % 290}"),
                None,
                None,
            )
        )
        log.append(
            (
                2 * number + 1,
                "link_redeem",
                at(450 * number),
                None,
                None,
                token,
                draw.choice([5] + [6] * 9),
            )
        )
    emails = ["a@x.example", "A@X.example ", "b@x.example"]
    return {
        "link_requests": make_records(
            "request_id request_kind requested_at email token_hash token password_length",
            *log,
            *log[::7],
        ),
        "members": [
            member | {"email": email} for member, email in zip(members(5, 4, 6), emails)
        ],
    }


def test_the_sample_links(spark, data_dir):
    expected, _ = reference_link_outcomes(
        **sample(data_dir / "sf0.01", "link_requests", "members")
    )
    assert rows(reset_link_audit(spark, str(data_dir / "sf0.01"))) == expected


def test_an_attacked_account_is_settled_by_doubling(crowded, source):
    write_tables(source, **(tables := make_skewed_link_requests()))
    assert (
        rows(reset_link_audit(crowded, source)) == reference_link_outcomes(**tables)[0]
    )


def test_the_stored_audit_continues_from_its_links(spark, source, output):
    tables = make_skewed_link_requests()
    for size in (301, None):
        write_tables(
            source, **tables | {"link_requests": tables["link_requests"][:size]}
        )
        run_reset_link_audit(spark, [output, source], output)
    judged, links = reference_link_outcomes(**tables)
    assert (
        read_stored_rows(
            spark, output, "link_audit", "request_id outcome member_id issued_by"
        )
        == judged
    )
    assert read_stored_rows(spark, output, "reset_links", "issued_by spent_at") == [
        (own["request_id"], own["spent_at"]) for own in links
    ]
    before = get_file_mtimes(output)
    run_reset_link_audit(spark, [output, source], output)
    assert get_file_mtimes(output) == before
