"""Check that replaying verification code events gives the same outcomes however an account's events are sliced."""

import copy
import random

import pytest

from tallyloom.operators.replay import CODE_SCHEMA, get_final_codes, replay_codes
from tallyloom.tasks.codes import (
    REQUEST,
    RIGHT,
    MICROS_PER_SECOND,
    WRONG,
    CodeRules,
    SliceSummary,
)
from tests.helpers import rows

EVENT_SCHEMA = "account string, event_id bigint, kind int, at bigint, failures int"
RULE_VARIANTS = [CodeRules(), CodeRules(cooldown_seconds=None), CodeRules(60, 30, 2)]
EVENT_KIND_MIXES = [
    [REQUEST],
    [REQUEST] * 12 + [WRONG, WRONG, RIGHT],
    [REQUEST, WRONG, WRONG, WRONG, RIGHT],
]


def generate_events(
    rng: random.Random, kinds: list[int], count: int, first_id: int = 0
) -> list[tuple]:
    """Generate events seconds apart, including late events and gaps equal to the cooldown and the code lifetime."""
    events, clock_seconds = [], 0
    for event_id in range(first_id, first_id + count):
        clock_seconds += rng.choice([0, 1, 5, 5, 10, 20, 20, 30, 60] * 3 + [600])
        events.append(
            (
                event_id,
                rng.choice(kinds),
                (clock_seconds - rng.choice([0] * 9 + [45, 900])) * MICROS_PER_SECOND,
            )
        )
    return events


def reference_replay(rules: CodeRules, code, events):
    results = []
    for event in events:
        *result, code = rules.judge(code, *event)
        results.append((event[0], *result))
    return results, code


def test_rules_match_worked_example():
    steps = [
        (WRONG, 0, "not_found", None, None),
        (REQUEST, 0, "sent", None, None),
        (REQUEST, 40.5, "too_frequent", 20, None),
        (REQUEST, -30, "too_frequent", 90, None),
        (REQUEST, 60, "sent", None, None),
        (WRONG, 61, "invalid", None, 2),
        (WRONG, 62, "invalid", None, 1),
        (WRONG, 63, "locked", None, 0),
        (REQUEST, 64, "sent", None, None),
        (RIGHT, 664, "used", None, None),
        (REQUEST, 665, "sent", None, None),
        (RIGHT, 1265.5, "expired", None, None),
    ]
    events = [
        (0, kind, int(seconds * MICROS_PER_SECOND)) for kind, seconds, *_ in steps
    ]
    results, code = reference_replay(CodeRules(), None, events)
    assert [result[1:] for result in results] == [step[2:] for step in steps]
    assert code is None


@pytest.mark.parametrize(
    ("valid_at_expiry", "outcome"), [(True, "used"), (False, "expired")]
)
def test_outcome_at_expiry_boundary(valid_at_expiry, outcome):
    rules = CodeRules(valid_at_expiry=valid_at_expiry)
    results, _ = reference_replay(
        rules, None, [(1, REQUEST, 0), (2, RIGHT, 600 * MICROS_PER_SECOND)]
    )
    assert results[-1][:2] == (2, outcome)


@pytest.mark.parametrize("rules", RULE_VARIANTS)
@pytest.mark.parametrize("kinds", EVENT_KIND_MIXES)
def test_slice_summary_predicts_final_code(rules, kinds):
    rng = random.Random(1)
    for _ in range(300):
        events = generate_events(rng, kinds, rng.randrange(25))
        summary = SliceSummary()
        for event in reversed(events):
            summary.prepend(rules, *event, 0)
        issued_at = rng.randint(-700, 200) * MICROS_PER_SECOND
        trimmed_summary = copy.deepcopy(summary)
        trimmed_summary.trim(
            rules, horizon=issued_at + rng.choice([0, 90 * MICROS_PER_SECOND])
        )
        for code in (None, (-1, issued_at, rng.randrange(rules.max_failures))):
            expected = reference_replay(rules, code, events)[1]
            assert (
                summary.final_code(rules, code)
                == trimmed_summary.final_code(rules, code)
                == expected
            )


@pytest.mark.parametrize("rules", RULE_VARIANTS)
def test_sliced_replay_matches_sequential_replay(either_session, rules):
    rng = random.Random(2)
    events_by_account = {
        f"busy{index}": generate_events(rng, kinds, 300, 1000 * index)
        for index, kinds in enumerate(EVENT_KIND_MIXES)
    }
    events_by_account |= {
        f"quiet{index}": generate_events(rng, EVENT_KIND_MIXES[2], 4, 5000 + 10 * index)
        for index in range(30)
    }
    initial_codes = {
        "busy0": (-1, 2000 * MICROS_PER_SECOND, 1),
        "busy2": (-2, 0, 1),
        "quiet3": (-3, 0, 0),
    }
    expected = {
        account: reference_replay(rules, initial_codes.get(account), events)
        for account, events in events_by_account.items()
    }

    event_rows = [
        (account, *event, 0)
        for account, events in events_by_account.items()
        for event in events
    ]
    rng.shuffle(event_rows)
    codes_df = either_session.createDataFrame(
        list(initial_codes.items()), f"account string, code {CODE_SCHEMA}"
    )
    replayed_df = replay_codes(
        either_session.createDataFrame(event_rows, EVENT_SCHEMA), rules, codes_df
    )
    expected_results = sorted(
        result for results, _ in expected.values() for result in results
    )
    assert (
        rows(replayed_df, "event_id outcome wait_seconds attempts_left")
        == expected_results
    )
    assert dict(get_final_codes(replayed_df).collect()) == {
        account: code for account, (_, code) in expected.items()
    }
