"""Evaluate an account group's events in a micro-batch against the codes in the state store."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from tallyloom.tasks.codes import HELD, CodeRules

# Only events in this lane are evaluated against their account's state.
HOME_LANE = 0
# A group's state is a small columnar table of its accounts that hold a code or have been hot keys.
STATE_SCHEMA = (
    "account array<string>, issued_by array<bigint>, issued_at array<bigint>, failures array<int>, "
    "is_handed_over array<boolean>"
)
HANDED_OVER_STATE = (None, None, None, True)
EVENT_COLUMNS = ["event_id", "kind", "at", "failures"]
DECISION_COLUMNS = ["issued_by", "outcome", "wait_seconds", "attempts_left"]
OUTPUT_COLUMNS = pd.Index(["account", *EVENT_COLUMNS, *DECISION_COLUMNS])
NO_DECISION = (None,) * len(DECISION_COLUMNS)


def assign_lanes(events: pa.Table, max_events: int) -> pa.Table:
    """Route one ``lane``'s events to the home lane, except for hot accounts with more than ``max_events`` in it.

    Only a hot account's first event goes to the home lane, to flag the account in the state. Spark converts
    every column separately for every key, so each ``event`` is packed into one array: its numeric fields
    followed by the hot-account flag.
    """
    events = events.sort_by("event_id")
    account_indices = (
        events["account"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        account_indices, return_index=True, return_counts=True
    )
    is_hot = counts[account_indices] > max_events
    lanes = np.where(is_hot, events["lane"].to_numpy(), HOME_LANE)
    lanes[first_indices] = HOME_LANE
    values = np.column_stack(
        [*(events[name].to_numpy() for name in EVENT_COLUMNS), is_hot]
    )
    packed = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.int64())
    )
    return pa.table({"account": events["account"], "lane": lanes, "event": packed})


def _to_object_dataframe(rows: list[tuple]) -> pd.DataFrame:
    """Build a DataFrame with object dtype, so that nullable id columns are not coerced to float."""
    return pd.DataFrame(np.array(rows, object), columns=OUTPUT_COLUMNS, dtype=object)


def _iter_events(batch: pd.DataFrame) -> Iterator[tuple[str, tuple]]:
    return zip(
        batch["account"].tolist(),
        (tuple(event.tolist()) for event in batch["event"].to_numpy()),
    )


def evaluate_account(
    flagged_events: list[tuple], state: tuple | None, rules: CodeRules
) -> tuple[list, tuple | None]:
    """Return each event with its decision, and the account's updated state.

    Events get no decision if the account is or has ever been hot. When it first becomes hot, its stored
    code is emitted as an extra ``HELD`` event.
    """
    events = [event[:-1] for event in sorted(flagged_events)]
    is_hot = any(event[-1] for event in flagged_events)
    is_handed_over = state == HANDED_OVER_STATE
    code = state[:-1] if state and not is_handed_over else None
    if is_handed_over or is_hot:
        held_events = [(code[0], HELD, *code[1:])] if code else []
        return [
            event + NO_DECISION for event in held_events + events
        ], HANDED_OVER_STATE
    results = []
    for event in events:
        issued_by = code and code[0]
        *decision, code = rules.judge(code, *event[:-1])
        results.append((*event, issued_by, *decision))
    return results, code and (*code, False)


def evaluate_group(
    key: tuple[int, int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    rules: CodeRules,
) -> Iterator[pd.DataFrame]:
    """Evaluate the events of accounts that share a state row. Events outside the home lane bypass the state."""
    _, lane = key
    if lane != HOME_LANE:
        for batch in batches:
            yield _to_object_dataframe(
                [
                    (account, *event[:-1], *NO_DECISION)
                    for account, event in _iter_events(batch)
                ]
            )
        return
    events_by_account = defaultdict(list)
    for batch in batches:
        for account, event in _iter_events(batch):
            events_by_account[account].append(event)
    account_states = (
        {row[0]: row[1:] for row in zip(*state.get)} if state.exists else {}
    )
    rows = []
    for account, events in events_by_account.items():
        results, account_states[account] = evaluate_account(
            events, account_states.get(account), rules
        )
        rows += [(account, *event) for event in results]
    if state_rows := [
        (account, *account_state)
        for account, account_state in account_states.items()
        if account_state
    ]:
        state.update(tuple(map(list, zip(*state_rows))))
    else:
        state.remove()
    yield _to_object_dataframe(rows)
