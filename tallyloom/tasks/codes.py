"""Apply the one-time code rules to event sequences that Spark has sorted.

Timestamps are in microseconds. An event is a code request, a correct or incorrect redemption attempt,
or the code that the account already holds at the start of the sequence.
"""

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa

HELD, REQUEST, RIGHT, WRONG = range(4)
MICROS_PER_SECOND = 1_000_000
# Number of latest request times tracked per slice; the last one is an upper bound for all the rest.
LATEST_TIMES = 64

# The id of the issuing request, the issue time, and the number of failed attempts since.
CodeState = tuple[int, int, int]
# The outcome, the seconds to wait, the remaining attempts and the resulting code state.
CodeDecision = tuple[str | None, int | None, int | None, CodeState | None]

CODE_TYPE = pa.struct(
    {"issued_by": pa.int64(), "issued_at": pa.int64(), "failures": pa.int32()}
)


class CodeRules(NamedTuple):
    """Resend cooldown (``None`` to disable), lifetime and lockout settings for one-time codes."""

    cooldown_seconds: int | None = 60
    lifetime_seconds: int = 600
    max_failures: int = 3
    valid_at_expiry: bool = True

    def resend_from(self, issued_at: float) -> float:
        """Return the earliest time at which a code issued at ``issued_at`` may be replaced."""
        return (
            -float("inf")
            if self.cooldown_seconds is None
            else issued_at + self.cooldown_seconds * MICROS_PER_SECOND
        )

    def has_expired(self, issued_at: int, timestamp: int) -> bool:
        """Return whether a code issued at ``issued_at`` has expired by ``timestamp``."""
        expiry = issued_at + self.lifetime_seconds * MICROS_PER_SECOND
        return timestamp > expiry if self.valid_at_expiry else timestamp >= expiry

    def judge(
        self, code: CodeState | None, event_id: int, kind: int, timestamp: int
    ) -> CodeDecision:
        """Evaluate one request or redemption for an account that holds ``code``."""
        if kind == REQUEST:
            if code and timestamp < self.resend_from(code[1]):
                return (
                    "too_frequent",
                    -((timestamp - self.resend_from(code[1])) // MICROS_PER_SECOND),
                    None,
                    code,
                )
            return "sent", None, None, (event_id, timestamp, 0)
        if not code:
            return "not_found", None, None, None
        issued_by, issued_at, failures = code
        if self.has_expired(issued_at, timestamp):
            return "expired", None, None, None
        if kind == RIGHT:
            return "used", None, None, None
        if failures + 1 >= self.max_failures:
            return "locked", None, 0, None
        return (
            "invalid",
            None,
            self.max_failures - failures - 1,
            (issued_by, issued_at, failures + 1),
        )


@dataclass
class SliceSummary:
    """Compact summary of how a slice of events maps any initial code to a final code.

    The initial code is replaced by the first request past its cooldown or cleared within the first few
    redemptions, and has no effect after that. It is therefore enough to store those events, each with
    the slice's final code if the initial code ends at that event.
    """

    without_code: CodeState | None = None
    # (time, id, final code) of each request timestamped later than all preceding ones, latest first.
    requests: list = field(default_factory=list)
    # (id, kind, time, final code) of the first redemptions.
    redemptions: list = field(default_factory=list)

    def count_requests_from(self, timestamp: float) -> int:
        """Count the stored requests at or after ``timestamp``."""
        return bisect_right(self.requests, -timestamp, key=lambda request: -request[0])

    def final_code(self, rules: CodeRules, code: CodeState | None) -> CodeState | None:
        """Return the code held at the end of the slice, given the initial ``code``."""
        if not code:
            return self.without_code
        allowed_count = self.count_requests_from(rules.resend_from(code[1]))
        _, resend_id, after_resend = (
            self.requests[allowed_count - 1]
            if allowed_count
            else (None, float("inf"), None)
        )
        for event_id, kind, timestamp, after_clearing in self.redemptions:
            if event_id < resend_id and not (
                code := rules.judge(code, event_id, kind, timestamp)[-1]
            ):
                return after_clearing
        return after_resend if allowed_count else code

    def prepend(
        self, rules: CodeRules, event_id: int, kind: int, timestamp: int, failures: int
    ) -> None:
        """Add one event to the start of the summarised slice."""
        if kind in (RIGHT, WRONG):
            self.redemptions.insert(0, (event_id, kind, timestamp, self.without_code))
            del self.redemptions[rules.max_failures :]
        else:
            self.without_code = self.final_code(rules, (event_id, timestamp, failures))
            del self.requests[self.count_requests_from(timestamp + 1) :]
            self.requests.append((timestamp, event_id, self.without_code))

    def trim(self, rules: CodeRules, horizon: int) -> None:
        """Drop requests that come after any code issued up to ``horizon`` has been replaced or cleared.

        At most one cooldown period's worth of requests remains.
        """
        past_cooldown = self.count_requests_from(rules.resend_from(horizon))
        del self.requests[: max(past_cooldown - 1, 0)]
        if len(self.redemptions) == rules.max_failures:
            last_redemption_id = self.redemptions[-1][0]
            self.requests = [
                request for request in self.requests if request[1] < last_redemption_id
            ]


def _iter_rows(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
    )


def evaluate_slices(
    events: Iterable[pa.RecordBatch], rules: CodeRules
) -> Iterator[pa.RecordBatch]:
    """Evaluate events sorted by account, slice and arrival order, with one batch and one code in memory."""
    current_slice, code = None, None
    for batch in events:
        decisions = []
        for account, slice_id, event_id, kind, timestamp, failures in _iter_rows(
            batch, *batch.column_names
        ):
            if current_slice != (account, slice_id):
                current_slice, code = (account, slice_id), None
            if kind == HELD:
                decision = (None, None, None, (event_id, timestamp, failures))
            else:
                decision = rules.judge(code, event_id, kind, timestamp)
            decisions.append((code and code[0], *decision))
            code = decision[-1]
        names = ("issued_by", "outcome", "wait_seconds", "attempts_left", "code")
        types = (pa.int64(), pa.string(), pa.int64(), pa.int32(), CODE_TYPE)
        result = batch.select(["account", "event_id", "kind"])
        for name, data_type, values in zip(names, types, zip(*decisions)):
            result = result.append_column(name, pa.array(values, data_type))
        yield result


def find_horizons(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, find the latest issue time of an earlier code that could still be replaced in it.

    Slices must be sorted, each with its ``earliest`` time and its ``latest`` request times in descending order.
    A far-future request therefore only affects slices whose own requests extend that far.
    """
    account, baseline, later_times = None, [], []
    for batch in slices:
        horizons = []
        for row in batch.to_pylist():
            if row["account"] != account:
                account, baseline, later_times = row["account"], [], []
            max_time = max(row["latest"], default=row["earliest"])
            horizons.append(
                max(
                    [*baseline, *later_times[: bisect_right(later_times, max_time)]],
                    default=row["earliest"],
                )
            )
            baseline = sorted(baseline + row["latest"][LATEST_TIMES - 1 :])[-1:]
            later_times = sorted(
                timestamp
                for timestamp in later_times + row["latest"]
                if [timestamp] > baseline
            )
        yield batch.select(["account", "slice"]).append_column(
            "horizon", pa.array(horizons, pa.int64())
        )


def summarise_slice(events: pa.Table, rules: CodeRules) -> pa.Table:
    """Summarise one slice of an account's events, for initial codes issued no later than ``horizon``."""
    summary = SliceSummary()
    rows = _iter_rows(events, "event_id", "kind", "at", "failures")
    for row in sorted(rows, key=lambda row: (row[1] != HELD, row[0]), reverse=True):
        summary.prepend(rules, *row)
    summary.trim(rules, events["horizon"][0].as_py())
    slice_key = events.select(["account", "slice"]).slice(0, 1)
    return slice_key.append_column("outlook", pa.array([json.dumps(vars(summary))]))


def propagate_slice_states(
    summaries: Iterable[pa.RecordBatch], rules: CodeRules
) -> Iterator[pa.RecordBatch]:
    """Yield the code held at the start of each slice, given summaries sorted by account and slice."""
    current_account, code = None, None
    for batch in summaries:
        initial_codes = []
        for account, summary_json in _iter_rows(batch, "account", "outlook"):
            if account != current_account:
                current_account, code = account, None
            initial_codes.append(code and tuple(code))
            code = SliceSummary(**json.loads(summary_json)).final_code(rules, code)
        yield batch.select(["account", "slice"]).append_column(
            "code", pa.array(initial_codes, CODE_TYPE)
        )
