"""Replay one-time code requests and redemption attempts per account.

Window functions evaluate every account on the assumption that all of its requests are granted. This always
holds without a cooldown, and holds for most accounts with one. Once a request arrives during the cooldown,
later outcomes depend on which earlier request was accepted, so only those accounts are replayed sequentially
in a Python worker.

An account with too many events for one task is split into slices. Each slice is first reduced, in parallel,
to a compact summary of its effect on any previously held code. Chaining the summaries gives the code held
at the start of each slice, so the slices can then be evaluated in parallel too.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    isnotnull,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.categories import derive_tier
from tallyloom.functions.numbers import integer_divide
from tallyloom.functions.times import to_micros
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.operators.skew import HotKeys
from tallyloom.session import GROUP_ROWS_CONF, materialize, get_limit
from tallyloom.tasks.codes import (
    HELD,
    LATEST_TIMES,
    REQUEST,
    RIGHT,
    MICROS_PER_SECOND,
    WRONG,
    CodeRules,
    propagate_slice_states,
    find_horizons,
    evaluate_slices,
    summarise_slice,
)

CODE_SCHEMA = "struct<issued_by: bigint, issued_at: bigint, failures: int>"
VERDICT_SCHEMA = f"issued_by bigint, outcome string, wait_seconds bigint, attempts_left int, code {CODE_SCHEMA}"
SLICE_KEYS = ("account", "slice")
EVENT_COLUMNS = ("event_id", "kind", "at", "failures")


def to_code_events(
    df: DataFrame,
    account_col: str,
    order_col: str,
    time_col: str,
    is_request: Column,
    is_correct: Column,
) -> DataFrame:
    """Convert rows to the input schema of ``replay_codes``. Any row that is not a request is a redemption."""
    return df.filter(isnotnull(account_col)).select(
        col(account_col).alias("account"),
        col(order_col).alias("event_id"),
        when(is_request, REQUEST)
        .when(is_correct, RIGHT)
        .otherwise(WRONG)
        .alias("kind"),
        to_micros(time_col).alias("at"),
        lit(0).alias("failures"),
    )


def _held_codes_to_events(held_codes: DataFrame, *keys: str) -> DataFrame:
    """Convert each held ``code`` to a ``HELD`` event that sets the initial state of a replay."""
    return held_codes.filter(isnotnull("code")).select(
        *keys,
        col("code.issued_by").alias("event_id"),
        lit(HELD).alias("kind"),
        col("code.issued_at").alias("at"),
        "code.failures",
    )


def _replay_order() -> list[ColumnOrName]:
    return [col("kind") != HELD, "event_id"]


def _account_field_ddl(events: DataFrame) -> str:
    return f"account {events.schema['account'].dataType.simpleString()}"


def _assign_slices(events: DataFrame) -> DataFrame:
    """Add ``slice``, which splits each account's ordered events into chunks of at most ``GROUP_ROWS_CONF`` rows.

    The numbering depends on how the sort was partitioned, so it is materialized to shared storage.
    """
    slice_no = integer_divide(col("slice"), lit(get_limit(events, GROUP_ROWS_CONF)))
    sorted_events = events.orderBy("account", *_replay_order())
    numbered = sorted_events.withColumn("slice", monotonically_increasing_id())
    return materialize(numbered.withColumn("slice", slice_no))


def _replay_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_replay_order())


def _evaluate_with_windows(
    events: DataFrame, rules: CodeRules, *keys: str
) -> DataFrame:
    """Add the ``VERDICT_SCHEMA`` columns assuming all requests are granted; ``is_too_soon`` flags cooldown violations."""
    event_time = col("at")
    position = col("place")
    last_issue = col("issue")
    preceding = _replay_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
    is_issue = col("kind").isin(HELD, REQUEST)
    is_correct = col("kind") == RIGHT
    expiry = last_issue["at"] + rules.lifetime_seconds * MICROS_PER_SECOND
    failures = (last_issue["failures"] + position - last_issue["place"]).cast("int")
    terminal_conditions = {
        "expired": (
            event_time > expiry if rules.valid_at_expiry else event_time >= expiry
        ),
        "used": is_correct,
        "locked": failures >= rules.max_failures,
    }
    last_terminal_position = F.max(
        when(~is_issue & isnotnull(derive_tier(terminal_conditions)), position)
    ).over(preceding)
    is_held = col("is_held")
    outcome = col("outcome")
    new_code = struct("event_id", "at", "failures").cast(CODE_SCHEMA)
    retained_code = struct(last_issue["event_id"], last_issue["at"], failures).cast(
        CODE_SCHEMA
    )
    verdict_cols = {
        "issued_by": when(is_held, last_issue["event_id"]),
        "wait_seconds": lit(None).cast("bigint"),
        "attempts_left": when(outcome == "locked", 0).when(
            outcome == "invalid", rules.max_failures - failures
        ),
        "code": when(is_issue, new_code).when(outcome == "invalid", retained_code),
        "is_too_soon": is_issue
        & is_held
        & (event_time < rules.resend_from(last_issue["at"])),
    }
    return (
        events.withColumn("place", row_number().over(_replay_window(*keys)))
        .withColumn(
            "issue",
            last(when(is_issue, struct("place", *EVENT_COLUMNS)), True).over(preceding),
        )
        .withColumn(
            "is_held",
            zeroifnull(last_issue["place"]) > zeroifnull(last_terminal_position),
        )
        .withColumn(
            "outcome",
            derive_tier(
                {"sent": is_issue, "not_found": ~is_held, **terminal_conditions},
                "invalid",
            ),
        )
        .withColumns(verdict_cols)
    )


def _initial_codes_without_cooldown(sliced: DataFrame, rules: CodeRules) -> DataFrame:
    """Return each slice's initial ``code``, using only each slice's last request and the few events after it."""
    slice_window = _replay_window(*SLICE_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_issue_position = F.max(
        when(col("kind").isin(HELD, REQUEST), col("place"))
    ).over(slice_window)
    relevant_events = (
        sliced.withColumn("place", row_number().over(_replay_window(*SLICE_KEYS)))
        .withColumn("since_issue", col("place") - zeroifnull(last_issue_position))
        .filter(col("since_issue").between(0, rules.max_failures))
    )
    evaluated = _evaluate_with_windows(relevant_events, rules, "account")
    with_next_slice = evaluated.withColumn(
        "next_slice", lead("slice").over(_replay_window("account"))
    )
    return with_next_slice.filter("next_slice > slice").select(
        "account", col("next_slice").alias("slice"), "code"
    )


def summarize_slices(sliced: DataFrame, rules: CodeRules) -> DataFrame:
    """Compute each slice's summary (``outlook``), covering only codes that earlier slices could have issued."""

    def summarize(events: pa.Table) -> pa.Table:
        return summarise_slice(events, rules)

    issue_times = collect_set(when(col("kind").isin(HELD, REQUEST), col("at")))
    latest_issue_times = F.slice(sort_array(issue_times, asc=False), 1, LATEST_TIMES)
    key_schema = f"{_account_field_ddl(sliced)}, slice bigint"
    horizons = (
        sliced.groupBy(*SLICE_KEYS)
        .agg(latest_issue_times.alias("latest"), F.min("at").alias("earliest"))
        .repartition("account")
        .sortWithinPartitions(*SLICE_KEYS)
        .mapInArrow(find_horizons, f"{key_schema}, horizon bigint")
    )
    return (
        lookup_join(sliced, horizons, SLICE_KEYS, "inner")
        .groupBy(*SLICE_KEYS)
        .applyInArrow(summarize, f"{key_schema}, outlook string")
    )


def _initial_codes_per_slice(sliced: DataFrame, rules: CodeRules) -> DataFrame:
    """Return the ``code`` that each account holds at the start of each of its slices."""
    if rules.cooldown_seconds is None:
        return _initial_codes_without_cooldown(sliced, rules)
    return (
        summarize_slices(sliced, rules)
        .repartition("account")
        .sortWithinPartitions(*SLICE_KEYS)
        .mapInArrow(
            partial(propagate_slice_states, rules=rules),
            f"{_account_field_ddl(sliced)}, slice bigint, code {CODE_SCHEMA}",
        )
    )


def _evaluate_slices(sliced: DataFrame, rules: CodeRules) -> DataFrame:
    """Evaluate slices with window functions, falling back to sequential replay on a cooldown violation."""
    columns = [
        "account",
        "event_id",
        "kind",
        "issued_by",
        "outcome",
        "wait_seconds",
        "attempts_left",
        "code",
    ]
    evaluated = _evaluate_with_windows(sliced, rules, *SLICE_KEYS)
    if rules.cooldown_seconds is None:
        return evaluated.select(*columns)
    evaluated = evaluated.withColumn(
        "is_contested", bool_or("is_too_soon").over(Window.partitionBy(*SLICE_KEYS))
    )
    replayed = (
        evaluated.filter("is_contested")
        .select(*SLICE_KEYS, *EVENT_COLUMNS)
        .sortWithinPartitions(*SLICE_KEYS, *_replay_order())
        .mapInArrow(
            partial(evaluate_slices, rules=rules),
            f"{_account_field_ddl(sliced)}, event_id bigint, kind int, {VERDICT_SCHEMA}",
        )
    )
    return evaluated.filter("NOT is_contested").select(*columns).union(replayed)


def replay_codes(
    events: DataFrame, rules: CodeRules, held_codes: DataFrame | None = None
) -> DataFrame:
    """Evaluate events from ``to_code_events``, starting from ``held_codes`` (``account``, ``code``) if given.

    Returns ``account``, ``event_id``, ``is_request``, ``outcome``, ``wait_seconds``, ``attempts_left``,
    ``issued_by`` (the request that issued the code held before the event) and ``code`` (the code held after it).
    """
    hot_keys = HotKeys.of(events, ["account"])
    if held_codes is not None:
        events = events.unionByName(_held_codes_to_events(held_codes, "account"))
    sliced = hot_keys.ordinary_rows(events).withColumn("slice", lit(0))
    if hot_keys:
        hot_slices = _assign_slices(hot_keys.hot_rows(events))
        initial_events = _held_codes_to_events(
            _initial_codes_per_slice(hot_slices, rules), "account", "slice"
        )
        sliced = sliced.unionByName(hot_slices).unionByName(initial_events)
    evaluated = _evaluate_slices(sliced, rules).filter(col("kind") != HELD)
    return evaluated.withColumn("is_request", col("kind") == REQUEST).drop("kind")


def get_final_codes(evaluated: DataFrame) -> DataFrame:
    """Return the final ``code`` of each ``account`` that had an event, or null if it holds none."""
    return latest_n_per_key(evaluated, ["account"], ["event_id"]).select(
        "account", "code"
    )
