"""Streaming jobs for password-reset codes: rate-limit requests and validate redemptions.

Each account's current code is kept in Spark's state store. The per-key overhead of calling Python far exceeds
the cost of evaluating a few events, so accounts are hashed into groups that share a state key, and a batch
reads and writes only the groups it touches.

A stateful function receives all of a key's rows for a batch in one task, so an account under attack causes
severe skew. Events are therefore first salted into buckets (``lane``), where hot accounts are detected.
A hot account's events bypass the state store and are evaluated in slices by ``replay_codes``, and its code
moves permanently to a small table of hot accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyloom.operators.replay import (
    CODE_SCHEMA,
    EVENT_COLUMNS,
    get_final_codes,
    replay_codes,
)
from tallyloom.plans.members.reset_codes import (
    COOLDOWN_POLICY,
    LIFECYCLE_POLICY,
    CodePolicy,
)
from tallyloom.session import (
    GROUP_ROWS_CONF,
    create_constant_table,
    materialize,
    get_limit,
    get_shuffle_partitions,
)
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders
from tallyloom.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_path,
    run_and_read_table,
    deduplicate_stream,
    run_stream,
    read_log_stream,
    track_out_of_order_ids,
    read_state_for_batch,
)
from tallyloom.tasks.code_state import STATE_SCHEMA, assign_lanes, evaluate_group
from tallyloom.tasks.codes import HELD, REQUEST, CodeRules

RESEND_DECISIONS_SCHEMA = (
    "request_id bigint, account string, accepted boolean, wait_seconds bigint"
)
REDEMPTIONS_SCHEMA = "request_id bigint, account string, outcome string, issued_by bigint, attempts_left int"
EVENTS_SCHEMA = "account string, event_id bigint, kind int, at bigint, failures int"
ROUTED_EVENTS_SCHEMA = "account string, lane bigint, event array<bigint>"
# Number of account shards per lane when counting events; a task holds a whole shard in memory.
SHARES_PER_LANE = 8
# Lower bound on the per-lane event threshold for hot accounts, regardless of the number of lanes.
SMALL_EVENT_COUNT = 8
# Account groups per shuffle partition for a new stream, so that each group is a small fraction of a task.
GROUPS_PER_TASK = 64


def evaluate_with_state(
    events: DataFrame, rules: CodeRules, num_groups: int
) -> DataFrame:
    """Evaluate a stream of deduplicated events, leaving ``outcome`` null for hot accounts.

    An account that is not hot in any lane has at most roughly the ``GROUP_ROWS_CONF`` limit of events per batch.
    ``num_groups`` determines each account's state key, so it must not change across restarts.
    """
    num_lanes = get_shuffle_partitions(events)
    hot_threshold = max(
        get_limit(events, GROUP_ROWS_CONF) // num_lanes, SMALL_EVENT_COUNT
    )
    bucket_columns = {
        "lane": 1 + pmod(xxhash64("event_id"), lit(num_lanes)),
        "share": pmod(xxhash64("account"), lit(SHARES_PER_LANE)),
    }
    return (
        events.withColumns(bucket_columns)
        .groupBy(*bucket_columns)
        .applyInArrow(
            lambda table: assign_lanes(table, hot_threshold), ROUTED_EVENTS_SCHEMA
        )
        .withColumn("group", pmod(xxhash64("account"), lit(num_groups)))
        .groupBy("group", "lane")
        .applyInPandasWithState(
            lambda key, pdf_iter, state: evaluate_group(key, pdf_iter, state, rules),
            f"{EVENTS_SCHEMA}, issued_by bigint, outcome string, wait_seconds bigint, attempts_left int",
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_account_group_count(events: DataFrame, output: str, log_name: str) -> int:
    """Return the stream's number of account groups. Like its partition count, this is fixed on the first run."""
    table = StoredTable(events.sparkSession, output, f"{log_name}_groups")
    if table.exists():
        return table.read().first().groups
    num_groups = GROUPS_PER_TASK * get_shuffle_partitions(events)
    table.replace(
        create_constant_table(events.sparkSession, [(num_groups,)], "groups int")
    )
    return num_groups


def _busy_codes(spark: SparkSession, output: str, log_name: str) -> StoredTable:
    return StoredTable(spark, output, f"{log_name}_busy_codes")


def _replay_hot_accounts(
    pending: DataFrame, rules: CodeRules, hot_codes_table: StoredTable
) -> DataFrame:
    """Evaluate hot accounts' events, starting from stored codes and those just migrated from the state store."""
    events = pending.where(col("kind") != HELD).select("account", *EVENT_COLUMNS)
    code = struct("event_id", "at", "failures").cast(CODE_SCHEMA)
    migrated_codes = pending.where(col("kind") == HELD).select(
        "account", code.alias("code")
    )
    stored_codes = read_state_for_batch(events, hot_codes_table, ["account"])
    return materialize(
        replay_codes(
            events,
            rules,
            (
                migrated_codes
                if stored_codes is None
                else migrated_codes.unionByName(stored_codes)
            ),
        )
    )


def _run_policy_stream(
    policy: CodePolicy,
    requests: DataFrame,
    output: str,
    log_name: str,
    pace: TriggerConfig,
) -> None:
    """Evaluate incoming requests and append the policy's report to the ``log_name`` table."""
    spark = requests.sparkSession
    log_table = StoredTable(spark, output, log_name)
    hot_codes_table = _busy_codes(spark, output, log_name)

    def write_batch(batch: DataFrame, label: str) -> None:
        track_out_of_order_ids(
            batch.where(col("kind") != HELD), "event_id", output, log_name, label
        )
        evaluated = batch.where(isnotnull("outcome")).withColumn(
            "is_request", col("kind") == REQUEST
        )
        if (pending := batch.where(isnull("outcome"))).isEmpty():
            log_table.append(policy.report(evaluated), label=label)
            return
        replayed = _replay_hot_accounts(pending, policy.rules, hot_codes_table)
        # Commit the log before the codes, so a retried batch starts from the same codes.
        log_table.append(
            policy.report(evaluated).union(policy.report(replayed)), label=label
        )
        changes = get_final_codes(replayed).withColumn("cleared", isnull("code"))
        hot_codes_table.upsert(changes, ["account"], label, deleted="cleared")

    events = deduplicate_stream(policy.events(requests), ["event_id"])
    num_groups = _get_account_group_count(events, output, log_name)
    run_stream(
        evaluate_with_state(events, policy.rules, num_groups),
        write_batch,
        output,
        log_name,
        pace,
    )


def held_codes(spark: SparkSession, output: str, log_name: str) -> DataFrame:
    """Return each ``account`` that has a ``code`` as of the last batch of the stream that writes this log."""
    state = (
        spark.read.format("statestore")
        .load(get_checkpoint_path(output, log_name))
        .select("value.groupState.*")
    )
    accounts = state.select(inline(arrays_zip(*state.columns))).where(
        "NOT is_handed_over"
    )
    state_codes = accounts.select(
        "account", struct("issued_by", "issued_at", "failures").alias("code")
    )
    return state_codes.unionByName(
        _busy_codes(spark, output, log_name).read_or_empty(state_codes.schema)
    )


def run_stream_resend_cooldown(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append each decision to ``resend_decisions``. Use ``held_codes`` for each account's latest code."""
    _run_policy_stream(
        COOLDOWN_POLICY,
        read_log_stream(spark, source, "member_requests", pace),
        output,
        "resend_decisions",
        pace,
    )


def stream_resend_cooldown(spark: SparkSession, source: Folders) -> DataFrame:
    """Rate-limit code requests to one per minute per account, reporting the wait time for rejected requests."""
    return run_and_read_table(
        spark,
        source,
        run_stream_resend_cooldown,
        "resend_decisions",
        RESEND_DECISIONS_SCHEMA,
    )


def run_stream_code_lifecycle(
    spark: SparkSession,
    source: Folders,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append each outcome to ``redemptions``. Use ``held_codes`` for active codes and failure counts."""
    _run_policy_stream(
        LIFECYCLE_POLICY,
        read_log_stream(spark, source, "member_requests", pace),
        output,
        "redemptions",
        pace,
    )


def stream_code_lifecycle(spark: SparkSession, source: Folders) -> DataFrame:
    """Classify each redemption as used, invalid, locked, expired or not found. Every request issues a code."""
    return run_and_read_table(
        spark, source, run_stream_code_lifecycle, "redemptions", REDEMPTIONS_SCHEMA
    )
