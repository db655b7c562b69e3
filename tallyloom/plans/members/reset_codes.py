"""Audit password-reset code requests without reading any codes, passwords or recovery secrets.

An account has at most one active code. It can be resent after one minute, expires after ten minutes and is
locked on the third failed attempt. Redeeming, expiring or locking a code clears both it and the cooldown.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, lower, zeroifnull

from tallyloom.functions.text import strip_and_lower, strip
from tallyloom.functions.times import MICROS_PER_SECOND, from_micros
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.replay import to_code_events, get_final_codes, replay_codes
from tallyloom.plans.members.accounts import get_username_owners
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_requests, read_table
from tallyloom.tasks.codes import CodeRules

REQUEST_KIND = "code_request"
REDEEM_KIND = "code_redeem"
RESET_RULES = CodeRules(cooldown_seconds=60, lifetime_seconds=600, max_failures=3)


def _read_reset_requests(
    spark: SparkSession, source: Folders, kinds: Sequence[str]
) -> DataFrame:
    columns = ["request_kind", "requested_at", "login_name", "code_ok"]
    return read_requests(spark, source, "member_requests", *kinds, columns=columns)


def _to_code_events(requests: DataFrame, account_col: str) -> DataFrame:
    is_request = col("request_kind") == REQUEST_KIND
    return to_code_events(
        requests, account_col, "request_id", "requested_at", is_request, col("code_ok")
    )


def _read_member_requests(spark: SparkSession, source: Folders) -> DataFrame:
    """Read code requests and redemptions, and look up ``member_id`` by login name (null if unmatched)."""
    requests = _read_reset_requests(spark, source, [REQUEST_KIND, REDEEM_KIND])
    keyed_requests = requests.withColumn("name_key", lower(strip("login_name")))
    member_requests = lookup_join(
        keyed_requests,
        get_username_owners(read_table(spark, source, "members")),
        ["name_key"],
    )
    return materialize(member_requests.drop("login_name", "name_key"))


def _build_audit_log(requests: DataFrame, judged: DataFrame) -> DataFrame:
    matched = judged.select(
        col("event_id").alias("request_id"),
        col("account").alias("member_id"),
        "outcome",
        "wait_seconds",
        "attempts_left",
    )
    unmatched = requests.filter(isnull("member_id")).withColumn(
        "outcome", lit("user_not_found")
    )
    return matched.unionByName(
        unmatched.select("request_id", "outcome"), allowMissingColumns=True
    )


def reset_code_audit(
    spark: SparkSession, source: Folders, rules: CodeRules = RESET_RULES
) -> DataFrame:
    """Return the outcome of every code request and redemption, replayed per member in arrival order."""
    requests = _read_member_requests(spark, source)
    return _build_audit_log(
        requests, replay_codes(_to_code_events(requests, "member_id"), rules)
    )


def run_reset_code_audit(
    spark: SparkSession, source: Folders, output: str, rules: CodeRules = RESET_RULES
) -> None:
    """Write outcomes to ``reset_audit``, and active codes' timestamps and failure counts to ``held_codes``."""
    requests = _read_member_requests(spark, source)
    outcomes = materialize(replay_codes(_to_code_events(requests, "member_id"), rules))
    issued_at = col("code.issued_at")
    accounts_with_code = get_final_codes(outcomes).filter(isnotnull("code"))
    active_codes = accounts_with_code.select(
        col("account").alias("member_id"),
        from_micros(issued_at).alias("issued_at"),
        from_micros(issued_at + rules.lifetime_seconds * MICROS_PER_SECOND).alias(
            "expires_at"
        ),
        "code.failures",
    )
    publish(
        output,
        reset_audit=_build_audit_log(requests, outcomes),
        held_codes=active_codes,
    )


class CodePolicy(NamedTuple):
    """A single reset-code policy, applied per login name whether or not the name belongs to a member.

    ``kinds`` lists the request kinds to evaluate, ``rules`` configures the evaluation, and ``report`` builds
    the output. Batch and streaming queries that share a policy produce the same result.
    """

    kinds: Sequence[str]
    rules: CodeRules
    report: Callable[[DataFrame], DataFrame]

    def events(self, requests: DataFrame) -> DataFrame:
        """Filter to this policy's request kinds and convert to the input schema of ``replay_codes``."""
        filtered_requests = requests.filter(col("request_kind").isin(*self.kinds))
        return _to_code_events(
            filtered_requests.withColumn("account", strip_and_lower("login_name")),
            "account",
        )

    def replay(self, spark: SparkSession, source: Folders) -> DataFrame:
        """Replay the full request log and return this policy's report."""
        events = materialize(
            self.events(_read_reset_requests(spark, source, self.kinds))
        )
        return self.report(replay_codes(events, self.rules))


def _select_resend_decisions(judged: DataFrame) -> DataFrame:
    return judged.select(
        col("event_id").alias("request_id"),
        "account",
        (col("outcome") == "sent").alias("accepted"),
        zeroifnull("wait_seconds").alias("wait_seconds"),
    )


def _select_redemptions(judged: DataFrame) -> DataFrame:
    redemptions = judged.filter(~col("is_request")).withColumnRenamed(
        "event_id", "request_id"
    )
    return redemptions.select(
        "request_id", "account", "outcome", "issued_by", "attempts_left"
    )


COOLDOWN_POLICY = CodePolicy([REQUEST_KIND], RESET_RULES, _select_resend_decisions)
LIFECYCLE_POLICY = CodePolicy(
    [REQUEST_KIND, REDEEM_KIND],
    RESET_RULES._replace(cooldown_seconds=None),
    _select_redemptions,
)


def resend_cooldown(spark: SparkSession, source: Folders) -> DataFrame:
    """Rate-limit logged code requests to one per minute per account, matching the streaming query."""
    return COOLDOWN_POLICY.replay(spark, source)


def code_lifecycle(spark: SparkSession, source: Folders) -> DataFrame:
    """Label logged redemptions as used, invalid, locked, expired or not found, matching the streaming query."""
    return LIFECYCLE_POLICY.replay(spark, source)
