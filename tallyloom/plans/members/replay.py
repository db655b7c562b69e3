"""Replay interleaved sign-ups, admin grants and logins against the members table.

Usernames are never released and valid grants always succeed, so email ownership intervals can be derived
from the grants alone, except for accounts created by sign-ups. Sign-ups are then resolved in arrival order,
and each login is matched to the first account that has the given username or email at the time of the
request.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tallyloom.functions.categories import derive_tier, first_failed_rule
from tallyloom.functions.text import (
    strip_and_lower,
    empty_to_null,
    null_to_empty,
    strip,
)
from tallyloom.operators.claims import get_granted_claims
from tallyloom.operators.intervals import NEVER, min_over_covering_intervals
from tallyloom.operators.joins import lookup_join, semi_join, anti_join
from tallyloom.operators.ordering import running_max
from tallyloom.plans.members.accounts import (
    ADMIN,
    USER,
    build_identity_checks,
    append_new_members,
)
from tallyloom.plans.members.admins import DEFAULT_EMAIL_DOMAIN
from tallyloom.plans.members.registration import ACCEPTED
from tallyloom.session import save_step
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_requests, read_table

SIGN_UP, GRANT, LOGIN = KINDS = ("register", "make_admin", "login")
REQUEST_COLUMNS = ("request_id", "request_kind", "requested_at", "username", "email")


def _normalize_username(username: Column, ignore_case: bool) -> Column:
    return lower(username) if ignore_case else username


def _make_account_key(member_id: Column | None, created_by: Column) -> Column:
    """Build a sortable account key: existing members sort first by ID, then new accounts by creation order."""
    member_id = lit(member_id).cast("bigint")
    fields = {
        "is_new": isnull(member_id),
        "member_id": member_id,
        "created_by": created_by,
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias(
        "account"
    )


def _clean_requests(requests: DataFrame, ignore_case: bool) -> DataFrame:
    """Normalize ``username`` and ``email``, and add the join key ``name`` and any validation error as ``fault``."""
    kind = col("request_kind")
    username = strip(null_to_empty("login_name"))
    default_email = when(kind == GRANT, concat(username, lit(DEFAULT_EMAIL_DOMAIN)))
    email = when(kind == LOGIN, username).otherwise(
        coalesce(empty_to_null("email"), default_email)
    )
    cleaned = requests.withColumns(
        {"username": username, "email": null_to_empty(strip_and_lower(email))}
    ).select(*REQUEST_COLUMNS)
    validation_error = when(kind != LOGIN, first_failed_rule(build_identity_checks()))
    return cleaned.withColumns(
        {
            "name": _normalize_username(col("username"), ignore_case),
            "fault": validation_error,
        }
    )


def _add_latest_prior_end(
    df: DataFrame, marks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``end`` of the email's intervals in ``marks`` that start before the row."""
    marks = semi_join(marks, df, ["email"]).groupBy("email", "start").agg(F.max("end"))
    combined = df.unionByName(
        marks.toDF("email", "request_id", output_col), allowMissingColumns=True
    )
    return running_max(
        save_step(combined), [output_col], "request_id", ["email"]
    ).filter(isnotnull("request_kind"))


def _resolve_accepted_sign_ups(claims: DataFrame) -> DataFrame:
    """Return the sign-ups that obtain their username and email. Each holds the email until its ``end``.

    A released email is treated as a new key from then on. A release only happens if the holder's sign-up was
    accepted, so all releases are assumed at first and then corrected by fixed-point iteration. Each iteration
    is correct for a longer prefix of the log.
    """
    last_claims = claims.groupBy("email").agg(F.max("request_id").alias("last_claim"))
    releasing_claims = (
        claims.filter(col("end") < NEVER)
        .join(last_claims, "email")
        .filter("end < last_claim")
    )
    assumed_releases = candidate_releases = save_step(
        releasing_claims.select("request_id", "email", col("end").alias("start"), "end")
    )
    while True:
        versioned_claims = (
            claims.withColumn("era", lit(0))
            if assumed_releases.isEmpty()
            else _add_latest_prior_end(claims, assumed_releases, "era")
        )
        claim_keys = versioned_claims.select(
            "request_id", "name", concat_ws(" ", "email", "era").alias("email")
        )
        accepted = save_step(
            semi_join(
                claims,
                get_granted_claims(claim_keys, "request_id", ["name", "email"]),
                ["request_id"],
            )
        )
        actual_releases = semi_join(candidate_releases, accepted, ["request_id"])
        if (
            actual_releases.union(assumed_releases)
            .groupBy("request_id")
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return accepted
        assumed_releases = save_step(actual_releases)


def replay_accounts(
    requests: DataFrame, members: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return each distinct request with its ``outcome`` and the ``account`` it created, promoted or matched.

    Requests are returned with their ``REQUEST_COLUMNS``. ``members`` must have a ``created_by`` column, which
    is null unless a previous replay created the account.
    """
    requests, kind, request_id = (
        save_step(_clean_requests(requests, ignore_case)),
        col("request_kind"),
        col("request_id"),
    )
    sign_ups, grants, logins = (
        requests.filter((kind == kind_name) & isnull("fault")) for kind_name in KINDS
    )
    members = members.select(
        _normalize_username(col("username"), ignore_case).alias("name"),
        strip_and_lower("email").alias("email"),
        lit(-NEVER).alias("start"),
        _make_account_key(col("member_id"), col("created_by")),
    )
    new_account_cols = [
        "name",
        "email",
        request_id.alias("start"),
        _make_account_key(None, request_id),
    ]
    first_grant = F.min(when(col("account.is_new"), col("start"))).alias("first_grant")
    owner_aggs = F.min("account").alias("owner"), F.min("start").alias("owned_from")
    usernames = save_step(
        members.union(grants.select(*new_account_cols))
        .groupBy("name")
        .agg(*owner_aggs, first_grant)
    )

    reversed_grants = grants.withColumns({"age": -request_id, "end": -request_id})
    grants = running_max(reversed_grants, ["end"], "age", ["name"], before=True)
    grants = save_step(grants.withColumn("end", coalesce(-col("end"), lit(NEVER))))
    initial_email_end = coalesce(
        when(col("account") <= col("owner"), col("first_grant")), lit(NEVER)
    )
    initial_emails = lookup_join(members, usernames, ["name"]).withColumn(
        "end", initial_email_end
    )
    email_intervals = initial_emails.select("email", "start", "end").union(
        grants.select("email", request_id, "end")
    )

    sign_ups = lookup_join(sign_ups, usernames, ["name"]).withColumn(
        "end", coalesce("first_grant", lit(NEVER))
    )
    sign_ups = _add_latest_prior_end(sign_ups, email_intervals, "held_until")
    is_available = ~(
        (col("owned_from") < request_id) | (col("held_until") > request_id)
    ).eqNullSafe(True)
    new_accounts = _resolve_accepted_sign_ups(
        save_step(sign_ups.filter(is_available).select(*REQUEST_COLUMNS, "name", "end"))
    ).select(*new_account_cols, "end")

    owners = new_accounts.drop("email", "end").union(
        usernames.select("name", "owned_from", "owner")
    )
    owners = save_step(
        owners.groupBy("name").agg(
            F.min("start").alias("start"), F.min("account").alias("account")
        )
    )
    granted_emails = lookup_join(grants, owners.drop("start"), ["name"]).withColumn(
        "start", request_id
    )
    email_dfs = (
        df.select("email", "start", "end", "account")
        for df in (initial_emails, new_accounts, granted_emails)
    )
    login_matches = _match_logins_to_accounts(
        logins, owners, reduce(DataFrame.union, email_dfs)
    )
    non_login_requests = lookup_join(requests.filter(kind != LOGIN), owners, ["name"])
    return _add_outcomes(
        non_login_requests.unionByName(
            logins.join(login_matches, "request_id", "left"), allowMissingColumns=True
        )
    )


def _match_logins_to_accounts(
    logins: DataFrame, owners: DataFrame, email_intervals: DataFrame
) -> DataFrame:
    """Return the first ``account`` matching each login's username or email at request time, if there is one."""

    def build_join_key(col_name: str) -> Column:
        return concat(lit(f"{col_name} "), empty_to_null(col_name))

    intervals = owners.select(build_join_key("name"), "start", lit(NEVER), "account")
    intervals = intervals.union(
        email_intervals.select(build_join_key("email"), "start", "end", "account")
    ).toDF("key", "start", "end", "value")
    login_keys = logins.select(
        explode(array(build_join_key("name"), build_join_key("email"))), "request_id"
    ).toDF("key", "at")
    return min_over_covering_intervals(login_keys.dropna(), intervals).toDF(
        "request_id", "account"
    )


def _add_outcomes(requests: DataFrame) -> DataFrame:
    """Derive each request's ``outcome``. For sign-ups and grants, ``account`` owns the username from ``start``."""
    kind = col("request_kind")
    owned_from = col("start")
    request_id = col("request_id")
    sign_up_outcome = derive_tier(
        {
            "USERNAME_EXISTS": owned_from < request_id,
            ACCEPTED: owned_from == request_id,
        },
        "EMAIL_EXISTS",
    )
    grant_outcome = derive_tier(
        {"IGNORED": isnotnull("fault"), "PROMOTED": owned_from < request_id}, "CREATED"
    )
    login_outcome = derive_tier({"FOUND": isnotnull("account")}, "NOT_FOUND")
    outcome = when(kind == SIGN_UP, coalesce("fault", sign_up_outcome)).when(
        kind == GRANT, grant_outcome
    )
    decisions = requests.withColumn("outcome", outcome.otherwise(login_outcome))
    has_account = col("outcome").isin(ACCEPTED, "PROMOTED", "CREATED", "FOUND")
    return decisions.select(
        *REQUEST_COLUMNS, "outcome", when(has_account, col("account")).alias("account")
    )


def _select_decision_columns(decisions: DataFrame) -> DataFrame:
    member_id = when(isnull("account.created_by"), col("account.member_id"))
    return decisions.select(
        *REQUEST_COLUMNS, "outcome", member_id.alias("member_id"), "account.created_by"
    )


def _ensure_created_by(members: DataFrame) -> DataFrame:
    return (
        members
        if "created_by" in members.columns
        else members.withColumn("created_by", lit(None).cast("bigint"))
    )


def member_account_replay(
    spark: SparkSession, source: Folders, ignore_case: bool = True
) -> DataFrame:
    """Evaluate every sign-up, grant and login against the account state at the time of the request.

    An account is identified by its ``member_id``, or by the request that created it (``created_by``).
    Usernames are case-sensitive if ``ignore_case`` is false.
    """
    members = _ensure_created_by(read_table(spark, source, "members"))
    decisions = replay_accounts(
        read_requests(spark, source, "member_requests", *KINDS), members, ignore_case
    )
    return _select_decision_columns(decisions).drop(*REQUEST_COLUMNS[2:])


def apply_decisions(members: DataFrame, decisions: DataFrame) -> DataFrame:
    """Append the new accounts to ``members``, and give each grantee the admin role and latest granted email."""
    new_accounts = decisions.filter(col("outcome").isin(ACCEPTED, "CREATED")).drop(
        "member_id"
    )
    accounts = append_new_members(members, new_accounts, USER, "created_by")
    grants = decisions.filter(col("outcome").isin("PROMOTED", "CREATED"))
    join_key = coalesce(
        concat(lit("request "), "created_by"), col("member_id").cast("string")
    ).alias("origin")
    latest_grants = grants.groupBy(join_key).agg(
        max_by("email", "request_id").alias("granted")
    )
    role = when(isnotnull("granted"), ADMIN).otherwise(col("member_role"))
    accounts_with_grants = accounts.select("*", join_key).join(
        latest_grants, "origin", "left"
    )
    return accounts_with_grants.withColumns(
        {"email": coalesce("granted", "email"), "member_role": role}
    ).select(*members.columns)


def run_member_account_replay(
    spark: SparkSession, source: Folders, output: str, ignore_case: bool = True
) -> None:
    """Append new requests to the ``account_requests`` ledger and incrementally update ``members``.

    Each ``members`` snapshot is labelled with the ledger write it applies, so if a run fails between the two
    writes, the next run completes it.
    """
    ledger = StoredTable(spark, output, "account_requests")
    members_table = StoredTable(spark, output, "members")

    def read_members() -> DataFrame:
        return _ensure_created_by(
            members_table.read()
            if members_table.exists()
            else read_table(spark, source, "members")
        )

    def apply_last_write() -> None:
        if write_number := ledger.last_write()[0]:
            decisions = ledger.read_appends(
                ledger.read().schema, after=write_number - 1
            )
            members_table.replace(
                apply_decisions(read_members(), decisions),
                label=f"account_requests.{write_number}",
            )

    apply_last_write()
    requests = read_requests(spark, source, "member_requests", *KINDS)
    new_requests = save_step(
        anti_join(requests, ledger.read_or_empty("request_id bigint"), ["request_id"])
    )
    if not (ledger.exists() and new_requests.isEmpty()):
        ledger.append(
            _select_decision_columns(
                replay_accounts(new_requests, read_members(), ignore_case)
            )
        )
        apply_last_write()
