"""Username and email validation, account lookup and creation, and the public member view."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, isnotnull, length, lit, lower, when

from tallyloom.functions.categories import derive_tier
from tallyloom.functions.text import (
    WHITESPACE_PATTERN,
    strip_and_lower,
    is_full_match,
    null_to_empty,
)
from tallyloom.operators.clean import select_public_columns
from tallyloom.operators.lookups import MatchRule, lookup_best_match
from tallyloom.operators.maintain import assign_ids
from tallyloom.sources.tables import Folders, read_requests, read_table

# A username is 2 to 32 Chinese characters, ASCII letters, digits, underscores or hyphens.
USERNAME_PATTERN = r"[\x{4E00}-\x{9FA5}A-Za-z0-9_-]{2,32}"
EMAIL_PATTERN = (
    rf"[^{WHITESPACE_PATTERN}@]+@[^{WHITESPACE_PATTERN}@]+\.[^{WHITESPACE_PATTERN}@]+"
)
MAX_EMAIL_LENGTH = 254

ADMIN, USER = "admin", "user"
# Requests include no password. No password hashes to this sentinel, so new accounts must set one before login.
UNUSABLE_PASSWORD = "!"


def build_identity_checks() -> dict[str, Column]:
    """Return validation rules keyed by error code. Expects a stripped ``username`` and a normalized ``email``."""
    return {
        "INVALID_USERNAME": is_full_match("username", USERNAME_PATTERN),
        "INVALID_EMAIL": (length("email") <= MAX_EMAIL_LENGTH)
        & is_full_match("email", EMAIL_PATTERN),
    }


def normalize_role() -> Column:
    """Return ``admin`` if ``member_role`` is exactly ``admin``, otherwise ``user``."""
    return when(col("member_role") == ADMIN, ADMIN).otherwise(USER)


def get_username_owners(members: DataFrame) -> DataFrame:
    """Return the lowest ``member_id`` for each lowercased username (``name_key``)."""
    return members.groupBy(lower("username").alias("name_key")).agg(
        F.min("member_id").alias("member_id")
    )


def append_new_members(
    members: DataFrame, requests: DataFrame, role: str, *extra_columns: str
) -> DataFrame:
    """Append an account with a new ID to ``members`` for each request's ``username`` and ``email``.

    Request columns listed in ``extra_columns`` are also included.
    """
    new_accounts = assign_ids(members, requests, "request_id", "member_id").select(
        "member_id",
        "username",
        "email",
        lit(role).alias("member_role"),
        lit(UNUSABLE_PASSWORD).alias("password_hash"),
        col("requested_at").alias("created_at"),
        *extra_columns,
    )
    return members.unionByName(new_accounts, allowMissingColumns=True)


def member_public_view(spark: SparkSession, source: Folders) -> DataFrame:
    """Return members without sensitive columns, with flags for whether email and recovery are configured."""
    defaults = {"email": null_to_empty("email"), "member_role": normalize_role()}
    members = read_table(spark, source, "members").withColumns(defaults)
    flags = {
        "email_configured": ["email"],
        "recovery_configured": ["recovery_question", "recovery_hash", "recovery_salt"],
    }
    return select_public_columns(
        members, ["member_id", "username", "email", "member_role"], flags
    )


def account_lookup(spark: SparkSession, source: Folders) -> DataFrame:
    """Match each login to a member by username or email, ignoring case. Ties go to the lowest ``member_id``."""
    logins = read_requests(
        spark, source, "member_requests", "login", columns=["login_name"]
    )
    members = read_table(spark, source, "members").withColumn(
        "name_key", lower("username")
    )
    match_rule = MatchRule(col("typed"), array("name_key", strip_and_lower("email")))
    lookup_results = lookup_best_match(
        logins.withColumn("typed", strip_and_lower("login_name")),
        members,
        match_rule,
        prefer=asc("member_id"),
        columns=["member_id", "name_key"],
        name="member",
    )
    matched_by_conditions = {
        "username": col("member.name_key") == col("typed"),
        "email": isnotnull("member"),
    }
    return lookup_results.select(
        "request_id",
        "member.member_id",
        derive_tier(matched_by_conditions).alias("matched_by"),
    )
