"""Upsert admin accounts from grants: promote existing usernames and create accounts for new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tallyloom.functions.text import strip_and_lower, empty_to_null, strip
from tallyloom.operators.clean import validate_records
from tallyloom.operators.maintain import latest_value_aggs, upsert_patch
from tallyloom.plans.members.accounts import (
    ADMIN,
    build_identity_checks,
    normalize_role,
    get_username_owners,
    append_new_members,
)
from tallyloom.session import materialize
from tallyloom.sources.stored import publish
from tallyloom.sources.tables import Folders, read_requests, read_table

DEFAULT_EMAIL_DOMAIN = "@example.com"


def _read_validated_grants(spark: SparkSession, source: Folders) -> DataFrame:
    """Read grants, normalize ``username`` and ``email``, and set a rejection ``reason`` on invalid rows."""
    columns = ["requested_at", "login_name", "email"]
    default_email = concat("username", lit(DEFAULT_EMAIL_DOMAIN))
    grants = (
        read_requests(spark, source, "member_requests", "make_admin", columns=columns)
        .withColumn("username", strip("login_name"))
        .withColumn(
            "email", strip_and_lower(coalesce(empty_to_null("email"), default_email))
        )
        .drop("login_name")
    )
    return validate_records(grants, build_identity_checks(), "reason")


def apply_grants(members: DataFrame, grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid grants and return the members (updated rows flagged ``promoted``) and the accounts to create.

    The latest grant for a username sets its email. The earliest sets the username's casing for a new account.
    """
    first_grant = min_by(
        struct("request_id", "requested_at", "username"), "request_id"
    ).alias("first")
    grantees = materialize(
        grants.filter(isnull("reason"))
        .groupBy(lower("username").alias("name_key"))
        .agg(first_grant, *latest_value_aggs(["email"], "request_id"))
        .join(get_username_owners(members), "name_key", "left")
    )
    patches = grantees.filter(isnotnull("member_id")).select(
        "member_id",
        "new_email",
        lit(ADMIN).alias("new_member_role"),
        lit(True).alias("promoted"),
    )
    new_accounts = grantees.filter(isnull("member_id")).select(
        "first.*", col("new_email").alias("email")
    )
    return (
        upsert_patch(members, patches, "member_id", ["email", "member_role"]),
        new_accounts,
    )


def admin_account_upsert(spark: SparkSession, source: Folders) -> DataFrame:
    """Return all accounts after applying admin grants, labelled ``kept``, ``updated`` or ``inserted``.

    ``origin_id`` is the member ID for an existing account, or the ID of the request that created a new one.
    """
    patched, new_accounts = apply_grants(
        read_table(spark, source, "members"), _read_validated_grants(spark, source)
    )
    existing = patched.select(
        when(col("promoted"), "updated").otherwise("kept").alias("change_kind"),
        col("member_id").alias("origin_id"),
        "username",
        "email",
        normalize_role().alias("member_role"),
    )
    return existing.union(
        new_accounts.select(
            lit("inserted"), "request_id", "username", "email", lit(ADMIN)
        )
    )


def run_admin_account_upsert(spark: SparkSession, source: Folders, output: str) -> None:
    """Write ``ignored_grants`` with their rejection reasons, and a new ``members`` snapshot.

    Reapplying the same grants to that snapshot matches every username and inserts no rows.
    """
    members = read_table(spark, source, "members")
    grants = materialize(_read_validated_grants(spark, source))
    patched, new_accounts = apply_grants(members, grants)
    patched = patched.withColumn("member_role", normalize_role()).select(
        *members.columns
    )
    invalid_grants = grants.filter(isnotnull("reason"))
    publish(
        output,
        ignored_grants=invalid_grants,
        members=append_new_members(patched, new_accounts, ADMIN),
    )
