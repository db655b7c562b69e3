"""Process sign-ups in arrival order, enforcing unique usernames and emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, lower

from tallyloom.functions.text import strip_and_lower, null_to_empty, strip
from tallyloom.operators.claims import check_unique_constraints
from tallyloom.operators.clean import validate_records
from tallyloom.operators.joins import anti_join
from tallyloom.plans.members.accounts import (
    USER,
    build_identity_checks,
    append_new_members,
)
from tallyloom.session import materialize
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_requests, read_table

ACCEPTED = "ACCEPTED"
CONFLICT_CODES = {"name_key": "USERNAME_EXISTS", "email": "EMAIL_EXISTS"}
DECISIONS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, username string, email string, outcome string"


def _read_sign_ups(spark: SparkSession, source: Folders) -> DataFrame:
    columns = ["requested_at", "login_name", "email"]
    return read_requests(spark, source, "member_requests", "register", columns=columns)


def validate_sign_ups(
    sign_ups: DataFrame, members: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return each sign-up with its normalized ``username`` and ``email``, and its ``outcome``.

    Usernames are case-sensitive if ``ignore_case`` is false. Emails are always case-insensitive.
    """
    name_key = lower("username") if ignore_case else col("username")
    cleaned = sign_ups.select(
        "request_id",
        "requested_at",
        strip(null_to_empty("login_name")).alias("username"),
        null_to_empty(strip_and_lower("email")).alias("email"),
    )
    validated = materialize(
        validate_records(cleaned, build_identity_checks(), "outcome")
    )
    valid = validated.filter(isnull("outcome")).withColumn("name_key", name_key)
    existing_keys = members.select(
        name_key.alias("name_key"), strip_and_lower("email").alias("email")
    )
    decisions = check_unique_constraints(
        existing_keys, valid, "request_id", CONFLICT_CODES
    ).select(*cleaned.columns, coalesce("clash", lit(ACCEPTED)).alias("outcome"))
    return validated.filter(isnotnull("outcome")).unionByName(decisions)


def member_registration(
    spark: SparkSession, source: Folders, ignore_case: bool = True
) -> DataFrame:
    """Return each sign-up's outcome, accepting valid ones whose username and email are not already taken."""
    decisions = validate_sign_ups(
        _read_sign_ups(spark, source), read_table(spark, source, "members"), ignore_case
    )
    return decisions.drop("requested_at")


def _append_accepted_members(members: DataFrame, decisions: DataFrame) -> DataFrame:
    """Append an account for each accepted sign-up whose username is not already in ``members``."""
    accepted = decisions.filter(col("outcome") == ACCEPTED)
    return append_new_members(members, anti_join(accepted, members, ["username"]), USER)


def run_member_registration(
    spark: SparkSession, source: Folders, output: str, ignore_case: bool = True
) -> None:
    """Write ``refused_sign_ups`` with their reasons, and a ``members`` snapshot including accepted sign-ups.

    Decisions are first appended to the ``sign_ups`` ledger and are final, so reruns are idempotent: they
    neither duplicate a member nor reject a previously accepted sign-up.
    """
    members = read_table(spark, source, "members")
    ledger = StoredTable(spark, output, "sign_ups")
    prior_decisions = ledger.read_or_empty(DECISIONS_SCHEMA)
    new_sign_ups = anti_join(
        _read_sign_ups(spark, source), prior_decisions, ["request_id"]
    )
    if not (ledger.exists() and new_sign_ups.isEmpty()):
        accepted = prior_decisions.filter(col("outcome") == ACCEPTED)
        existing_accounts = members.unionByName(accepted, allowMissingColumns=True)
        ledger.append(validate_sign_ups(new_sign_ups, existing_accounts, ignore_case))
    rejected = (
        ledger.read()
        .filter(col("outcome") != ACCEPTED)
        .withColumnRenamed("outcome", "reason")
    )
    StoredTable(spark, output, "refused_sign_ups").replace_if_changed(rejected)
    StoredTable(spark, output, "members").replace_if_changed(
        _append_accepted_members(members, ledger.read())
    )
