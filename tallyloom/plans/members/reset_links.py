"""Audit emailed password-reset links. Links expire after 30 minutes; a reset invalidates all of a member's links.

Submitted tokens are hashed on read and never appear in the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    sha2,
    when,
)

from tallyloom.functions.categories import derive_tier, first_failed_rule
from tallyloom.functions.text import strip_and_lower, null_to_empty, strip
from tallyloom.operators.intervals import select_disjoint_ends
from tallyloom.operators.joins import lookup_join, with_match_flag, anti_join
from tallyloom.operators.ordering import first_n_per_key, suffix_min
from tallyloom.plans.members.accounts import build_identity_checks
from tallyloom.session import create_constant_table, save_step
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table

REQUEST_KIND = "link_request"
REDEEM_KIND = "link_redeem"
LIFETIME_SECONDS = 1_800
MIN_PASSWORD_LENGTH = 6
AUDIT_SCHEMA = """request_id bigint, outcome string, member_id bigint, issued_by bigint,
    requested_at timestamp_ntz, token_hash string"""


def _prevalidate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, and add ``token_hash`` and any row-level validation error as ``refusal``."""
    is_request = col("request_kind") == REQUEST_KIND
    token = strip(null_to_empty("token"))
    request_error = first_failed_rule(
        {"invalid_email": build_identity_checks()["INVALID_EMAIL"]}
    )
    redemption_error = first_failed_rule(
        {
            "no_token": token != "",
            "weak_password": col("password_length") >= MIN_PASSWORD_LENGTH,
        }
    )
    supported_requests = requests.filter(
        col("request_kind").isin(REQUEST_KIND, REDEEM_KIND)
    )
    return (
        supported_requests.withColumn(
            "email", when(is_request, strip_and_lower("email"))
        )
        .select(
            "request_id",
            "requested_at",
            "email",
            is_request.alias("is_request"),
            when(is_request, col("token_hash"))
            .otherwise(sha2(token, 256))
            .alias("token_hash"),
            when(is_request, request_error)
            .otherwise(redemption_error)
            .alias("refusal"),
        )
        .distinct()
    )


def _evaluate_requests(requests: DataFrame, members: DataFrame) -> DataFrame:
    email_owners = members.groupBy(strip_and_lower("email").alias("email")).agg(
        F.min("member_id").alias("member_id")
    )
    is_sent = isnull("refusal") & isnotnull("member_id")
    return lookup_join(requests, email_owners, ["email"]).select(
        "request_id",
        coalesce("refusal", derive_tier({"sent": is_sent}, "unknown_email")).alias(
            "outcome"
        ),
        when(is_sent, col("member_id")).alias("member_id"),
        when(is_sent, col("request_id")).alias("issued_by"),
        "requested_at",
        when(is_sent, col("token_hash")).alias("token_hash"),
    )


def _extract_links(audit: DataFrame, lifetime_seconds: int) -> DataFrame:
    expires_at = col("requested_at") + make_dt_interval(secs=lit(lifetime_seconds))
    sent = audit.filter(col("outcome") == "sent")
    return sent.select(
        "issued_by", "member_id", "token_hash", expires_at.alias("expires_at")
    )


def get_sent_links(
    audit: DataFrame, lifetime_seconds: int = LIFETIME_SECONDS
) -> DataFrame:
    """Return each sent link in ``audit`` with its expiry and ``spent_at``, the time of the member's next reset."""
    links = _extract_links(audit, lifetime_seconds)
    resets = audit.filter(col("outcome") == "reset")
    events = resets.select(
        "member_id", col("request_id").alias("issued_by"), "request_id"
    )
    link_keys = ["member_id", "issued_by"]
    events = events.unionByName(links.select(*link_keys), allowMissingColumns=True)
    next_resets = suffix_min(events, ["member_id"], "issued_by", "request_id")
    reset_times = resets.select("request_id", col("requested_at").alias("spent_at"))
    return lookup_join(
        links.join(next_resets, link_keys), reset_times, ["request_id"]
    ).select(*links.columns, "spent_at")


def _evaluate_redemptions(redemptions: DataFrame, links: DataFrame) -> DataFrame:
    joined = lookup_join(
        redemptions,
        first_n_per_key(links, ["token_hash"], ["issued_by"]),
        ["token_hash"],
    )
    is_found = isnull("refusal") & (col("issued_by") < col("request_id"))
    rules = {
        "not_found": is_found,
        "expired": col("requested_at") < col("expires_at"),
        "spent": isnull("spent_at"),
    }
    validated = save_step(
        joined.select(
            "request_id",
            coalesce("refusal", first_failed_rule(rules)).alias("outcome"),
            *(
                when(is_found, col(col_name)).alias(col_name)
                for col_name in ("member_id", "issued_by")
            ),
            "requested_at",
        )
    )
    # A redemption succeeds unless the member completed another reset between link issuance and this attempt.
    candidates_by_link = validated.filter(isnull("outcome")).groupBy(
        "member_id", col("issued_by").alias("start")
    )
    resets = select_disjoint_ends(
        candidates_by_link.agg(F.min("request_id").alias("end")), "member_id"
    )
    flagged = with_match_flag(
        validated, resets.toDF("member_id", "request_id"), ["request_id"], "is_reset"
    )
    outcome = coalesce("outcome", derive_tier({"reset": col("is_reset")}, "spent"))
    return flagged.withColumn("outcome", outcome).drop("is_reset")


def build_link_audit(
    requests: DataFrame,
    members: DataFrame,
    prior_audit: DataFrame,
    lifetime_seconds: int = LIFETIME_SECONDS,
) -> DataFrame:
    """Return one ``AUDIT_SCHEMA`` row per distinct request and redemption, continuing from ``prior_audit``."""
    validated = save_step(_prevalidate_requests(requests))
    request_outcomes = save_step(
        _evaluate_requests(validated.filter("is_request"), members)
    )
    links = get_sent_links(prior_audit, lifetime_seconds).unionByName(
        _extract_links(request_outcomes, lifetime_seconds), allowMissingColumns=True
    )
    redemption_outcomes = _evaluate_redemptions(
        validated.filter("NOT is_request"), links
    )
    return request_outcomes.unionByName(redemption_outcomes, allowMissingColumns=True)


def reset_link_audit(
    spark: SparkSession, source: Folders, lifetime_seconds: int = LIFETIME_SECONDS
) -> DataFrame:
    """Return the outcome of every reset link request and redemption, evaluated in arrival order."""
    requests, members = (
        read_table(spark, source, table_name)
        for table_name in ("link_requests", "members")
    )
    audit = build_link_audit(
        requests,
        members,
        create_constant_table(spark, [], AUDIT_SCHEMA),
        lifetime_seconds,
    )
    return audit.drop("requested_at", "token_hash")


def run_reset_link_audit(
    spark: SparkSession,
    source: Folders,
    output: str,
    lifetime_seconds: int = LIFETIME_SECONDS,
) -> None:
    """Append unprocessed requests to ``link_audit`` and rebuild ``reset_links`` from it."""
    audit_table = StoredTable(spark, output, "link_audit")
    prior_audit = audit_table.read_or_empty(AUDIT_SCHEMA)
    new_requests = anti_join(
        read_table(spark, source, "link_requests"), prior_audit, ["request_id"]
    )
    new_audit_rows = save_step(
        build_link_audit(
            new_requests,
            read_table(spark, source, "members"),
            prior_audit,
            lifetime_seconds,
        )
    )
    if not (audit_table.exists() and new_audit_rows.isEmpty()):
        audit_table.append(new_audit_rows)
    StoredTable(spark, output, "reset_links").replace_if_changed(
        get_sent_links(audit_table.read(), lifetime_seconds)
    )
