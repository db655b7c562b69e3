"""Apply the retention policy to saved password-reset tokens. Token hashes are never read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from tallyloom.functions.json_values import as_string, is_missing_or_null
from tallyloom.functions.times import days_interval, parse_iso_timestamp
from tallyloom.operators.columns import with_pushdown_barrier
from tallyloom.sources.json_documents import explode_json_array
from tallyloom.sources.tables import Folders, read_saved_files

SAVED_TOKEN_SCHEMA = "struct<userId: string, expiresAt: string, usedAt: variant>"
USED_TOKEN_RETENTION_DAYS = 1


def parse_tokens(files: DataFrame) -> DataFrame:
    """Return one row per saved token, with its timestamps (null if unparseable) and an ``is_unused`` flag."""
    used_at_str = as_string("entry.usedAt")
    token = struct(
        col("entry.userId").alias("user_key"),
        parse_iso_timestamp("entry.expiresAt").alias("expires_at"),
        parse_iso_timestamp(used_at_str).alias("used_at"),
        (is_missing_or_null("entry.usedAt") | (used_at_str == "")).alias("is_unused"),
    )
    tokens = with_pushdown_barrier(
        explode_json_array(files, SAVED_TOKEN_SCHEMA), "token", token
    )
    return tokens.select("file_id", "entry_no", "saved_at", "token.*")


def prune_expired_tokens(
    tokens: DataFrame, now: Column, used_retention: Column
) -> DataFrame:
    """Keep unused tokens until ``expires_at``, and used tokens for less than ``used_retention`` after ``used_at``.

    Tokens with a null ``expires_at``, and used tokens with a null ``used_at``, are dropped.
    """
    is_unexpired = col("expires_at") > now
    is_recently_used = now - col("used_at") < used_retention
    is_retained = when(col("is_unused"), is_unexpired).otherwise(is_recently_used)
    return tokens.filter(isnotnull("expires_at") & is_retained)


def reset_token_prune(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the tokens to retain as of each file's save time: unused and unexpired, or used in the last day."""
    tokens = parse_tokens(
        read_saved_files(spark, source, "reset_tokens", in_pieces=True)
    )
    return prune_expired_tokens(
        tokens, col("saved_at"), days_interval(USED_TOKEN_RETENTION_DAYS)
    ).drop("saved_at", "is_unused")
