"""Voting traffic metrics over all attempts, whether accepted or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tallyloom.functions.numbers import percent
from tallyloom.functions.times import date_of
from tallyloom.operators.id_sets import build_bitmap, compute_turnover
from tallyloom.operators.sketches import approx_distinct, heavy_hitters
from tallyloom.sources.tables import Folders, read_table

HOT_KEY_SHARE = 0.01
HOT_KEY_TOLERANCE = 0.002
DAILY_ATTEMPT_THRESHOLD = 10


def approx_distinct_voters(spark: SparkSession, source: Folders) -> DataFrame:
    """Estimate the number of distinct members who attempted to vote per day, per round and overall."""
    grains = {"day": date_of("voted_at"), "round": col("round_no"), "all": lit("all")}
    estimates = approx_distinct(
        read_table(spark, source, "vote_attempts"), "member_id", grains
    )
    return estimates.withColumnRenamed("estimate", "voters")


def voter_turnover(spark: SparkSession, source: Folders) -> DataFrame:
    """Return exact per-round counts of members who attempted to vote, and how many are new, retained or departing.

    Everyone in the latest round counts as ``departing`` until the next round has started.
    """
    voter_bitmaps = build_bitmap(
        read_table(spark, source, "vote_attempts"), "member_id", ["round_no"]
    )
    return compute_turnover(voter_bitmaps, "round_no").withColumn(
        "departing_pct", percent("departing", "active")
    )


def approx_hot_books(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the book ids that receive at least 1% of a round's traffic, with estimated counts."""
    attempts = read_table(spark, source, "vote_attempts")
    hot_books = heavy_hitters(
        attempts, "book_id", ["round_no"], HOT_KEY_SHARE, HOT_KEY_TOLERANCE
    )
    return hot_books.withColumnsRenamed(
        {"estimate": "rows_estimate", "rows": "round_rows"}
    )


def vote_flood_alerts(
    spark: SparkSession, source: Folders, daily_limit: int = DAILY_ATTEMPT_THRESHOLD
) -> DataFrame:
    """Return the days on which a member made more than ``daily_limit`` attempts, which suggests bot activity."""
    return (
        read_table(spark, source, "vote_attempts")
        .filter(isnotnull("member_id"))
        .select("attempt_id", "member_id", "voted_at")
        .distinct()
        .groupBy("member_id", date_of("voted_at").alias("vote_date"))
        .agg(
            count("*").alias("attempts"),
            F.min("voted_at").alias("first_at"),
            F.max("voted_at").alias("last_at"),
        )
        .filter(col("attempts") > daily_limit)
    )
