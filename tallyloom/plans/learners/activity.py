"""Progress, quiz results and saved tool results, from the site's event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, zeroifnull

from tallyloom.functions.categories import bucketize, derive_tier, scorecard_total
from tallyloom.operators.activity import (
    Question,
    compute_completion_progress,
    score_responses,
)
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.operators.profile import summarize_outcomes
from tallyloom.plans.learners.course import COURSE_MODULE_COUNT
from tallyloom.session import materialize
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, read_table

# Maps each question to the bias it tests and the option that indicates that bias.
QUIZ_ANSWER_KEY = {
    "q1": Question("conjunction", 1),
    "q2": Question("anchoring", 0),
    "q3": Question("framing", 0),
    "q4": Question("loss_aversion", 0),
    "q5": Question("availability", 0),
}
QUIZ_OPTIONS = (0, 1)
# Biases in reporting priority order, and the inclusive maximum total for each tier below "high".
BIASES = ("anchoring", "framing", "availability", "loss_aversion", "conjunction")
QUIZ_TIERS = {"low": 1, "middle": 3}

HISTORY_LENGTH = 30

# Points each answer adds to a decision's score, and the inclusive maximum scores for tiers 1 to 3.
DECISION_POINTS = {
    "params.reversibility": {"no": 3},
    "params.duration": {"week": 0, "month": 1, "year": 2, "lifetime": 4},
    "params.reach": {"self": 0, "family": 1, "team": 2, "company": 3},
}
DECISION_TIERS = (2, 5, 8)


def _read_events(spark: SparkSession, source: Folders, kind: str) -> DataFrame:
    return read_table(spark, source, "site_events").filter(col("event_kind") == kind)


def _read_saved_tools(
    spark: SparkSession, source: Folders, columns: Sequence[str]
) -> DataFrame:
    return (
        _read_events(spark, source, "tool_saved")
        .select("event_id", "item", *columns)
        .distinct()
    )


def learner_progress(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute each learner's completed module count, course progress and time of the latest new completion."""
    completions = _read_events(spark, source, "module_done")
    progress = compute_completion_progress(
        completions, "visitor_id", "item", "occurred_at", COURSE_MODULE_COUNT
    )
    return progress.withColumnRenamed("done", "modules_done")


def grade_quiz(answers: DataFrame) -> DataFrame:
    """Compute each learner's score per bias, with their ``total``, ``tier`` and ``first_bias``."""
    responses = answers.withColumnsRenamed({"item": "question", "selected": "option"})
    valid_responses = responses.filter(
        isnotnull("visitor_id") & col("option").isin(*QUIZ_OPTIONS)
    )
    total = sum(map(col, BIASES))
    return score_responses(
        valid_responses, "visitor_id", ["occurred_at", "event_id"], QUIZ_ANSWER_KEY
    ).select(
        "visitor_id",
        "answered",
        *BIASES,
        total.alias("total"),
        derive_tier(
            {tier: total <= max_total for tier, max_total in QUIZ_TIERS.items()}, "high"
        ).alias("tier"),
        derive_tier({bias: col(bias) > 0 for bias in BIASES}).alias("first_bias"),
    )


def quiz_scoring(spark: SparkSession, source: Folders) -> DataFrame:
    """Score each learner's latest quiz answers: one point per detected bias, a tier and the top-priority bias."""
    return grade_quiz(_read_events(spark, source, "quiz_answer"))


def run_quiz_scoring(spark: SparkSession, source: Folders, output: str) -> None:
    """Upsert into ``quiz_results`` the latest result of each learner who has answered every question."""
    complete_results = quiz_scoring(spark, source).filter(
        col("answered") == len(QUIZ_ANSWER_KEY)
    )
    StoredTable(spark, output, "quiz_results").upsert(complete_results, ["visitor_id"])


def recent_tool_history(spark: SparkSession, source: Folders) -> DataFrame:
    """Return each learner's 30 most recent saved tool results, ranked newest first."""
    saved_results = _read_saved_tools(
        spark, source, ["visitor_id", "occurred_at"]
    ).filter(isnotnull("visitor_id"))
    recent_results = latest_n_per_key(
        saved_results,
        ["visitor_id"],
        ["occurred_at", "event_id"],
        HISTORY_LENGTH,
        rank="recency",
    )
    return recent_results.select(
        "visitor_id", "recency", "event_id", "occurred_at", "item"
    )


def decision_scorecard(spark: SparkSession, source: Folders) -> DataFrame:
    """Score each saved decision check by reversibility, duration and reach, and add warning flags."""
    checks = _read_saved_tools(spark, source, ["visitor_id", "params"]).filter(
        col("item") == "decision-check"
    )
    scored = checks.withColumn(
        "score", scorecard_total(DECISION_POINTS, defaults={"params.reversibility": 0})
    )
    params = col("params")
    is_irreversible = params["reversibility"].eqNullSafe("no") | params[
        "duration"
    ].eqNullSafe("lifetime")
    is_low_impact = params["duration"].eqNullSafe("week") & params["reach"].eqNullSafe(
        "self"
    )
    return scored.select(
        "event_id",
        "visitor_id",
        "score",
        bucketize("score", DECISION_TIERS).alias("tier"),
        is_irreversible.alias("one_way"),
        (zeroifnull("score") > DECISION_TIERS[-1]).alias("warn"),
        (is_low_impact & ~is_irreversible).alias("overthinking"),
    )


def tool_outcome_summary(spark: SparkSession, source: Folders) -> DataFrame:
    """Summarize each tool's saved outcomes: mean, min, max, exact percentiles and share of zeros (``ruin_share``)."""
    outcomes = _read_saved_tools(spark, source, ["outcome"]).dropna().drop("event_id")
    summary = summarize_outcomes(
        materialize(outcomes), "outcome", ["item"], failed=col("outcome") == 0
    )
    return summary.withColumnRenamed("failed_share", "ruin_share")
