"""Per-person activity aggregations: answer scores, completion progress and text digests."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, max_by, struct, when

from tallyloom.operators.ordering import collect_in_order


class Question(NamedTuple):
    """An answer key entry: the question's category and the option that scores a point."""

    category: str
    scoring_option: int


def score_responses(
    answers: DataFrame,
    person_col: str,
    order_cols: Sequence[str],
    answer_key: Mapping[str, Question],
) -> DataFrame:
    """Return each person's number of ``answered`` questions and their points per category.

    Each row of ``answers`` has a ``question`` from ``answer_key`` and the chosen ``option``. Only a person's
    latest answer to each question, ordered by ``order_cols``, is scored.
    """
    latest_choices = []
    answered_count = lit(0)
    points = {}
    for index, (question, (category, scoring_option)) in enumerate(answer_key.items()):
        sort_key = when(col("question") == question, struct(*order_cols))
        latest_choices.append(max_by("option", sort_key).alias(f"_choice_{index}"))
        choice = col(f"_choice_{index}")
        answered_count += choice.isNotNull().cast("int")
        points[category] = choice.eqNullSafe(scoring_option).cast("int") + points.get(
            category, 0
        )
    return (
        answers.filter(col("question").isin(*answer_key))
        .groupBy(person_col)
        .agg(*latest_choices)
        .select(
            person_col,
            answered_count.alias("answered"),
            *(score.alias(name) for name, score in points.items()),
        )
    )


def compute_completion_progress(
    events: DataFrame, person_col: str, item_col: str, time_col: str, course_size: int
) -> DataFrame:
    """Return each person's distinct item count (``done``), ``progress`` and latest first-completion time."""
    return (
        events.dropna(subset=[person_col, item_col])
        .groupBy(person_col, item_col)
        .agg(F.min(time_col).alias("first_done_at"))
        .groupBy(person_col)
        .agg(
            count("*").alias("done"),
            (count("*") / course_size).alias("progress"),
            F.max("first_done_at").alias("last_new_at"),
        )
    )


def concat_text_blocks(
    blocks: DataFrame, keys: Sequence[str], order_col: str, text_col: str
) -> DataFrame:
    """Concatenate each document's text blocks, in order, into a newline-separated ``digest``."""
    return blocks.groupBy(*keys).agg(
        array_join(collect_in_order(text_col, order_col), "\n").alias("digest")
    )
