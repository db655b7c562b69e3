"""Funnel analysis.

A funnel DataFrame has one row per funnel, with any key columns and ``counts``, the user count at each stage.
Step ``k`` is the transition from stage ``k`` to stage ``k + 1``. Only the initial aggregation shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    create_map,
    element_at,
    explode,
    get,
    inline,
    lit,
    nullifzero,
    sequence,
    signum,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import to_exact_decimal, percent, integer_divide
from tallyloom.operators.columns import explode_with_position


def _funnel_steps() -> Column:
    """Return an array of steps, each with its ``step_no`` and its ``earlier`` and ``later`` stage counts."""

    def build_step(later: Column, index: Column) -> Column:
        earlier = get("counts", index)
        return struct(
            (index + 1).alias("step_no"), earlier.alias("earlier"), later.alias("later")
        )

    return transform(F.slice("counts", 2, size("counts")), build_step)


def _key_columns(funnels: DataFrame) -> list[str]:
    return [name for name in funnels.columns if name != "counts"]


def aggregate_funnel(
    df: DataFrame,
    stages: Sequence[str],
    keys: Sequence[ColumnOrName] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Sum the stage columns into one funnel per key, treating nulls as 0. ``extra_aggs`` adds named aggregates."""
    counts = array(*(zeroifnull(F.sum(stage)) for stage in stages))
    return df.groupBy(*keys).agg(
        counts.alias("counts"), *(expr.alias(name) for name, expr in extra_aggs.items())
    )


def explode_stages(funnels: DataFrame) -> DataFrame:
    """Return one row per funnel and stage, adding the 1-based ``stage_idx`` and ``users``."""
    return explode_with_position(funnels, "counts", "stage_idx", "users")


def compute_funnel_metrics(funnels: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Compute each stage's users, drop-off and conversion from the previous stage, and retention from the first."""
    first = get("counts", 0)
    previous = get("counts", col("stage_idx") - 2)
    lost = previous - col("users")
    return explode_stages(funnels).select(
        *_key_columns(funnels),
        "stage_idx",
        element_at(lit(list(stages)), col("stage_idx")).alias("stage"),
        "users",
        lost.alias("lost"),
        percent("users", previous).alias("conversion_pct"),
        percent(lost, previous).alias("drop_pct"),
        percent("users", first).alias("retention_pct"),
        percent(element_at("counts", -1), first).alias("overall_pct"),
    )


def _first_best_step(
    steps: Column, is_better: Callable[[Column, Column], Column]
) -> Column:
    """Return the best step according to ``is_better``, the earliest on a tie, or null if there are no steps."""
    return aggregate(
        steps,
        get(steps, 0),
        lambda best, step: when(is_better(step, best), step).otherwise(best),
    )


def _users_lost(step: Column) -> Column:
    return step["earlier"] - step["later"]


def _has_higher_conversion(step: Column, other: Column) -> Column:
    return to_exact_decimal(step["later"]) * to_exact_decimal(
        other["earlier"]
    ) > to_exact_decimal(other["later"]) * to_exact_decimal(step["earlier"])


def funnel_bottleneck(funnels: DataFrame) -> DataFrame:
    """Find the steps with the most users lost, the highest drop-off rate and the highest conversion rate.

    Rates are compared as exact ratios, ignoring steps that no user entered. Ties go to the earliest step.
    """
    steps = _funnel_steps()
    entered_steps = F.filter(steps, lambda step: step["earlier"] > 0)
    with_extremes = funnels.withColumns(
        {
            "_most": _first_best_step(
                steps, lambda step, best: _users_lost(step) > _users_lost(best)
            ),
            "_worst": _first_best_step(
                entered_steps, lambda step, best: _has_higher_conversion(best, step)
            ),
            "_best": _first_best_step(entered_steps, _has_higher_conversion),
        }
    )
    return with_extremes.select(
        *_key_columns(funnels),
        col("_most.step_no").alias("most_lost_step"),
        _users_lost(col("_most")).alias("most_lost"),
        col("_worst.step_no").alias("worst_step"),
        percent(_users_lost(col("_worst")), "_worst.earlier").alias("worst_drop_pct"),
        col("_best.step_no").alias("best_step"),
        percent("_best.later", "_best.earlier").alias("best_conversion_pct"),
    )


def benchmark_funnel(funnels: DataFrame, target_rate: Fraction) -> DataFrame:
    """Compare each step's conversion with a target rate.

    The gap is in percentage points, and ``below_target`` is determined with exact arithmetic.
    """
    conversion = percent("later", "earlier")
    scaled_gap = (
        to_exact_decimal("later") * target_rate.denominator
        - to_exact_decimal("earlier") * target_rate.numerator
    )
    gap_sign = signum(scaled_gap) * signum(nullifzero("earlier"))
    return funnels.select(*_key_columns(funnels), inline(_funnel_steps())).select(
        *_key_columns(funnels),
        "step_no",
        conversion.alias("conversion_pct"),
        when(gap_sign == 0, 0.0)
        .otherwise(conversion - float(100 * target_rate))
        .alias("gap_points"),
        (gap_sign < 0).alias("below_target"),
    )


def simulate_stage_counts(
    num_steps: int,
    rates: Mapping[int, Fraction] | None = None,
    lift: Fraction | int = 0,
) -> Column:
    """Simulate the first ``num_steps`` steps of a funnel and return the user count at each stage.

    Each step uses its override in ``rates``, or else its actual rate plus ``lift``. Counts are truncated to
    integers, using exact arithmetic, before the next step. Counts after a step with an undefined rate are null.
    """
    simulated = [get("counts", 0)]
    actual = [to_exact_decimal(get("counts", index)) for index in range(num_steps + 1)]
    for step_no, (earlier, later) in enumerate(pairwise(actual), start=1):
        if rates and step_no in rates:
            numerator, denominator = map(lit, rates[step_no].as_integer_ratio())
        else:
            numerator = later * lift.denominator + earlier * lift.numerator
            denominator = earlier * lift.denominator
        simulated.append(
            integer_divide(to_exact_decimal(simulated[-1]) * numerator, denominator)
        )
    return array(*simulated)


def funnel_what_if(funnels: DataFrame, scenario: Column) -> DataFrame:
    """Compare each stage's actual users with a scenario from ``simulate_stage_counts`` and report the gain."""
    scenario_users = try_element_at("_scenario", "stage_idx")
    gain = scenario_users - col("users")
    return explode_stages(funnels.withColumn("_scenario", scenario)).select(
        *_key_columns(funnels),
        "stage_idx",
        "users",
        scenario_users.alias("scenario_users"),
        gain.alias("gain"),
        percent(gain, "users").alias("gain_pct"),
    )


def expected_users(
    num_steps: ColumnOrName, lifted_step: ColumnOrName, lift: float
) -> Column:
    """Return the unrounded user count after ``num_steps`` steps, adding ``lift`` to the rate of ``lifted_step``.

    A ``lifted_step`` of 0 applies the lift to every step.
    """

    def apply_step(users: Column, step: Column) -> Column:
        step_lift = when(
            as_column(lifted_step).isin(0, step["step_no"]), lift
        ).otherwise(0.0)
        return users * (try_divide(step["later"], step["earlier"]) + step_lift)

    return aggregate(
        F.slice(_funnel_steps(), 1, num_steps),
        get("counts", 0).cast("double"),
        apply_step,
    )


def funnel_sensitivity(
    funnels: DataFrame, targets: Mapping[str, int], lift: float
) -> DataFrame:
    """Compute the gain at each target stage from lifting each step alone, and all steps (``lifted_step`` 0).

    ``targets`` maps each target stage to the number of steps that lead to it.
    """
    steps_by_target = create_map(
        *(lit(item) for pair in targets.items() for item in pair)
    )
    gain_pct = (try_divide("expected_users", get("counts", "_steps")) - 1) * 100
    return (
        funnels.select("*", explode(steps_by_target).alias("target", "_steps"))
        .withColumn("lifted_step", explode(sequence(lit(0), "_steps")))
        .withColumn("expected_users", expected_users("_steps", "lifted_step", lift))
        .select(
            *_key_columns(funnels),
            "target",
            "lifted_step",
            "expected_users",
            gain_pct.alias("gain_pct"),
        )
    )


def funnel_economics(
    funnels: DataFrame, win_stage: int, deal_value: float, first_step_lift: float
) -> DataFrame:
    """Compute wins, cost per win and revenue, with and without a first-step lift. Requires a ``spend`` column."""
    entered, converted, wins = (
        element_at("counts", stage) for stage in (1, 2, win_stage)
    )
    scenario_wins = try_divide(
        wins * (converted + entered * first_step_lift), converted
    )
    metrics = []
    for prefix, win_count in {"": wins, "scenario_": scenario_wins}.items():
        metrics += [
            win_count.alias(f"{prefix}wins"),
            try_divide("spend", win_count).alias(f"{prefix}cost_per_win"),
            (win_count * float(deal_value)).alias(f"{prefix}revenue"),
        ]
    return funnels.select(*_key_columns(funnels), *metrics)
