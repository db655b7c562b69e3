"""Resolve long, narrow chains of conflicting claims, such as ladder graphs, in one pass over any number of ranges.

Claims are sorted by their connected component in the conflict graph, then by arrival order. A small component
therefore falls within one range, and a range depends on earlier ranges only through the values of the one
component that crosses into it. If there are few such values, the range is evaluated once for all combinations
of them being taken or free. This produces a transition table from the range's input state to its output state.
Composing the tables determines the actual input state of every range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, transform

from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.session import save_step
from tallyloom.tasks.claims import (
    resolve_range_cases,
    resolve_range_claims,
    summarise_range,
)


def _assign_ranges(
    claims: DataFrame, order_col: str, value_cols: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Add each claim's ``range`` and flag values used in earlier (``inherited``) or later (``passed_on``) ranges."""
    clusters = connected_components(
        claims.select(order_col, explode(array(*value_cols)))
    ).toDF(order_col, "cluster")
    sorted_claims = (
        save_step(claims.join(clusters, order_col))
        .orderBy("cluster", order_col)
        .drop("cluster")
    )
    with_ranges = with_spans = save_step(
        sorted_claims.selectExpr(
            "*", f"monotonically_increasing_id() div {chunk_rows} AS range"
        )
    )
    for value_col in value_cols:
        span = array(F.min("range"), F.max("range")).alias(f"_span_{value_col}")
        with_spans = lookup_join(
            with_spans, with_ranges.groupBy(value_col).agg(span), [value_col]
        )
    spans = array(*(f"_span_{value_col}" for value_col in value_cols))
    inherited = transform(spans, lambda span: span[0] < col("range")).alias("inherited")
    passed_on = transform(spans, lambda span: span[1] > col("range")).alias("passed_on")
    return save_step(
        with_spans.select(order_col, *value_cols, "range", inherited, passed_on),
        replaces=with_ranges,
    )


def resolve_claims_by_summaries(
    claims: DataFrame, order_col: str, value_cols: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Add ``granted`` to claims with id-encoded values. It is null once a component is too wide to summarize."""
    with_ranges = _assign_ranges(save_step(claims), order_col, value_cols, chunk_rows)
    transitions = save_step(
        with_ranges.groupBy("range").applyInArrow(
            summarise_range,
            "range bigint, field bigint, value bigint, input bigint, taken binary",
        )
    )
    range_inputs = transitions.filter(isnotnull("input"))
    input_states = (
        semi_join(transitions, range_inputs, ["field", "value"])
        .repartition(1)
        .sortWithinPartitions("range")
        .mapInArrow(resolve_range_cases, "range bigint, case bigint")
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in (order_col, *value_cols)), "granted boolean"]
    )
    return (
        lookup_join(with_ranges, save_step(input_states), ["range"])
        .groupBy("range")
        .applyInArrow(resolve_range_claims, schema)
    )
