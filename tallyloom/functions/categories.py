"""Column expressions for categorizing values: value mapping, tiering, binning and validation rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from tallyloom.functions import ColumnOrName, as_column

Label = str | int


def derive_tier(tiers: Mapping[Label, Column], default: Label | None = None) -> Column:
    """Return the first label whose condition is true, or ``default``. Null conditions count as false."""
    return coalesce(
        *(when(condition, label) for label, condition in tiers.items()), lit(default)
    )


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the code of the first rule that evaluates to false or null, or null if all rules pass."""
    return derive_tier(
        {code: ~condition.eqNullSafe(True) for code, condition in rules.items()}
    )


def map_values(
    value: ColumnOrName, mapping: Mapping[Label, Label], default: Label | None = None
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for nulls and unmapped values."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, value), lit(default))


def scorecard_total(
    points: Mapping[str, Mapping[Label, int]], defaults: Mapping[str, int]
) -> Column:
    """Map each column's value to its scorecard points and return the sum.

    Unmapped values fall back to the column's default. If it has no default, the total is null.
    """
    return reduce(
        add,
        (
            map_values(name, mapping, defaults.get(name))
            for name, mapping in points.items()
        ),
    )


def bucketize(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the bucket index: 1 plus the number of edges strictly below the value, so ties share a bucket."""
    value = as_column(value)
    return reduce(
        add, ((value > edge).cast("int") for edge in edges), when(value.isNotNull(), 1)
    )


@dataclass(frozen=True)
class Bins:
    """Bin intervals defined by ascending edges.

    Each bin includes the edge on its ``closed`` side. If ``both_ends`` is set, the remaining outer edge
    is also inclusive. Without ``names``, bins are labelled by range, e.g. ``6-12``.
    """

    edges: Sequence[float]
    closed: Literal["left", "right"] = "right"
    both_ends: bool = False
    names: Sequence[str] = ()

    @property
    def labels(self) -> list[str]:
        return list(self.names) or [
            f"{low}-{high}" for low, high in pairwise(self.edges)
        ]


def cut(value: ColumnOrName, bins: Bins) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range."""
    value = as_column(value)
    min_edge, *inner_edges, max_edge = bins.edges
    in_range = value.between(min_edge, max_edge)
    if not bins.both_ends:
        in_range &= value != (min_edge if bins.closed == "right" else max_edge)
    *labels, last_label = bins.labels
    conditions = [
        value <= edge if bins.closed == "right" else value < edge
        for edge in inner_edges
    ]
    return when(
        in_range, derive_tier(dict(zip(labels, conditions, strict=True)), last_label)
    )
