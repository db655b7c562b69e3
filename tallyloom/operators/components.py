"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass assigns every node to a leader, the node with the lowest random priority (``lot``) among those it
is known to be connected to, and relabels the edges to connect leaders. This removes a constant fraction of
the nodes regardless of graph shape, so chains of any length take a logarithmic number of passes. Each task
processes a bounded chunk of edges, never a whole component or all the neighbours of a high-degree node.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tallyloom.operators.joins import lookup_join
from tallyloom.session import save_step
from tallyloom.tasks.linking import elect_leaders

CHUNK_ROWS = 1_000_000


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    relabelled = lookup_join(df, leaders.toDF(column, "_leader"), [column])
    return relabelled.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _contract_components(edges: DataFrame, seed: int, chunk_rows: int) -> DataFrame:
    elect_fn = partial(elect_leaders, seed=seed, chunk_rows=chunk_rows)
    candidates = edges.mapInArrow(elect_fn, "node bigint, leader bigint, lot bigint")
    return save_step(
        candidates.groupBy("node").agg(min_by("leader", "lot").alias("component"))
    )


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each ``node`` in the edge list with the ID of its connected ``component``.

    ``edges`` must have two non-null ``bigint`` columns.
    """
    edges = save_step(edges.toDF("a", "b").distinct())
    leaders_by_pass = []
    while edges.count() > chunk_rows:
        leaders = _contract_components(edges, len(leaders_by_pass), chunk_rows)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
        edges = save_step(
            contracted.filter(col("a") != col("b")).distinct(), replaces=edges
        )
        leaders_by_pass.append(leaders)
    # The remaining edges fit in one chunk, so a single task can resolve every component.
    components = _contract_components(
        edges.coalesce(1), len(leaders_by_pass), chunk_rows
    )
    for leaders in reversed(leaders_by_pass):
        components = _relabel(leaders, "component", components)
    return components
