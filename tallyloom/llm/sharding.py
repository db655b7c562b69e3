"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys hash to points on a ring, where every shard has many virtual nodes. A key is assigned to the next node
clockwise whose shard has spare capacity. Planning only needs the row count at each point, so the plan does
not grow with the table. Each row is then joined to the plan on its point and its rank within that point.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import count
from math import ceil

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from tallyloom.llm.joins import join_by_rank, row_hash
from tallyloom.session import create_constant_table

VIRTUAL_NODES = 256
RING_POINTS = 16_384
PLAN_COLUMNS = (
    "point bigint, first_rank bigint, ranks bigint, shard int, first_slot bigint"
)


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> list[tuple[float, int, int]]:
    """Return each node's position (0 to 1), shard and replica index, clockwise. Adding a shard moves no node."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{replica}".encode()) / 2**64, shard, replica)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, they sum to ``num_rows`` and differ by at most one."""
    if slack:
        return [ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def plan_shard_assignments(
    counts: Mapping[int, int],
    ring_points: int,
    nodes: list[tuple[float, int, int]],
    capacities: list[int],
) -> Iterator[tuple[int, ...]]:
    """Yield ``PLAN_COLUMNS`` rows: one per point, plus one each time a shard reaches capacity.

    At each step, all unassigned rows advance one node. A shard accepts rows at its lowest replica indices
    first, so mostly the same keys overflow after the table or the ring changes.
    """
    loads = [0] * len(capacities)
    first_node = {point: bisect_left(nodes, (point / ring_points,)) for point in counts}
    unassigned = dict(counts)
    for step in count():
        if not unassigned:
            return
        current_nodes = {
            point: nodes[(first_node[point] + step) % len(nodes)]
            for point in unassigned
        }
        for _, point, shard in sorted(
            (replica, point, shard)
            for point, (_, shard, replica) in current_nodes.items()
        ):
            if num_assigned := min(unassigned[point], capacities[shard] - loads[shard]):
                yield point, counts[point] - unassigned[
                    point
                ], num_assigned, shard, loads[shard]
                loads[shard] += num_assigned
                unassigned[point] -= num_assigned
        unassigned = {
            point: remaining for point, remaining in unassigned.items() if remaining
        }


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    ring_points: int = RING_POINTS,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard. Both are zero-based; slots are contiguous.

    By default, shard row counts differ by at most one. With ``slack``, a shard may exceed the mean by that
    fraction, so fewer rows overflow from their nearest node. ``df`` is scanned twice, or up to four times if
    there is a hot key. Set ``ring_points`` once, to a few hundred times the largest expected shard count.

    All columns are preserved regardless of content, except that existing ``shard`` and ``slot`` columns are
    overwritten. Null keys are hashed like any other. Rows with equal keys, including duplicates, each get a
    slot and overflow in row-hash order, so the balance guarantee still holds. Empty input returns no rows.
    """
    if min(num_shards, virtual_nodes, ring_points) < 1 or slack < 0:
        raise ValueError(
            "Shards, virtual nodes and ring points must be positive, and slack not negative"
        )
    point = pmod(xxhash64(col(key).cast("string")), lit(ring_points))
    rows = df.select(point, row_hash(df), struct("*")).toDF("point", "lot", "row")
    counts = dict(rows.groupBy("point").count().collect())
    capacities = compute_shard_capacities(sum(counts.values()), num_shards, slack)
    ranges = plan_shard_assignments(
        counts, ring_points, build_hash_ring(num_shards, virtual_nodes), capacities
    )
    plan = create_constant_table(df.sparkSession, ranges, PLAN_COLUMNS)
    assigned = join_by_rank(rows, "point", "lot", counts, plan)
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", expr("first_slot + place"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
