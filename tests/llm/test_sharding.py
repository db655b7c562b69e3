"""Test that shards are balanced, follow the hash ring, and move few rows when shards or rows are added."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyloom.llm.queries import document_shards
from tallyloom.llm.sharding import (
    RING_POINTS,
    VIRTUAL_NODES,
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    plan_shard_assignments,
    write_shards,
)
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_rows_with_task_ids,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 63), st.integers(1, 10**9)),
    st.integers(1, 9),
    st.sampled_from([0, 0.1]),
)
def test_keys_skip_only_full_shards(counts, num_shards, slack):
    nodes = build_hash_ring(num_shards, 4)
    capacity = compute_shard_capacities(sum(counts.values()), num_shards, slack)
    plan = list(plan_shard_assignments(counts, 64, nodes, capacity))
    loads = Counter()
    assigned = Counter()
    for point, first_rank, num_rows, shard, first_slot in plan:
        assert (first_rank, first_slot) == (assigned[point], loads[shard])
        assigned[point] += num_rows
        loads[shard] += num_rows
    assert assigned == counts and len(plan) <= len(counts) + num_shards
    assert all(load <= capacity[shard] for shard, load in loads.items())
    for point, _, _, shard, _ in plan:
        start = bisect_left(nodes, (point / 64,))
        skipped_shards = takewhile(
            shard.__ne__, (owner for _, owner, _ in nodes[start:] + nodes[:start])
        )
        assert all(loads[owner] == capacity[owner] for owner in skipped_shards)


def test_growth_moves_few_rows_and_repartitioning_moves_none(spark):
    def get_assignments(
        num_rows: int, num_shards: int, num_partitions: int = 4
    ) -> dict:
        return dict(
            rows(
                assign_shards(
                    spark.range(0, num_rows, 1, num_partitions), num_shards, "id"
                ),
                "id shard",
            )
        )

    before = get_assignments(50_000, 24)
    assert get_assignments(50_000, 24, num_partitions=7) == before
    for after, max_moved_ratio in (
        (get_assignments(50_000, 25), 0.08),
        (get_assignments(55_000, 24), 0.02),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_ratio * len(before)


def test_handles_edge_case_documents_and_skewed_key(either_session):
    docs = EDGE_CASE_DOCUMENTS + [(77, str(i)) for i in range(500)]
    docs_df = with_clashing_columns(make_documents_df(either_session, docs))
    sharded_df = assign_shards(docs_df, 7)
    assert (
        sharded_df.drop("shard", "slot").dtypes == docs_df.drop("shard", "slot").dtypes
    )
    actual = rows(sharded_df, "shard slot doc_id text")
    assert Counter(row[2:] for row in actual) == Counter(docs)
    assert_shards_balanced_and_contiguous([row[:2] for row in actual], 7)


def test_duplicate_rows_are_ranked_across_multiple_tasks(crowded):
    docs = [(7, "again")] * 3_000 + [(doc_id, "once") for doc_id in range(100, 400)]
    actual = collect_rows_with_task_ids(
        assign_shards(make_documents_df(crowded, docs), 7), "shard slot doc_id text"
    )
    assert Counter(row[3:] for row in actual) == Counter(docs)
    assert_shards_balanced_and_contiguous([row[1:3] for row in actual], 7)
    assert max(Counter(row[0] for row in actual).values()) < len(docs) / 3


def test_sizes_and_checksums_with_fewer_rows_than_shards(spark, source):
    make_documents_df(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        f"{source}/documents.parquet"
    )
    actual = rows(
        document_shards(spark, source),
        "shard slot doc_id size text_crc32 law grown_shard",
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert Counter(row[2:] for row in actual) == Counter(expected)
    assert_shards_balanced_and_contiguous([row[:2] for row in actual], 24)


def test_written_shards_are_sorted_by_slot(spark, output):
    write_shards(assign_shards(spark.range(999), 3, "id"), output)
    for shard in range(3):
        part_files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(333))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1), 0, "id")


def test_document_shards_matches_sequential_ring_traversal(spark, data_dir):
    actual = rows(document_shards(spark, str(data_dir / "sf0.01")), "doc_id shard")
    ring_points = {
        doc_id: xxh64_intdigest(str(doc_id).encode(), 42) % RING_POINTS
        for doc_id, _ in actual
    }
    nodes = build_hash_ring(24, VIRTUAL_NODES)
    capacity = compute_shard_capacities(len(actual), 24, 0)
    expected = Counter()
    pending = [
        (bisect_left(nodes, (point / RING_POINTS,)), point)
        for point in ring_points.values()
    ]
    while pending:
        current_round = sorted(
            pending, key=lambda key: (nodes[key[0] % len(nodes)][2], key[1])
        )
        pending = []
        for node_index, point in current_round:
            if capacity[shard := nodes[node_index % len(nodes)][1]]:
                capacity[shard] -= 1
                expected[point, shard] += 1
            else:
                pending.append((node_index + 1, point))
    assert Counter((ring_points[doc_id], shard) for doc_id, shard in actual) == expected
