"""Test SimHash against a Python reference, and its index against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from tallyloom.llm.queries import simhash_groups
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_links,
)
from tallyloom.llm.tasks import byte_index
from tallyloom.llm.tasks.shingle_votes import CHUNK_BYTES, compute_simhash
from tallyloom.session import create_constant_table
from tests.helpers import rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(number: int) -> int:
    return number - (number >> 63 << 64)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance: int):
    fingerprints = np.array(sorted(fingerprints), np.int64)
    left, right = np.nonzero(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return zip(fingerprints[left].tolist(), fingerprints[right].tolist())


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def expected_groups(docs) -> list[tuple]:
    hashed_docs = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in set(docs)
    ]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_docs if row[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in hashed_docs
    ]


def make_clustered_fingerprints(distance: int) -> set[int]:
    """Generate a dense cluster plus random walks whose steps often exceed ``distance`` by one bit."""
    rng, fingerprints = random.Random(distance), set()

    def flip_bits(number: int, num_bits: int) -> int:
        return number ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(40):
        current = rng.getrandbits(64)
        fingerprints.update(
            current := flip_bits(current, distance + rng.randint(0, 1))
            for _ in range(10)
        )
    return set(
        map(
            to_signed_int64,
            fingerprints
            | {flip_bits(2**63, rng.randint(1, distance + 2)) for _ in range(500)},
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("aBÉ漢 \t\n\x0b\x1f\x85\xa0", max_size=4),
            st.sampled_from([1, 2, CHUNK_BYTES]),
        ),
        max_size=5,
    ),
    st.integers(1, 5),
)
def test_fingerprint_is_independent_of_chunk_boundaries(runs, width):
    text = "".join(part * repeats for part, repeats in runs)
    assert compute_simhash(text.encode(), width) == to_signed_int64(
        reference_simhash(text, width)
    )


def test_bit_counts_do_not_overflow_on_single_character_words():
    assert compute_simhash(b"a " * 200_000, 3) == to_signed_int64(
        xxhash.xxh64_intdigest(b"a a a", 42)
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 1024), (2, 1024), (2, 3), (3, 200), (7, 1024)]
)
def test_index_components_match_brute_force(crowded, distance, cell_rows):
    fingerprints = make_clustered_fingerprints(distance)
    links = rows(
        find_near_duplicate_links(
            create_constant_table(crowded, zip(fingerprints), "fingerprint bigint"),
            distance,
            cell_rows,
        )
    )
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_cell_yields_fewer_links_than_members(monkeypatch):
    monkeypatch.setattr(byte_index, "POSTINGS_AT_ONCE", 500)
    cell = pa.record_batch({"anchor": [-256], "members": [list(range(256))]})
    (links,) = byte_index.link_cells([cell], max_distance=2)
    assert links.to_pydict() == {"a": [0] * 255, "b": list(range(1, 256))}


def test_handles_edge_case_documents_and_many_duplicates(either_session):
    duplicates = [(100 + i, f"{generate_text(7, 400)} {i % 40}") for i in range(300)]
    docs = EDGE_CASE_DOCUMENTS + duplicates
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(make_documents_df(either_session, docs))
    )
    assert Counter(rows(groups_df, "doc_id fingerprint component_id")) == Counter(
        expected_groups(docs)
    )


def test_deduplication_keeps_one_row_per_group(either_session):
    docs_df = with_clashing_columns(
        make_documents_df(either_session, EDGE_CASE_DOCUMENTS)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == list(
        zip([None, None, -(2**63), 1, 4, 5, 6, 7, 8, 10, 10, 2**63 - 1])
    )


def test_deduplication_is_independent_of_input_order(either_session):
    docs = [(1, generate_text(1), f"site {n}") for n in range(40)] + [
        (2, generate_text(2), "alone"),
        (3, generate_text(1), "copy"),
    ]
    results = []
    for ordered_docs in (docs, docs[::-1]):
        docs_df = create_constant_table(
            either_session, ordered_docs, "doc_id bigint, text string, source string"
        )
        docs_df = docs_df.withColumn("tags", create_map("source", "doc_id"))
        results.append(rows(drop_near_duplicates(docs_df), "doc_id source"))
    assert results[0] == results[1]
    assert [doc_id for doc_id, _ in results[0]] == [1, 2]


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_links(spark.range(1).toDF("fingerprint"), 8)


def test_sample_documents_match_reference(spark, data_dir):
    columns = (
        run_sql(data_dir / "sf0.01", "SELECT doc_id, text FROM documents")
        .to_pydict()
        .values()
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id, doc_id == group_id)
        for doc_id, fingerprint, group_id in expected_groups(zip(*columns))
    ]
    assert rows(simhash_groups(spark, str(data_dir / "sf0.01"))) == sorted(
        (*row, 1) for row in expected
    )
