"""Test top-k vector search against brute-force scoring of every pair."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm.queries import nearest_vectors
from tallyloom.llm.sql import NEAREST_VECTORS
from tallyloom.llm.vector_search import ApproximationFile, quantize_embeddings
from tallyloom.session import create_constant_table
from tests.helpers import assert_same_table, rows, run_sql
from tests.llm.samples import with_clashing_columns


def clamp_to_int64(value: int) -> int:
    return max(min(value, 2**63 - 1), -(2**63))


def brute_force_top_k(embeddings, k: int) -> Counter:
    vectors = [
        (vec_id, [clamp_to_int64(math.floor(1024 * x)) for x in embedding])
        for vec_id, embedding in embeddings
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    neighbors = Counter()
    for i, (query_id, query) in enumerate(vectors):
        scored = sorted(
            (
                -clamp_to_int64(sum(map(int.__mul__, query, vector))),
                vec_id is None,
                vec_id,
            )
            for vec_id, vector in vectors[:i] + vectors[i + 1 :]
        )
        neighbors.update(
            (query_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(scored[:k], start=1)
        )
    return neighbors


def search_index_top_k(spark, embeddings, k: int, **index_options) -> Counter:
    embeddings_df = with_clashing_columns(
        create_constant_table(
            spark, embeddings, "vec_id bigint, embedding array<double>"
        )
    )
    vectors_df = quantize_embeddings(embeddings_df)
    return Counter(
        rows(ApproximationFile.build(vectors_df, **index_options).top_k(vectors_df, k))
    )


def test_sample_embeddings_match_sql(spark, data_dir):
    folder = data_dir / "sf0.1"
    assert_same_table(
        nearest_vectors(spark, str(folder)).toArrow(), run_sql(folder, NEAREST_VECTORS)
    )


@pytest.mark.parametrize(("bits", "block_rows"), [(1, 40), (8, 70)])
def test_handles_ties_and_duplicates_across_blocks(crowded, bits, block_rows):
    rng = np.random.default_rng(bits)
    vectors = [
        *rng.normal(size=(100, 6)),
        *rng.integers(-1, 2, (60, 6)),
        *np.ones((80, 6)),
        np.zeros(6),
    ]
    embeddings = [
        (int(vec_id), vector.astype(float).tolist())
        for vec_id, vector in zip(rng.permutation(999) - 500, vectors)
    ]
    actual = search_index_top_k(
        crowded, embeddings, 10, bits=bits, block_rows=block_rows
    )
    assert actual == brute_force_top_k(embeddings, 10)


@pytest.mark.parametrize("k", [2, 20])
def test_edge_case_embeddings_match_brute_force(spark, k):
    null_or_non_finite = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [math.inf]),
        (5, [-math.inf]),
        (None, [9.0]),
    ]
    mixed_dimensions = [
        (6, []),
        (7, [-0.0001]),
        (8, [1.0, 2.0, 3.0]),
        (8, [1.0, 2.0, 3.0]),
        (9, [1.0]),
        (9, [2.0, 0.5]),
    ]
    overflowing = [
        (10, [1e7, 0.001]),
        (11, [1e7, 0.002]),
        (12, [1e30, -1e30]),
        (13, [-1e30]),
        (14, [1e29, 1e300]),
    ]
    embeddings = null_or_non_finite + mixed_dimensions + overflowing
    assert search_index_top_k(spark, embeddings, k, block_rows=2) == brute_force_top_k(
        embeddings, k
    )


def test_fetches_few_exact_vectors_despite_duplicates_and_ties(spark, monkeypatch):
    matrix = np.random.default_rng(0).integers(-500, 500, (6_000, 32))
    matrix[1:2_000] = matrix[1]
    matrix[0] = 0
    vectors_df = create_constant_table(
        spark, enumerate(matrix.tolist()), "vec_id bigint, vector array<bigint>"
    )
    fetch_counts = Counter()
    original_fetch = ApproximationFile._fetch

    def counting_fetch(index, candidates_df, queries):
        fetch_counts.update(rows(candidates_df, "query"))
        return original_fetch(index, candidates_df, queries)

    monkeypatch.setattr(ApproximationFile, "_fetch", counting_fetch)
    actual = rows(
        ApproximationFile.build(vectors_df).top_k(
            vectors_df.filter("vec_id % 200 = 0")
        ),
        "query_id rank vec_id",
    )
    ranked_ids = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-matrix @ matrix[query_id], kind="stable")
            if vec_id != query_id
        ]
        for query_id in range(0, 6_000, 200)
    }
    assert actual == [
        (query_id, rank + 1, ids[rank])
        for query_id, ids in ranked_ids.items()
        for rank in range(10)
    ]
    assert fetch_counts.total() < 25 * len(ranked_ids)
