"""Inner product bounds between a task's quantized vectors and a block of queries, and exact scoring."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tallyloom.llm.tasks.batches import find_run_starts, expand_runs

QUERY_BATCH_SIZE = 128
# Relative tolerance used to widen the bounds, well above any floating-point summation error.
ROUNDING_TOLERANCE = 1e-9
SCORE_RANGE = np.iinfo(np.int64)
# If more candidates than this remain after pruning, the task flushes its buffer.
MAX_BUFFERED_CANDIDATES = 2_000_000


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return the vectors as matrix rows, zero-padded or truncated to ``dimensions``."""
    row, col = expand_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    in_bounds = col < dimensions
    matrix[row[in_bounds], col[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def quantize_vectors(vectors: pa.Array, marks: np.ndarray) -> pa.Array:
    """Encode each vector as one bin index byte per dimension, using the bin edges in ``marks``."""
    matrix = _to_matrix(vectors, len(marks))
    cells = np.zeros(matrix.shape, np.uint8)
    for dimension, bin_edges in enumerate(marks):
        cells[:, dimension] = np.searchsorted(bin_edges[1:-1], matrix[:, dimension])
    return pa.array(map(bytes, cells), pa.binary())


def _cell_bounding_boxes(
    batch: pa.RecordBatch, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre of each vector's grid cell and its half-width in each dimension."""
    cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(
        len(batch), len(marks)
    )
    low, high = (
        edges[np.arange(len(marks)), cells] for edges in (marks[:, :-1], marks[:, 1:])
    )
    return (low + high) / 2, (high - low) / 2 + ROUNDING_TOLERANCE * (
        abs(low) + abs(high)
    )


def _prune_candidates(
    candidates: list[pa.Table], thresholds: np.ndarray, k: int
) -> pa.Table:
    """Raise ``thresholds`` in place to each query's ``k``-th best lower bound and drop candidates that cannot win."""
    sort_keys = [
        ("query", "ascending"),
        ("least", "descending"),
        ("first_id", "ascending"),
    ]
    table = pa.concat_tables(candidates).sort_by(sort_keys)
    query, lower, upper, ids = (
        table[name].to_numpy() for name in ("query", "least", "most", "first_id")
    )
    is_kth = expand_runs(np.diff(find_run_starts(query), append=len(query)))[1] == k - 1
    kth_lower = np.full(len(thresholds), -np.inf)
    kth_ids = np.full(len(thresholds), SCORE_RANGE.max)
    kth_lower[query[is_kth]], kth_ids[query[is_kth]] = lower[is_kth], ids[is_kth]
    np.maximum(thresholds, kth_lower, out=thresholds)
    return table.filter(
        (upper >= thresholds[query])
        & ((upper > kth_lower[query]) | (ids <= kth_ids[query]))
    )


def scan_cells(
    entries: Iterable[pa.RecordBatch], queries: Broadcast, marks: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``query``'s top-``k`` candidates in this partition, with score bounds ``least`` and ``most``."""

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return (
            table.set_column(0, "query", queries.value["query"].take(table["query"]))
            .drop("first_id")
            .to_batches()
        )

    query_matrix = _to_matrix(
        queries.value["sought"].combine_chunks(), len(marks)
    ).astype(float)
    thresholds = np.full(len(query_matrix), -np.inf)
    candidates = []
    for batch in entries:
        centres, radii = _cell_bounding_boxes(batch, marks)
        for start in range(0, len(query_matrix), QUERY_BATCH_SIZE):
            query_batch = query_matrix[start : start + QUERY_BATCH_SIZE]
            batch_thresholds = thresholds[start : start + QUERY_BATCH_SIZE]
            estimate, margin = query_batch @ centres.T, abs(query_batch) @ radii.T
            lower, upper = (
                np.clip(bound, SCORE_RANGE.min, SCORE_RANGE.max)
                for bound in (estimate - margin, estimate + margin)
            )
            if len(batch) >= k and np.isinf(batch_thresholds).any():
                np.maximum(
                    batch_thresholds,
                    np.partition(lower, -k)[:, -k],
                    out=batch_thresholds,
                )
            query, row = np.nonzero(upper >= batch_thresholds[:, None])
            bounds = {"least": lower[query, row], "most": upper[query, row]}
            ids = {name: batch[name].take(row) for name in ("entry", "first_id")}
            candidates.append(pa.table({"query": start + query, **ids, **bounds}))
            if sum(map(len, candidates)) > 2 * min(
                MAX_BUFFERED_CANDIDATES, 8 * k * len(query_matrix)
            ):
                candidates = [_prune_candidates(candidates, thresholds, k)]
                if len(candidates[0]) > MAX_BUFFERED_CANDIDATES:
                    yield from to_output_batches(candidates.pop())
    if candidates:
        yield from to_output_batches(_prune_candidates(candidates, thresholds, k))


def compute_exact_scores(vectors: pa.Array, query_vectors: pa.Array) -> pa.Array:
    """Return the inner product of each pair of vectors, clamped to the int64 range."""
    dimensions = vectors.value_lengths().to_numpy().max(initial=0)
    left = _to_matrix(vectors, dimensions)
    right = _to_matrix(query_vectors, dimensions)
    if (
        abs(left.astype(float) * right).sum(axis=1).max(initial=0)
        >= SCORE_RANGE.max / 2
    ):
        left = left.astype(object)
        right = right.astype(object)
    return pa.array(
        np.clip((left * right).sum(axis=1), SCORE_RANGE.min, SCORE_RANGE.max).astype(
            np.int64
        )
    )
