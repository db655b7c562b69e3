"""Count filtering over the positional bytes of the fingerprints in a cell."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyloom.llm.tasks.batches import find_run_starts, slice_by_size, expand_runs
from tallyloom.tasks.linking import find_connected_components

BYTE_POSITIONS = 8
MEMBER_BATCH_SIZE = 200_000
POSTINGS_AT_ONCE = 1_000_000


def _build_posting_lists(
    keys: np.ndarray, is_indexed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members sorted by key, and for each the offset and count of later members in its posting list."""
    postings = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[postings])
    sizes = np.diff(starts, append=len(keys))
    next_offsets = np.empty_like(postings)
    ends = np.empty_like(postings)
    next_offsets[postings] = np.arange(len(keys)) + 1
    ends[postings] = np.repeat(starts + sizes, sizes)
    return postings, next_offsets, (ends - next_offsets) * is_indexed


def _iter_near_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, anchors: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-cell members within ``max_distance`` bits, in batches of bounded size."""
    min_matches = BYTE_POSITIONS - max_distance
    size = len(fingerprints)
    byte_values = fingerprints.view(np.uint8).reshape(size, BYTE_POSITIONS)
    is_anchor = anchors.view(np.uint8).reshape(size, BYTE_POSITIONS) != 0
    # Anchor bytes always match, so skip indexing them as long as every near pair still shares a posting list.
    is_skipped = is_anchor & (is_anchor.cumsum(axis=1) < min_matches)
    known_matches = is_skipped.sum(axis=1)
    index = [
        _build_posting_lists(cells * 256 + byte_values[:, pos], ~is_skipped[:, pos])
        for pos in range(BYTE_POSITIONS)
    ]
    for probes in slice_by_size(
        sum(candidate_counts for _, _, candidate_counts in index), POSTINGS_AT_ONCE
    ):
        candidate_pairs = []
        for postings, next_offsets, candidate_counts in index:
            probe, offset = expand_runs(candidate_counts[probes])
            probe += probes.start
            candidate_pairs.append(
                probe * size + postings[next_offsets[probe] + offset]
            )
        pairs, match_counts = np.unique(
            np.concatenate(candidate_pairs), return_counts=True
        )
        left, right = np.divmod(
            pairs[match_counts + known_matches[pairs // size] >= min_matches], size
        )
        is_near = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_near], right[is_near]


def link_cells(
    cells: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For rows of ``anchor`` and ``members``, link each member to the first one in its near-duplicate component."""
    for batch in cells:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in slice_by_size(sizes, MEMBER_BATCH_SIZE):
            fingerprints = batch["members"][rows].flatten().to_numpy()
            cell_ids, _ = expand_runs(sizes[rows])
            anchors = batch["anchor"][rows].to_numpy()[cell_ids]
            root = np.arange(len(fingerprints))
            for left, right in _iter_near_pairs(
                fingerprints, cell_ids, anchors, max_distance
            ):
                root = find_connected_components(
                    root[left], root[right], len(fingerprints)
                )[root]
            is_linked = root != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[root[is_linked]], "b": fingerprints[is_linked]}
            )
