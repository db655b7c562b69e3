"""Helpers for slicing batches by byte size and converting between flat NumPy arrays and Arrow lists."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split rows into consecutive slices whose ``sizes``, excluding the last row, sum to less than ``budget``."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // budget
    return [
        slice(*bounds) for bounds in pairwise([*find_run_starts(slice_ids), len(sizes)])
    ]


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus one, so that empty and null texts have a nonzero size."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def iter_text_slices(batches: Iterable[pa.Array], budget: int) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about ``budget`` bytes, replacing nulls with empty strings."""
    for texts in batches:
        for rows in slice_by_size(text_sizes(texts), budget):
            yield texts[rows].fill_null("")


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the run lengths ``sizes``, return each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def to_list_array(
    values: pa.Array | np.ndarray, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat ``values`` into Arrow lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
