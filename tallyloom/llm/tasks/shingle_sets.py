"""Build word shingle sets, compute their MinHash sketches, and compare them within a tile."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyloom.llm.tasks.batches import (
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    slice_by_size,
    expand_runs,
)
from tallyloom.llm.tasks.terms import iter_tokenized_slices

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a block of shingles stays in the CPU cache while all hash functions are applied to it.
CACHE_BLOCK_SHINGLES = 48 * 1024
SHINGLE_BATCH_SIZE = 1024 * 1024
PARITY_BITS_PER_SHINGLE = 4


class Banding(NamedTuple):
    """LSH banding parameters: two groups of ``halves`` half keys, each combining ``rows`` minhashes.

    Every pair of half keys, one from each group, forms the key of one hash table.
    """

    halves: int = 20
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no hash table."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2


def _combine_hashes(acc: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (acc ^ values) * GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def build_shingle_sets(
    words: pa.Array, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the count per text."""
    encoded = words.dictionary_encode()
    lookup = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Zero-pad each text so that one shorter than ``width`` gets a single shingle of only its own words.
    padded = np.insert(
        lookup[encoded.indices.to_numpy()], np.repeat(np.cumsum(word_counts), width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = _combine_hashes(hashes, padded[offset:][: len(hashes)])
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = sizes_to_offsets(word_counts + width).tolist()
    hashes = np.concatenate(
        [np.sort(hashes[pos : pos + size]) for pos, size in zip(starts, sizes.tolist())]
    )
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    distinct = find_run_starts(set_ids, hashes)
    return hashes[distinct], np.bincount(set_ids[distinct], minlength=len(sizes))


def compute_half_keys(
    shingles: np.ndarray, sizes: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of LSH half keys per set: the first group followed by the second."""
    seeds = (str(i).encode() for i in range(2 * banding.halves * banding.rows))
    multipliers = np.array(
        [xxh3_64_intdigest(seed) % 2**32 | 1 for seed in seeds], np.uint32
    )
    nonempty = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[sizes > 0])
    minhashes = np.zeros((len(multipliers), len(nonempty)), np.uint32)
    for block in slice_by_size(sizes[nonempty], CACHE_BLOCK_SHINGLES):
        values = shingles[offsets[block.start] : offsets[block.stop]].astype(
            np.uint32
        ) | np.uint32(1)
        starts = offsets[block] - offsets[block.start]
        for multiplier, minima in zip(multipliers, minhashes):
            np.minimum.reduceat(values * multiplier, starts, out=minima[block])
    keys = np.zeros((len(sizes), 2 * banding.halves), np.uint64)
    for minima in minhashes.reshape(banding.rows, 2 * banding.halves, -1):
        keys[nonempty] = _combine_hashes(keys[nonempty], minima.T)
    return keys.view(np.int64)


def _hash_sets(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
    )


def sketch_texts(
    docs: Iterable[pa.RecordBatch], word: str, width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's 128-bit hash (``set_key``), ``size`` and LSH ``halves``."""
    for batch, words, word_counts in iter_tokenized_slices(docs, word):
        shingles, sizes = build_shingle_sets(words, word_counts, width)
        half_keys = compute_half_keys(shingles, sizes, banding)
        yield (
            batch.append_column("set_key", _hash_sets(shingles, sizes))
            .append_column("size", pa.array(sizes))
            .append_column(
                "halves",
                to_list_array(half_keys.ravel(), [half_keys.shape[1]] * len(half_keys)),
            )
        )


def shingle_texts(
    docs: Iterable[pa.RecordBatch], word: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``set_key`` and the full set of ``shingles`` for each ``text``."""
    for _, words, word_counts in iter_tokenized_slices(docs, word):
        shingles, sizes = build_shingle_sets(words, word_counts, width)
        yield pa.record_batch(
            {
                "set_key": _hash_sets(shingles, sizes),
                "shingles": to_list_array(shingles.view(np.int64), sizes),
            }
        )


def _iter_set_slices(sets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in sets
        for rows in slice_by_size(batch["size"].to_numpy(), SHINGLE_BATCH_SIZE)
    )


def count_repeated_shingles(sets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``shingle`` that occurs in multiple sets of a batch slice, with its ``count`` in that slice."""
    for batch in _iter_set_slices(sets):
        shingles, counts = np.unique(
            batch["shingles"].flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch(
            {"shingle": shingles[counts > 1], "count": counts[counts > 1]}
        )


def select_rarest_shingles(
    sets: Iterable[pa.RecordBatch], common: Broadcast, percent: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``shingles`` with the ``rarest`` ones, for prefix filtering, and the mean frequency (``typical``).

    Any set that meets the similarity threshold must contain at least one of the ``rarest`` shingles.
    ``common`` holds sorted shingles, ending in a maximum-value sentinel, and their counts. Unlisted
    shingles have a count of 0.
    """
    common_shingles, counts = common.value
    for batch in _iter_set_slices(sets):
        shingles = batch["shingles"].flatten().to_numpy()
        sizes = batch["size"].to_numpy()
        indices = np.searchsorted(common_shingles, shingles)
        frequencies = np.where(common_shingles[indices] == shingles, counts[indices], 0)
        (set_ids, positions), prefix_lengths = (
            expand_runs(sizes),
            sizes * (100 - percent) // 100 + 1,
        )
        rarest = shingles[np.lexsort([frequencies, set_ids])][
            positions < prefix_lengths[set_ids]
        ]
        yield (
            batch.drop_columns("shingles")
            .append_column("rarest", to_list_array(rarest, prefix_lengths))
            .append_column(
                "typical", pa.array(np.bincount(set_ids, frequencies) / sizes)
            )
        )


def _parity_bitmaps(set_ids: np.ndarray, shingles: np.ndarray, sets: int) -> np.ndarray:
    """XOR-fold each set into a bitmap. Hamming distance is a lower bound on the symmetric difference size."""
    num_words = PARITY_BITS_PER_SHINGLE * len(shingles) // (64 * sets) + 1
    bit_indices = shingles % (64 * num_words)
    bitmaps = np.zeros((sets, num_words), np.int64)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        set_ids * num_words + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return bitmaps.view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity and return each ``node`` with a new ``root``.

    A pair is a candidate if it shares an LSH table key. It is skipped if it already shares a root or, in a
    two-block tile, if both sets are in the same block. The set with the highest ``precedence`` keeps its root.
    """
    tile = tile.sort_by(
        [("precedence", "descending"), ("node", "ascending")]
    ).combine_chunks()
    sizes, blocks, roots = (
        tile[name].to_numpy().copy() for name in ("size", "block", "root")
    )
    shingles = tile["shingles"].chunk(0).flatten().to_numpy()
    offsets = sizes_to_offsets(sizes)
    half_keys = tile["halves"].chunk(0).flatten().to_numpy().reshape(len(tile), 2, -1)
    bitmaps = _parity_bitmaps(
        np.repeat(np.arange(len(tile)), sizes), shingles, len(tile)
    )
    sets = np.split(shingles.view(np.uint64), offsets[1:-1])
    is_single_block = blocks.min() == blocks.max()
    first_root = roots[0]
    for i, shingle_set in enumerate(sets):
        is_eligible = (roots[i:] != roots[i]) & (
            is_single_block | (blocks[i:] != blocks[i])
        )
        candidates = i + np.flatnonzero(is_eligible)
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            (100 + percent) * distances
            <= (100 - percent) * (sizes[candidates] + sizes[i])
        ]
        for j in candidates[
            (half_keys[candidates] == half_keys[i]).any(axis=2).all(axis=1)
        ]:
            if roots[j] != roots[i]:
                num_shared = _intersection_size(shingle_set, sets[j])
                if 100 * num_shared >= percent * (sizes[i] + sizes[j] - num_shared):
                    roots[roots == roots[j]] = roots[i]
    roots[roots == roots[0]] = first_root
    return pa.table({"node": tile["node"], "root": roots}).filter(
        roots != tile["root"].to_numpy()
    )
