"""Per-group term counts, with each tile stored as a k²-tree (Brisaboa, Ladra and Navarro, 2009)."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.tasks.batches import to_list_array, find_run_starts
from tallyloom.llm.tasks.terms import iter_tokenized_slices

# A tree covers a square matrix with 2 ** LEVELS rows and columns. Padding a tile costs four bits per level.
LEVELS = 20
PAIR_BATCH_SIZE = 16 * 1024
MAX_BUFFERED_CELLS = 1_000_000
CELL_KEY_COLUMNS = ["lang", "source", "term"]


def _count_slice_terms(
    batch: pa.RecordBatch, words: pa.Array, word_counts: np.ndarray
) -> pa.Table:
    langs, sources, terms = (
        values.dictionary_encode() for values in (batch["lang"], batch["source"], words)
    )
    group_keys = (
        langs.indices.to_numpy().astype(np.int64) * len(batch)
        + sources.indices.to_numpy()
    )
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    row_ids = np.repeat(np.arange(len(batch)), word_counts)
    cell_keys = (
        terms.indices.to_numpy().astype(np.int64) * len(first_rows) + group_ids[row_ids]
    )
    cell_row_keys, counts = np.unique(
        cell_keys * len(batch) + row_ids, return_counts=True
    )
    starts = find_run_starts(cell_row_keys // len(batch))
    term_ids, group_ids = np.divmod(
        cell_row_keys[starts] // len(batch), len(first_rows)
    )
    return pa.table(
        {
            "lang": batch["lang"].take(first_rows[group_ids]),
            "source": batch["source"].take(first_rows[group_ids]),
            "term": terms.dictionary.take(term_ids).cast(pa.binary()),
            "count": np.add.reduceat(counts, starts),
            "docs": np.diff(starts, append=len(counts)),
        }
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_cell = pa.concat_tables(partial_counts).group_by(
        CELL_KEY_COLUMNS, use_threads=False
    )
    totals = by_cell.aggregate([("count", "sum"), ("docs", "sum")])
    return totals.rename_columns(partial_counts[0].column_names).to_batches()


def count_terms(docs: Iterable[pa.RecordBatch], word: str) -> Iterator[pa.RecordBatch]:
    """Yield partial term frequencies (``count``) and document frequencies (``docs``) by lang and source."""
    buffered = []
    for batch, words, word_counts in iter_tokenized_slices(docs, word):
        buffered.append(_count_slice_terms(batch, words, word_counts))
        if sum(map(len, buffered)) > MAX_BUFFERED_CELLS:
            yield from _merge_partial_counts(buffered)
            buffered = []
    if buffered:
        yield from _merge_partial_counts(buffered)


def build_tree(cells: pa.Table) -> pa.Table:
    """Encode a tile's nonzero cells (``row``, ``column``, ``share``) as a tree in a single-row table.

    ``bits`` holds four bits per node, in level order, marking the non-empty quadrants. ``leaves`` holds the
    shares in leaf order. ``sources`` and ``zeros`` have one entry per matrix row: its source, and the share
    assigned to terms missing from that source.
    """
    _, first_cells, rows = np.unique(
        cells["row"].to_numpy(), return_index=True, return_inverse=True
    )
    columns = cells["column"].to_numpy().astype(np.int64)
    z_codes = sum(
        (2 * (rows >> level & 1) + (columns >> level & 1)) << 2 * level
        for level in range(LEVELS)
    )
    order, level_masks = np.argsort(z_codes), []
    z_codes = z_codes[order]
    for _ in range(LEVELS):
        sibling_starts = find_run_starts(z_codes >> 2)
        level_masks.append(
            np.bitwise_or.reduceat(1 << (z_codes & 3), sibling_starts).astype(np.uint8)
        )
        z_codes = z_codes[sibling_starts] >> 2
    bits = np.unpackbits(
        np.concatenate(level_masks[::-1])[:, None], axis=1, count=4, bitorder="little"
    )
    list_columns = {
        "leaves": cells["share"].take(order),
        "sources": cells["source"].take(first_cells),
        "zeros": cells["zero"].take(first_cells),
    }
    tile = cells.select(["lang", "strip", "band", "bands"]).slice(0, 1)
    for name, values in list_columns.items():
        tile = tile.append_column(
            name, to_list_array(values.combine_chunks(), [len(values)])
        )
    return tile.append_column("bits", pa.array([np.packbits(bits).tobytes()]))


class Tree(NamedTuple):
    """A tree decoded for traversal. ``children[node, row_half, column_half]`` is 0 for an empty quadrant."""

    children: np.ndarray
    # Indexed by node id; only the trailing entries (the leaves) are meaningful.
    shares: np.ndarray
    zeros: np.ndarray
    sources: pa.Array

    @classmethod
    def of(cls, tiles: pa.Table, row_index: int) -> "Tree":
        """Decode one row of ``build_tree`` output. The ``n``-th set bit corresponds to node ``n``."""
        bits = np.unpackbits(np.frombuffer(tiles["bits"][row_index].as_py(), np.uint8))
        ranks = np.cumsum(bits, dtype=np.int32)
        leaves, zeros, sources = (
            tiles[name][row_index].values for name in ("leaves", "zeros", "sources")
        )
        shares = np.pad(leaves.to_numpy(), (ranks[-1] + 1 - len(leaves), 0))
        return cls((ranks * bits).reshape(-1, 2, 2), shares, zeros.to_numpy(), sources)


def iter_shared_leaves(left: Tree, right: Tree) -> Iterator[np.ndarray]:
    """Yield batches of the two node ids and two row indices for each pair of nonzero cells sharing a column.

    Both trees are traversed together, pruning a pair of quadrants as soon as either is empty. In a
    self-join, each pair of distinct rows is considered only once.
    """
    stack = [(0, np.zeros((4, 1), np.int32))]
    while stack:
        level, pairs = stack.pop()
        if level == LEVELS:
            yield pairs
            continue
        l_children = left.children[pairs[0]]
        r_children = right.children[pairs[1]]
        child_pairs = []
        for l_half, r_half, col in np.ndindex(2, 2, 2):
            both = np.flatnonzero(
                (l_children[:, l_half, col] > 0) & (r_children[:, r_half, col] > 0)
            )
            rows = 2 * pairs[2, both] + l_half, 2 * pairs[3, both] + r_half
            child_pairs.append(
                np.stack(
                    [
                        l_children[both, l_half, col],
                        r_children[both, r_half, col],
                        *rows,
                    ]
                )
            )
        pairs = np.hstack(child_pairs)
        if left is right:
            pairs = pairs[:, pairs[2] + (level + 1 == LEVELS) <= pairs[3]]
        starts = range(0, pairs.shape[1], PAIR_BATCH_SIZE)
        stack += (
            (level + 1, pairs[:, start : start + PAIR_BATCH_SIZE]) for start in starts
        )


def _term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compute_pair_corrections(tiles: pa.Table) -> pa.Table:
    """Compute the shared-term divergence correction for each ``source`` and ``item`` pair across two tiles.

    Each shared term was already scored for both sides as if the other side lacked it. The correction
    replaces those contributions with the actual one.
    """
    left = Tree.of(tiles, 0)
    right = Tree.of(tiles, 1) if len(tiles) > 1 else left
    totals = np.zeros((len(left.zeros), len(right.zeros)), np.int64)
    if len(tiles) > 1 or tiles["low"][0] == tiles["high"][0]:
        for l_nodes, r_nodes, l_rows, r_rows in iter_shared_leaves(left, right):
            p = left.shares[l_nodes]
            q = right.shares[r_nodes]
            p0 = left.zeros[l_rows]
            q0 = right.zeros[r_rows]
            delta = (
                _term_divergence(p, q)
                - _term_divergence(p, q0)
                - _term_divergence(p0, q)
                + _term_divergence(p0, q0)
            )
            np.add.at(totals.ravel(), l_rows * totals.shape[1] + r_rows, delta)
    l_rows, r_rows = np.nonzero(totals)
    keys = {"source": left.sources.take(l_rows), "item": right.sources.take(r_rows)}
    return pa.table(
        {
            "lang": pa.repeat(tiles["lang"][0], len(l_rows)),
            **keys,
            "value": totals[l_rows, r_rows],
        }
    )
