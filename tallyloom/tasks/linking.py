"""Find the connected components within each chunk of edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyloom.tasks.chunks import iter_chunks


def find_connected_components(
    left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Label each node from 0 to ``size - 1`` with the lowest node in its connected component."""
    root = np.arange(size)
    while not np.array_equal(root[left], root[right]):
        edge_roots = np.stack([root[left], root[right]])
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def elect_leaders(
    edges: Iterable[pa.RecordBatch], seed: int, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in each chunk of edges to the node with the lowest hash in its component.

    A node's hash (``lot``) depends only on its id and the seed, so it is consistent across chunks.
    """
    for chunk in iter_chunks(edges, chunk_rows):
        endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
        positions, nodes = pd.factorize(endpoints)
        hashes = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
            np.int64
        )
        hash_order = np.argsort(hashes)
        left, right = np.split(np.argsort(hash_order)[positions], 2)
        leaders = hash_order[find_connected_components(left, right, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes[hash_order],
                "leader": nodes[leaders],
                "lot": hashes[leaders],
            }
        )
