"""Convert texts to bags of words over a vocabulary, and score them against a block of search items."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tallyloom.llm.tasks.batches import (
    to_list_array,
    find_run_starts,
    slice_by_size,
    expand_runs,
)
from tallyloom.llm.tasks.terms import iter_tokenized_slices

# Approximate number of scores and score updates held in memory at a time.
SCORES_AT_ONCE = 512 * 1024


class InvertedItemIndex(NamedTuple):
    """Each term's weight and posting list of search items: ``items[starts[term] : starts[term + 1]]``."""

    weights: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def texts_to_bags(
    docs: Iterable[pa.RecordBatch], word: str, vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its token count ``n``, sorted in-vocabulary ``terms`` and term frequencies ``tf``."""
    vocab_size = max(len(vocabulary.value), 1)
    for rows, tokens, token_counts in iter_tokenized_slices(docs, word):
        terms = pc.index_in(tokens, vocabulary.value).fill_null(-1).to_numpy()
        doc_term_keys = (
            np.repeat(np.arange(len(token_counts)) * vocab_size, token_counts) + terms
        )[terms >= 0]
        doc_term_keys, frequencies = np.unique(doc_term_keys, return_counts=True)
        bag_sizes = np.bincount(
            doc_term_keys // vocab_size, minlength=len(token_counts)
        )
        yield (
            rows.append_column("n", pa.array(token_counts))
            .append_column(
                "terms",
                to_list_array((doc_term_keys % vocab_size).astype(np.int32), bag_sizes),
            )
            .append_column("tf", to_list_array(frequencies.astype(np.int32), bag_sizes))
        )


def _score_classes(
    classes: pa.RecordBatch, index: InvertedItemIndex, saturation: int
) -> np.ndarray:
    """Return a matrix of BM25 scores with one row per document class and one column per item."""
    class_idx = pc.list_parent_indices(classes["terms"]).to_numpy()
    terms = classes["terms"].flatten().to_numpy()
    tf = classes["tf"].flatten().to_numpy().astype(np.int64)
    term_scores = index.weights[terms] * (
        10**9 * tf // (1_000 * tf + saturation * classes["m"].to_numpy()[class_idx])
    )
    posting, offset = expand_runs(index.starts[terms + 1] - index.starts[terms])
    scores = np.zeros((len(classes), len(index.item_ids)), np.int64)
    flat_idx = (class_idx * scores.shape[1])[posting] + index.items[
        index.starts[terms][posting] + offset
    ]
    np.add.at(scores.ravel(), flat_idx, term_scores[posting])
    return scores


def _keep_top_k(candidates: pa.Table, k: int, thresholds: np.ndarray) -> pa.Table:
    """Return each item's top ``k`` classes by score, then first member. Updates ``thresholds`` in place."""
    candidates = candidates.sort_by(
        [("item", "ascending"), ("score", "descending"), ("first", "ascending")]
    )
    items = candidates["item"].to_numpy()
    scores = candidates["score"].to_numpy()
    _, ranks = expand_runs(np.diff(find_run_starts(items), append=len(items)))
    thresholds[items[ranks == k - 1]] = scores[ranks == k - 1]
    return candidates.filter(ranks < k)


def find_top_k_classes(
    classes: Iterable[pa.RecordBatch], block: Broadcast, k: int, saturation: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top ``k`` classes in this partition, which contain its local top ``k`` documents."""
    index = InvertedItemIndex(*block.value)
    candidates = []
    thresholds = np.ones(len(index.item_ids), np.int64)
    fan_out = np.diff(index.starts)
    for batch in classes:
        class_idx = pc.list_parent_indices(batch["terms"]).to_numpy()
        terms = batch["terms"].flatten().to_numpy()
        update_counts = np.bincount(class_idx, fan_out[terms], len(batch)).astype(
            np.int64
        )
        for rows in slice_by_size(update_counts + len(thresholds), SCORES_AT_ONCE):
            scores = _score_classes(batch[rows], index, saturation)
            row, item = np.nonzero(scores >= thresholds)
            members = batch["members"][rows].take(row)
            matches = {
                "item": item,
                "score": scores[row, item],
                "first": pc.list_element(members, 0),
            }
            candidates.append(pa.table(matches | {"members": members}))
            if sum(map(len, candidates)) > 2 * k * len(thresholds):
                candidates = [_keep_top_k(pa.concat_tables(candidates), k, thresholds)]
    if candidates:
        matches = _keep_top_k(pa.concat_tables(candidates), k, thresholds)
        item_ids = index.item_ids.take(matches["item"])
        yield from matches.select(["score", "members"]).add_column(
            0, "item_id", item_ids
        ).to_batches()
