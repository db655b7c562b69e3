"""Viterbi decoding of word labels with a constant penalty for switching labels."""

from collections.abc import Iterable

import numpy as np

LANE_WORDS = 128


def _compute_score_deficits(
    scores: np.ndarray, penalties: np.ndarray, initial: np.ndarray | int
) -> np.ndarray:
    """Return the score of the best path ending at each word and label, relative to the best path at that word.

    Words are split into lanes that are processed together, each from a guessed initial state. A lane is
    recomputed until its initial state matches the final state of the previous lane. The effect of the initial
    state fades within a few words, so two passes are usually enough.
    """
    num_words, num_labels = scores.shape
    padding = -num_words % LANE_WORDS
    scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, LANE_WORDS, num_labels)
        .transpose(1, 2, 0)
    )
    lower_bounds = -np.pad(penalties, (0, padding)).reshape(-1, LANE_WORDS).T
    deficits = np.empty(scores.shape, scores.dtype)
    lane_inputs = np.zeros(scores.shape[1:], scores.dtype)
    lane_inputs[:, 0], pending_lanes = initial, np.arange(scores.shape[2])
    while len(pending_lanes):
        deficit = lane_inputs[:, pending_lanes]
        steps = scores.take(pending_lanes, axis=2)
        for step, lower_bound in zip(steps, lower_bounds.take(pending_lanes, axis=1)):
            step += np.maximum(deficit, lower_bound)
            step -= step.max(axis=0)
            deficit = step
        deficits[:, :, pending_lanes] = steps
        pending_lanes = (
            np.flatnonzero((deficits[-1, :, :-1] != lane_inputs[:, 1:]).any(axis=0)) + 1
        )
        lane_inputs[:, 1:] = deficits[-1, :, :-1]
    return deficits.transpose(2, 0, 1).reshape(-1, num_labels)[:num_words]


def decode_best_spans(
    score_chunks: Iterable[np.ndarray], is_text_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and label of each span on the best paths through concatenated texts.

    ``score_chunks`` holds an integer score per word and label, and ``is_text_start`` marks each text's first
    word. Only each word's best label and span start are retained from a chunk, so memory does not scale with
    words times labels. Ties go to the path whose later spans are longer and have lower labels.
    """
    best_label, span_start = np.zeros((2, len(is_text_start)), np.int32)
    offset = last_deficits = last_label_starts = 0
    for scores in score_chunks:
        word_ids = np.arange(offset, offset := offset + len(scores), dtype=np.int32)
        deficits = _compute_score_deficits(
            scores,
            np.where(is_text_start[word_ids], 0, penalty).astype(scores.dtype),
            last_deficits,
        )
        prev_deficits = np.roll(deficits, 1, axis=0)
        prev_deficits[0] = last_deficits
        label_starts = (
            is_text_start[word_ids, None] | (prev_deficits < -penalty)
        ) * word_ids[:, None]
        label_starts[0] = np.maximum(label_starts[0], last_label_starts)
        label_starts = np.maximum.accumulate(label_starts)
        best_label[word_ids] = deficits.argmax(axis=1)
        span_start[word_ids] = label_starts[
            word_ids - word_ids[0], best_label[word_ids]
        ]
        last_deficits = deficits[-1].copy()
        last_label_starts = label_starts[-1].copy()
    label_at_start = np.full(len(is_text_start), -1, np.int32)
    span_ends = np.flatnonzero(np.roll(is_text_start, -1))
    while len(span_ends):
        starts = span_start[span_ends]
        label_at_start[starts] = best_label[span_ends]
        span_ends = starts[~is_text_start[starts]] - 1
    starts = np.flatnonzero(label_at_start >= 0)
    return starts, label_at_start[starts]
