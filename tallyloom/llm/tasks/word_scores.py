"""Count character n-grams and use them to score words and spans for language identification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.tasks.batches import to_list_array, iter_text_slices, expand_runs
from tallyloom.llm.tasks.scripts import NUM_SCRIPTS, WordSegmenter, Words
from tallyloom.llm.tasks.viterbi import decode_best_spans

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
NUM_NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Fixed-point scale for log scores. Integer scores keep sums independent of summation order.
POINTS_PER_NAT = 256
# Maximum penalty that a single word can give a language that uses its script.
MAX_WORD_POINTS = 6 * POINTS_PER_NAT
BATCH_BYTES = 1024 * 1024
SCORES_AT_ONCE = 4 * BATCH_BYTES


@dataclass
class LanguageModel:
    """Per-language script usage (``uses``) and scores for observed hashed n-grams (``points``).

    Scores are stored in compressed sparse row (CSR) format: those of n-gram ``g`` are
    ``points[starts[g] : starts[g + 1]]``, with the matching language indices in ``owners``. All other scores
    are 0, so a language with few training texts takes little memory.
    """

    languages: list[str]
    starts: np.ndarray
    owners: np.ndarray
    points: np.ndarray
    uses: np.ndarray

    def _table_of(self, ngrams: np.ndarray) -> np.ndarray:
        rows, offsets = expand_runs(self.starts[ngrams + 1] - self.starts[ngrams])
        table = np.zeros((len(ngrams), len(self.languages)), np.int16)
        entries = self.starts[ngrams][rows] + offsets
        table[rows, self.owners[entries]] = self.points[entries]
        return table

    @cached_property
    def _whole_table(self) -> np.ndarray:
        return self._table_of(np.arange(NUM_NGRAM_BUCKETS))

    def points_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's score in each language. Small models cache the full dense table."""
        if NUM_NGRAM_BUCKETS * len(self.languages) <= SCORES_AT_ONCE:
            return self._whole_table.take(ngrams, axis=0)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return self._table_of(unique_ngrams).take(inverse, axis=0)


def _iter_ngram_hashes(spelling: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the hash of the n-gram ending at each character. N-grams never span two words."""
    hashes = np.zeros(len(spelling), np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes * (spelling != 0), 1) + spelling + np.uint32(length << 24)
        ) * GOLDEN_RATIO
        yield hashes >> (32 - NGRAM_HASH_BITS)


def count_features(docs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each ``feature`` per ``lang``. Features are n-gram buckets followed by per-script letter counts."""
    segmenter = WordSegmenter()
    for batch in docs:
        for lang in batch["lang"].unique():
            counts = np.zeros(NUM_NGRAM_BUCKETS + NUM_SCRIPTS, np.int64)
            for texts in iter_text_slices(
                [batch["text"].filter(pc.equal(batch["lang"], lang))], BATCH_BYTES
            ):
                words = segmenter.cut(texts)
                counts[NUM_NGRAM_BUCKETS:] += np.bincount(
                    words.script, words.letters, NUM_SCRIPTS
                ).astype(np.int64)
                for ngrams in _iter_ngram_hashes(words.spelling):
                    counts[:NUM_NGRAM_BUCKETS] += np.bincount(
                        ngrams, minlength=NUM_NGRAM_BUCKETS
                    )
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "n": counts[features],
                }
            )


def _score_words(
    model: LanguageModel, spelling: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the n-gram scores of the words beginning at ``starts``, one chunk of characters at a time."""
    totals = np.zeros((len(starts), len(model.languages)), np.int64)
    chunk_size = _max_chunk_size(model)
    padded = np.pad(spelling, (MAX_NGRAM_LENGTH, 0))
    for offset in range(0, len(spelling), chunk_size):
        ngram_hashes = _iter_ngram_hashes(
            padded[offset : offset + chunk_size + MAX_NGRAM_LENGTH]
        )
        char_scores = sum(
            model.points_of(hashes[MAX_NGRAM_LENGTH:]) for hashes in ngram_hashes
        )
        word_slice = slice(
            np.searchsorted(starts, offset, "right") - 1,
            np.searchsorted(starts, offset + chunk_size),
        )
        totals[word_slice] += np.add.reduceat(
            char_scores, np.maximum(starts[word_slice] - offset, 0), dtype=np.int32
        )
    return totals


def _max_chunk_size(model: LanguageModel) -> int:
    """Return the number of characters or words to score per chunk, capped to avoid 32-bit overflow."""
    return min(SCORES_AT_ONCE // len(model.languages) + 1, 2**18)


def compute_word_scores(
    model: LanguageModel, words: Words, word_slice: slice, penalty: int
) -> np.ndarray:
    """Return each language's score relative to the best language for the words in ``word_slice``.

    A language that does not use the word's script is penalized by more than the cost of switching away and
    back. A word in a script that no language uses scores 0 for every language.
    """
    starts = words.spelt_from[word_slice]
    scripts = words.script[word_slice]
    end = next(iter(words.spelt_from[word_slice.stop :]), None)
    is_known = model.uses.any(axis=1, keepdims=True)
    scores = (
        _score_words(model, words.spelling[starts[0] : end], starts - starts[0])
        * is_known[scripts]
    )
    is_candidate = (model.uses | ~is_known).take(scripts, axis=0)
    relative_scores = np.maximum(
        scores - (scores * is_candidate).max(axis=1, keepdims=True), -MAX_WORD_POINTS
    )
    return np.where(is_candidate, relative_scores, -2 * penalty - 1).astype(np.int32)


def _span_probabilities(
    score_chunks: Iterable[np.ndarray], starts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the probability of each span's label as a softmax over the span's summed word scores."""
    probabilities = np.zeros(len(starts))
    offset = 0
    carry = 0
    for scores in score_chunks:
        spans = slice(
            np.searchsorted(starts, offset, "right") - 1,
            np.searchsorted(starts, offset + len(scores)),
        )
        span_scores = np.add.reduceat(
            scores, np.maximum(starts[spans] - offset, 0), dtype=np.int64
        )
        span_scores[0] += carry * (starts[spans.start] < offset)
        odds = np.exp(
            (span_scores - span_scores.max(axis=1, keepdims=True)) / POINTS_PER_NAT
        )
        probabilities[spans] = odds[np.arange(len(odds)), labels[spans]] / odds.sum(
            axis=1
        )
        offset = offset + len(scores)
        carry = span_scores[-1]
    return probabilities


def _predict_languages(
    model: LanguageModel, words: Words, num_texts: int, penalty: int
) -> pa.StructArray:
    @lru_cache(maxsize=1)
    def score_chunk(offset: int) -> np.ndarray:
        return compute_word_scores(
            model, words, slice(offset, offset + offsets.step), penalty
        )

    offsets = range(0, len(words.text), _max_chunk_size(model))
    starts, labels = decode_best_spans(
        map(score_chunk, offsets), np.diff(words.text, prepend=-1) > 0, penalty
    )
    text_ids = words.text[starts]
    last_words = np.append(starts, len(words.text))[1:] - 1

    probabilities = _span_probabilities(map(score_chunk, offsets), starts, labels)
    known_script_letters = np.add.reduceat(
        words.letters * model.uses.any(axis=1)[words.script], starts
    )
    letter_counts, weighted_counts = np.zeros((2, num_texts, len(model.languages)))
    np.add.at(letter_counts, (text_ids, labels), np.add.reduceat(words.letters, starts))
    np.add.at(weighted_counts, (text_ids, labels), known_script_letters * probabilities)

    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    top_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    spans = pc.make_struct(
        words.start[starts],
        words.end[last_words],
        lang_names.take(labels),
        field_names=["start", "end", "lang"],
    )
    return pc.make_struct(
        lang_names.take(np.where(total_letters > 0, top_lang, len(model.languages))),
        weighted_counts[np.arange(num_texts), top_lang] / np.maximum(total_letters, 1),
        to_list_array(spans, np.bincount(text_ids, minlength=num_texts)),
        field_names=["lang_pred", "score", "spans"],
    )


def predict_language_batches(
    batches: Iterable[pa.Array], model: LanguageModel, penalty: int
) -> Iterator[pa.Array]:
    """Yield batches with the ``lang_pred``, ``score`` and ``spans`` of each text."""
    segmenter = WordSegmenter()
    for texts in iter_text_slices(
        batches, min(SCORES_AT_ONCE // len(model.languages) + 1, BATCH_BYTES)
    ):
        yield _predict_languages(model, segmenter.cut(texts), len(texts), penalty)
