"""Vectorized word tokenization that avoids creating a Python object per word."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyloom.llm.tasks.batches import sizes_to_offsets, slice_by_size, text_sizes

BATCH_BYTES = 2 * 1024 * 1024
SPACE_BYTE = ord(" ")


def build_normalization_table(word: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes not matching the ``word`` regex to spaces.

    The pattern is applied to UTF-8 byte by byte, so it must exclude only ASCII characters.
    """
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(
        byte.lower() if re.fullmatch(word.encode(), byte) else b" "
        for byte in all_bytes
    )


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all words and the word count per text. ``texts`` must be binary and non-null."""
    data = np.frombuffer(
        b" ".join([b"", *texts.to_pylist()]).translate(translation_table), np.uint8
    )
    is_word_byte = data != SPACE_BYTE
    boundaries = np.flatnonzero(np.diff(is_word_byte, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[is_word_byte]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words, np.diff(np.searchsorted(starts, sizes_to_offsets(text_sizes(texts))))


def iter_tokenized_slices(
    docs: Iterable[pa.RecordBatch], word: str
) -> Iterator[tuple[pa.RecordBatch, pa.LargeBinaryArray, np.ndarray]]:
    """Yield ``(rows without text, words, word counts)`` for each slice of about ``BATCH_BYTES`` of text."""
    translation_table = build_normalization_table(word)
    for batch in docs:
        for row_slice in slice_by_size(text_sizes(batch["text"]), BATCH_BYTES):
            yield batch[row_slice].drop_columns("text"), *split_words(
                batch["text"][row_slice], translation_table
            )
