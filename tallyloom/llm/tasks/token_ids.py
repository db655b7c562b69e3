"""Encode texts as token ids and split them into chunks that fit the maximum sequence length."""

import os
from array import array
from collections.abc import Iterable, Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.tasks.batches import (
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    text_sizes,
    expand_runs,
)

BATCH_BYTES = 4 * 1024 * 1024
# The tokenizer uses about 100 times its input size in memory, and is fastest on short lines.
BYTES_PER_CALL = 16 * 1024
WORDS_PER_LINE = 256
REMEMBERED_BYTES = 10 * 1024 * 1024
ID_TYPE = np.dtype("<u4")


def _byte_lookup_table(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _texts_to_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class WordEncoder:
    """Produces the same ids as the wrapped tokenizer, but caches them per word to avoid re-encoding.

    A byte-level tokenizer never merges across the start of a run of spaces, or between a letter and a
    following period or comma, so texts are split at those points. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = self._splits_at_words()
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.ends_space = _byte_lookup_table(
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        )
        self.letters = _byte_lookup_table(ascii_letters.encode())
        # In a byte-level vocabulary, each character represents one byte.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self.widths = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def _splits_at_words(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        model = self.tokenizer.model
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                [token.value for token in model.tokenize(byte)] == [byte]
                for byte in ByteLevel.alphabet()
            )
            and not getattr(model, "continuing_subword_prefix", None)
            and not any(
                token.rstrip or token.single_word or set(token.content) & set(" .,")
                for token in added_tokens
            )
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where ``data`` can be split without changing its token ids."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self.by_words:
            spaces = np.flatnonzero(data == ord(" "))
            punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            is_safe[spaces] = ~self.ends_space[data[spaces - 1]]
            is_safe[punctuation] = self.letters[data[punctuation - 1]]
        return is_safe

    def _ask(self, texts: pa.Array) -> pa.Array:
        ids = []
        for row_slice in slice_by_size(text_sizes(texts), BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids += (array("I", encoding.ids) for encoding in encodings)
        return to_list_array(
            np.frombuffer(b"".join(ids), np.uint32), list(map(len, ids))
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words by joining them into lines, then splitting the ids by token byte length."""
        if not self.by_words:
            return self._ask(words)
        data, offsets = _texts_to_bytes(words)
        is_line_boundary = ~self._safe_cuts(data)[offsets]
        is_line_boundary[::WORDS_PER_LINE] = True
        ids = self._ask(_bytes_to_texts(data, offsets[is_line_boundary])).flatten()
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(sizes_to_offsets(self.widths[ids.to_numpy()]), offsets)
            ),
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, from the cache where possible. New words are cached up to the size limit."""
        word_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self.ids, self._encode_new(new_words)])
        if self.words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, offsets = _texts_to_bytes(texts.fill_null("").cast(pa.large_string()))
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _bytes_to_texts(data, word_offsets).dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )


def encode_and_split_documents(
    docs: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    max_length: int,
    end_id: int,
    cuts: dict[int, list[int]],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append ``end_id``, and split it into ``max_length`` chunks plus a remainder.

    ``cuts`` maps a chunk length to the lengths of the parts it is further split into.
    """
    parts_by_length = pa.array(
        [cuts.get(length, [length]) for length in range(max_length + 1)]
    )
    # Workers keep broadcast values between tasks, so storing the encoder here preserves its word cache.
    if "encoder" not in tokenizer.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = WordEncoder(tokenizer.value["definition"])
    for batch in docs:
        for row_slice in slice_by_size(text_sizes(batch["text"]), BATCH_BYTES):
            ids, token_counts = tokenizer.value["encoder"].encode(
                batch["text"][row_slice]
            )
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                ID_TYPE, copy=False
            )
            doc_lengths = token_counts.astype(np.int64) + 1
            doc_idx, chunk_idx = expand_runs(-(-doc_lengths // max_length))
            parts = parts_by_length.take(
                np.minimum(doc_lengths[doc_idx] - chunk_idx * max_length, max_length)
            )
            doc_idx = np.repeat(doc_idx, parts.value_lengths())
            lengths = parts.flatten().to_numpy()
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "start": sizes_to_offsets(lengths)[:-1]
                    - sizes_to_offsets(doc_lengths)[doc_idx],
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_idx), buffers
                    ).cast(pa.binary()),
                    "doc_tokens": doc_lengths[doc_idx],
                }
            )
