"""SentencePiece encoding of whole texts, and of chunks processed independently of their neighbours.

The state at a chunk boundary identifies the piece containing the first character after the boundary:
``back`` is how far before the boundary it starts, and ``overlap`` is how much the two encodings overlap.

For a unigram model, the best encoding is the highest-scoring path, so chunks need no overlap. For a BPE
model, it is the unique path in which every adjacent pair of pieces re-encodes to the same pair. Chunks
therefore overlap by the whole boundary piece, and a transition between two states is valid only if
encoding the text from the first piece to the last produces exactly those two pieces at its ends.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.tasks.batches import to_list_array, slice_by_size, iter_text_slices

BATCH_BYTES = 1024 * 1024
# States are encoded as ``back * STATE_BASE + overlap``. The state at both ends of a document is 0.
STATE_BASE = 4_096
WORD_START = re.compile("(?<=[^▁])▁")
LAST_WORD_START = re.compile("(?s:.*)[^▁](?=▁)")
# Protobuf overrides to append to a serialised model: one disables normalisation, one sets the type to BPE.
NO_NORMALISER_PROTO = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
BPE_MODEL_TYPE_PROTO = bytes([0x12, 2, 0x18, 2])


class PieceModel:
    """SentencePiece wrapper. Chunk methods take a normalised ``body`` with ``before``/``after`` context."""

    def __init__(self, definition: bytes):
        self.whole = SentencePieceProcessor(model_proto=definition)
        self.part = SentencePieceProcessor(model_proto=definition + NO_NORMALISER_PROTO)
        bpe_model = SentencePieceProcessor(
            model_proto=definition + BPE_MODEL_TYPE_PROTO
        )
        self.is_bpe = (
            bpe_model.serialized_model_proto() == self.whole.serialized_model_proto()
        )
        if not self.whole.is_byte(self.whole.piece_to_id("<0x00>")):
            raise ValueError(
                "The model has no byte fallback, so its ids cannot be decoded to the text"
            )

    @cached_property
    def pieces(self) -> frozenset[str]:
        return frozenset(self.whole.id_to_piece(list(range(self.whole.vocab_size()))))

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def keeps_words_apart(self) -> bool:
        return not any(map(WORD_START.search, self.pieces))

    def split(self, text: str, size: int) -> Iterator[dict]:
        """Split a text into numbered chunks. ``size`` must be at least the length of the longest piece."""
        text = self.whole.normalize(text)
        for chunk_index, start in enumerate(range(0, len(text) or 1, size)):
            body = text[start : start + size]
            yield {
                "chunk": chunk_index,
                "before": text[max(start - self.longest, 0) : start],
                "body": body,
                "ends": self._ends(body),
                "after": text[start + size : start + size + self.longest],
            }

    def _ends(self, body: str) -> str:
        """Drop complete interior words from the body, since they add the same score to every path."""
        match = self.keeps_words_apart and WORD_START.search(body)
        return (
            body[: match.start()] + body[LAST_WORD_START.match(body).end() :]
            if match
            else body
        )

    def _states(self, text: str, boundary: int) -> set[tuple[int, int]]:
        """Return ``(back, overlap)`` for each piece that could contain the character at ``boundary``."""
        if boundary in (0, len(text)):
            return {(0, 0)}
        return {
            (boundary - start, (end - start) * self.is_bpe)
            for start in range(max(boundary + 1 - self.longest, 0), boundary + 1)
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self.pieces
        }

    def _width(self, piece_id: int) -> int:
        return (
            1 if self.part.is_byte(piece_id) else len(self.part.id_to_piece(piece_id))
        )

    def transitions(self, before: str, body: str, after: str) -> list[dict]:
        """Return a chunk's finite transfer matrix entries: the best ``score`` from ``entry`` to ``exit``.

        Of two paths, the one with the longer piece where they last differ has the higher ``precedence``.
        """
        text = before + body + after
        left = len(before)
        right = len(before) + len(body)
        entry_states = self._states(text, left)
        exit_states = self._states(text, right)
        paths = []
        for start in {left - back for back, _ in entry_states}:
            for end in {right - back + overlap for back, overlap in exit_states}:
                ids = self.part.encode(text[start:end])
                first_width = self._width(ids[0]) if self.is_bpe and before else 0
                last_width = self._width(ids[-1]) if self.is_bpe and after else 0
                entry_state, exit_state = (left - start, first_width), (
                    right - end + last_width,
                    last_width,
                )
                covers_boundary = not ids or start + self._width(ids[0]) > left
                if (
                    entry_state in entry_states
                    and exit_state in exit_states
                    and covers_boundary
                ):
                    states = [
                        back * STATE_BASE + overlap
                        for back, overlap in (entry_state, exit_state)
                    ]
                    widths = (
                        [] if self.is_bpe else list(map(self._width, reversed(ids)))
                    )
                    paths.append((widths, *states, sum(self.part.get_score(ids))))
        records = (
            dict(zip(("entry", "exit", "score"), path[1:])) for path in sorted(paths)
        )
        return [record | {"precedence": rank} for rank, record in enumerate(records)]

    def backtrace(
        self, before: str, body: str, after: str, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the token ids between two states. The exit boundary piece belongs to the next chunk."""
        back, overlap = divmod(exit_state, STATE_BASE)
        text = before + body + after
        end = len(before) + len(body) - back
        ids = self.part.encode_as_numpy(
            text[len(before) - entry_state // STATE_BASE : end + overlap]
        )
        return ids[: len(ids) - len(self.part.encode(text[end : end + overlap]))]


def encode_texts(batches: Iterable[pa.Array], definition: bytes) -> Iterator[pa.Array]:
    """Encode single-chunk texts as token ids."""
    model = SentencePieceProcessor(model_proto=definition)
    for texts in iter_text_slices(batches, BATCH_BYTES):
        ids = [model.encode_as_numpy(text) for text in texts.to_pylist()]
        yield to_list_array(np.concatenate(ids), list(map(len, ids)))


def decode_ids(batches: Iterable[pa.Array], definition: bytes) -> Iterator[pa.Array]:
    """Decode each list of token ids. Null lists and lists with null or out-of-range ids decode to null."""
    model = SentencePieceProcessor(model_proto=definition)

    def decode_row(ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        values = ids.to_numpy()
        all_in_vocab = (
            values.min(initial=0) >= 0 and values.max(initial=0) < model.vocab_size()
        )
        return model.decode(values) if all_in_vocab else None

    for id_lists in batches:
        for row_slice in slice_by_size(
            4 * id_lists.value_lengths().fill_null(0).to_numpy() + 1, BATCH_BYTES
        ):
            yield pa.array(
                [decode_row(ids.values) for ids in id_lists[row_slice]], pa.string()
            )


def split_documents(
    docs: Iterable[pa.RecordBatch], definition: bytes, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per chunk, with the document's other columns first."""
    model = None
    for batch in docs:
        model = model or PieceModel(definition)
        keys = batch.drop_columns("text")
        for row_index, text in enumerate(batch["text"]):
            chunks = pa.RecordBatch.from_pylist(
                list(model.split(text.as_py(), chunk_chars))
            )
            columns = [*keys.take([row_index] * len(chunks)).columns, *chunks.columns]
            yield pa.record_batch(
                columns, names=keys.schema.names + chunks.schema.names
            )


def map_chunks(
    batches: Iterable[tuple[pa.Array, ...]],
    definition: bytes,
    method: Callable,
    return_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Apply a ``PieceModel`` method to each row, passing the column values as arguments."""
    model = None
    for columns in batches:
        model = model or PieceModel(definition)
        for row in zip(*columns):
            yield pa.array(
                [method(model, *(value.as_py() for value in row))], return_type
            )
