"""Concatenate lines into text chunks, and scan JSON chunks for nesting depth and split points."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEPTH_DELTA_BY_BYTE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
COMMA_AND_KEY = re.compile(rb',\s*+"(?:[^"\\]++|\\.)*+"\s*+:', re.DOTALL)


def concat_lines_into_chunks(
    lines: Iterable[pa.RecordBatch], separator: bytes, size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each ``split`` into chunks of about ``size`` bytes.

    Every chunk but a document's first begins with the separator. A split is identified by its offset and its
    line count can barely exceed its byte count, so chunk ids increase through the file.
    """
    current_split, chunk_id = None, 0
    for batch in filter(len, lines):
        sizes = pc.binary_length(batch["line"]).to_numpy().astype(np.int64) + 1
        chunk_keys = np.stack(
            [batch["_document"], batch["split"], (np.cumsum(sizes) - sizes) // size]
        )
        starts = np.flatnonzero(
            np.append(True, (chunk_keys[:, 1:] != chunk_keys[:, :-1]).any(axis=0))
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(batch)], batch["line"]), separator
        )
        chunks = []
        for split_key, text in zip(
            chunk_keys[:2, starts].T.tolist(), joined.to_pylist()
        ):
            current_split, chunk_id = split_key, (
                chunk_id + 1 if split_key == current_split else 2 * split_key[1]
            )
            chunks.append(
                {
                    "_document": split_key[0],
                    "_piece": chunk_id,
                    "text": separator + text if chunk_id else text,
                }
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _scan_quote_parity(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's bytes and, for each byte, whether the count of unescaped quotes so far is odd."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    return data, np.logical_xor.accumulate(data == ord('"'))


def compute_nesting_change(text: bytes) -> dict:
    """Return whether a chunk ``flips`` the in-string state, and its depth change for either initial state."""
    data, quote_parity = _scan_quote_parity(text)
    depth_deltas = DEPTH_DELTA_BY_BYTE[data]
    return {
        "flips": int(quote_parity[-1:].any()),
        "from_outside": int(depth_deltas[~quote_parity].sum()),
        "from_inside": int(depth_deltas[quote_parity].sum()),
    }


def _find_commas_at_depth(
    text: bytes, in_string: bool, relative_depth: int
) -> Iterator[int]:
    """Return the offsets of commas outside strings at ``relative_depth`` from the start of the text."""
    data, quote_parity = _scan_quote_parity(text)
    is_outside_string = quote_parity == in_string
    is_at_depth = (
        np.cumsum(DEPTH_DELTA_BY_BYTE[data] * is_outside_string) == relative_depth
    )
    return map(
        int, np.flatnonzero((data == ord(",")) & is_outside_string & is_at_depth)
    )


def find_first_top_level_comma(text: bytes, in_string: bool, depth: int) -> int | None:
    """Return the offset of the first comma that separates two elements of the outermost array or object."""
    return next(_find_commas_at_depth(text, in_string, 1 - depth), None)


def find_first_split_point(
    text: bytes, in_string: bool, depth: int, within_members: bool
) -> dict:
    """Return a chunk's split offset as ``_cut``, preferring its first top-level comma.

    If there is none and ``within_members`` is set, look one level deeper and set ``_is_inner``. An inner
    split is only made before a key, so only within an object.
    """
    if (
        offset := find_first_top_level_comma(text, in_string, depth)
    ) is not None or not within_members:
        return {"_cut": offset, "_is_inner": False}
    key_commas = (
        comma
        for comma in _find_commas_at_depth(text, in_string, 2 - depth)
        if COMMA_AND_KEY.match(text, comma)
    )
    return {"_cut": next(key_commas, None), "_is_inner": True}
