"""SimHash fingerprints computed from the word shingles of a text."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_digest

SEED = 42
FINGERPRINT_BITS = 64
# Long texts are tokenized in chunks of this many bytes, extended to the next word boundary.
CHUNK_BYTES = 32 * 1024
CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles ending in each chunk. A non-empty text under ``width`` words is a single shingle."""
    words, is_short = [], True
    for chunk in CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - width + 1, 0) :] + chunk[0].lower().split()
        if len(words) >= width:
            is_short = False
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if is_short and words:
        yield [b" ".join(words)]


def compute_simhash(text: bytes, width: int) -> int:
    """Return the signed SimHash of a UTF-8 text: the bits set in more than half of its shingle hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, width):
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        hash_bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
        # Summing in 16 bits is much faster than in 64, and a chunk has too few words to overflow.
        bit_counts += hash_bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint_texts(
    docs: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column, which must be binary and non-null, with its SimHash ``fingerprint``."""
    for batch in docs:
        fingerprints = pa.array(
            [compute_simhash(text.as_py(), width) for text in batch["text"]], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)
