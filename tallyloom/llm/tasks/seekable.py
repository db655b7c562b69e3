"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from tallyloom.llm.tasks.batches import sizes_to_offsets

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
UINT32_PAIR_FORMAT = "<II"
# Footer fields: frame count, flags and magic number.
FOOTER_FORMAT = "<IBI"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self.file, self.frame_bytes = file, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.pending, self.table = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        if len(self.pending) + len(record) > self.frame_bytes:
            self._end_frame()
        self.pending += record
        return len(self.table), len(self.pending) - len(record)

    def _end_frame(self) -> None:
        if self.pending:
            frame = self.compressor.compress(self.pending)
            self.file.write(frame)
            self.table.append(
                struct.pack(UINT32_PAIR_FORMAT, len(frame), len(self.pending))
            )
            self.pending.clear()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self.table) + struct.pack(
            FOOTER_FORMAT, len(self.table), 0, SEEKABLE_MAGIC
        )
        self.file.write(
            struct.pack(UINT32_PAIR_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )


class FrameReader:
    """Reads records via the seek table, decompressing frames on demand and caching the most recent one."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(FOOTER_BYTES, table_end)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        num_fields = 3 if flags & CHECKSUM_FLAG else 2
        seek_table = file.read_at(
            4 * num_fields * num_frames, table_end - 4 * num_fields * num_frames
        )
        self.file = file
        self.starts = sizes_to_offsets(
            np.frombuffer(seek_table, "<u4")[::num_fields]
        ).tolist()
        self.decompressor = zstandard.ZstdDecompressor()
        self.frame, self.content = None, b""

    def read(self, frame_index: int, offset: int, length: int) -> bytes:
        """Read the record at the frame index and offset returned by ``FrameWriter.add``."""
        if frame_index != self.frame:
            start, end = self.starts[frame_index : frame_index + 2]
            self.content = self.decompressor.decompress(
                self.file.read_at(end - start, start)
            )
            self.frame = frame_index
        return self.content[offset : offset + length]
