"""Write a partition's WARC records to bundle files and read records back by index entry."""

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem

from tallyloom.llm.tasks.batches import slice_by_size, text_sizes
from tallyloom.llm.tasks.seekable import FrameReader, FrameWriter

BATCH_BYTES = 4 * 1024 * 1024
ENTRY_BATCH_SIZE = 10_000
BLANK_LINE = b"\r\n\r\n"
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Maps each column of a parsed record to its source WARC header field.
WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "page_id": "WARC-Page-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "original_id": "WARC-Refers-To",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(WARC_HEADER_FIELDS, pa.string()) | {"payload": pa.binary()}
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write(
    records: Iterator[dict],
    folder: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[dict]:
    for first_record in records:
        # Use a unique file name so a retried or speculative task cannot overwrite another attempt's output.
        (file_system, path), bundle_name = (
            _resolve_filesystem(folder),
            f"{uuid.uuid4().hex}.warc.zst",
        )
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as file:
            writer = FrameWriter(file, frame_bytes, level)
            for row in chain([first_record], records):
                entry = (
                    row["record_id"],
                    bundle_name,
                    *writer.add(row["record"]),
                    len(row["record"]),
                )
                yield dict(zip(INDEX_SCHEMA.names, entry))
                if file.tell() >= bundle_bytes:
                    break
            writer.finish()


def write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write the ``record`` column to new bundles in ``folder`` and yield batches of ``INDEX_SCHEMA`` entries."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(text_sizes(batch["record"]), BATCH_BYTES)
    )
    records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    entries = _write(records, folder, frame_bytes, bundle_bytes, level)
    while entry_batch := list(islice(entries, ENTRY_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(entry_batch, INDEX_SCHEMA)


def parse_record(record: bytes) -> dict:
    """Validate a record's length and digest and return its ``RECORD_SCHEMA`` columns. Revisits have no payload."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != BLANK_LINE
    ):
        raise ValueError("The index does not point at a whole WARC record")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body.removesuffix(BLANK_LINE).partition(BLANK_LINE)[2]
        if (
            fields["WARC-Payload-Digest"]
            != f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
        ):
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not have its digest"
            )
    return {
        column: fields.get(field) for column, field in WARC_HEADER_FIELDS.items()
    } | {"payload": payload}


def read_indexed_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the record for each index entry. Entries are expected to be sorted by bundle and frame."""
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_file(f"{path}/{bundle_name}") as file:
            reader, records, buffered_bytes = FrameReader(file), [], 0
            for entry in bundle_entries:
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
                records.append(
                    parse_record(
                        reader.read(entry["frame"], entry["offset"], entry["length"])
                    )
                )
                buffered_bytes += entry["length"]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
