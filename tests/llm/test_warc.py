"""Test that archives round-trip exactly and that other tools can read them as standard WARC and Zstandard."""

import hashlib
import re
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tallyloom.llm.queries import warc_round_trip
from tallyloom.llm.tasks.seekable import FrameReader
from tallyloom.llm.warc import read_archive, read_index, resolve_revisits, write_archive
from tallyloom.session import create_constant_table
from tests.helpers import rows, run_sql
from tests.llm.samples import generate_text, with_clashing_columns

# These pages are synthetic test data. Some mimic WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.example/é b\r\nWARC-Type: revisit", "<p>漢字 😀\x00</p>"),
    (4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://a.example/5", generate_text(1, 100_000)),
    (6, "http://a.example/6", "twice"),
    (6, "http://a.example/6", "twice"),
    (7, "http://a.example/7", "twice"),
    (None, "http://a.example/8", "twice"),
    (None, "http://a.example/9", "alone"),
    *((200 - i, "http://hot.example/", "common") for i in range(100)),
]


def make_pages_df(spark, pages):
    return create_constant_table(
        spark, pages, "page_id bigint, url string, html string"
    )


def digest(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def expected_records(pages) -> Counter:
    first_page_ids, expected = {}, Counter()
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        expected[page_id, len(payload), digest(payload), *type_and_ref] += 1
    return expected


def test_sample_pages_round_trip(spark, data_dir):
    pages = zip(
        *run_sql(data_dir / "sf0.01", "SELECT page_id, url, html FROM pages")
        .to_pydict()
        .values()
    )
    assert Counter(
        rows(warc_round_trip(spark, str(data_dir / "sf0.01")))
    ) == expected_records(pages)


def test_edge_case_pages_round_trip(either_session, source):
    with_clashing_columns(make_pages_df(either_session, EDGE_CASE_PAGES)).write.parquet(
        f"{source}/pages.parquet"
    )
    assert Counter(rows(warc_round_trip(either_session, source))) == expected_records(
        EDGE_CASE_PAGES
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive é")
    write_archive(
        make_pages_df(spark, EDGE_CASE_PAGES), archive_dir, min_revisit_bytes=6
    )
    actual = rows(
        resolve_revisits(read_archive(spark, archive_dir)),
        "page_id payload refers_to url",
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert Counter(row[2] for row in actual) == {None: 11, 101: 99}
    assert {"about:blank", "http://a.example/é%20b%0D%0AWARC-Type:%20revisit"} < {
        row[3] for row in actual
    }


def test_bundles_decompress_to_standard_warc(spark, output):
    pages_df = make_pages_df(spark, EDGE_CASE_PAGES).coalesce(1)
    write_archive(
        pages_df,
        output,
        date=datetime(2025, 1, 2, tzinfo=UTC),
        frame_bytes=4_000,
        bundle_bytes=5_000,
    )
    bundles = list(Path(output, "bundles").iterdir())
    type_counts = Counter()
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            size = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(remaining[:size])}"
            assert fields["WARC-Date"] == "2025-01-02T00:00:00Z"
            assert re.fullmatch(
                r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
            )
            type_counts[fields["WARC-Type"], "WARC-Profile" in fields] += 1
            remaining = remaining[size + 4 :]
    assert len(bundles) > 1 and type_counts == {
        ("response", False): 7,
        ("revisit", True): 103,
    }
    assert len(set(rows(read_index(spark, output), "record_id"))) == len(
        EDGE_CASE_PAGES
    )


def test_reads_only_requested_frame_and_detects_corruption(spark, output):
    pages = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id))
        for page_id in range(30)
    ]
    write_archive(make_pages_df(spark, pages).coalesce(1), output, frame_bytes=5_000)
    (bundle,) = Path(output, "bundles").iterdir()
    # Zero out all frames but one, and add a partial file like the one a failed task would leave.
    content = bundle.read_bytes()
    *_, start, end, footer = FrameReader(pa.BufferReader(content)).starts
    bundle.write_bytes(
        bytes(start) + content[start:end] + bytes(footer - end) + content[footer:]
    )
    bundle.with_name("lost.warc.zst").write_bytes(content[:100])
    index_df = read_index(spark, output)
    intact_frame_df = index_df.filter(
        index_df.frame == max(rows(index_df, "frame"))[0] - 1
    )
    actual = rows(read_archive(spark, output, intact_frame_df), "page_id payload")
    assert len(actual) > 1 and all(
        payload.decode() == generate_text(page_id) for page_id, payload in actual
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, output).collect()
