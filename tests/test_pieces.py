"""Check that parsing a large CSV or JSON document in parallel chunks matches parsing it whole.

The malformed documents are synthetic test data.
"""

import csv
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tallyloom.plans import sites, survival
from tallyloom.session import CHUNK_BYTES_CONF, create_constant_table
from tallyloom.sources.csv_files import parse_csv_records, scan_csv
from tallyloom.sources.json_documents import (
    explode_json_array,
    flatten_keyed_json,
    parse_sectioned_json,
)
from tallyloom.sources.json_runs import split_json_segments
from tallyloom.sources.tables import read_saved_files
from tallyloom.tasks.pieces import (
    find_first_split_point,
    find_first_top_level_comma,
    compute_nesting_change,
)
from tests.helpers import rows, override_spark_conf

TINY_CHUNKS_CONF = {CHUNK_BYTES_CONF: "2"}
SMALL_SPLITS_CONF = {
    CHUNK_BYTES_CONF: "2000",
    "spark.sql.files.maxPartitionBytes": "20000",
}
SPECIAL_CHAR_STRINGS = st.text('a,"\\[]{}é', max_size=5)
JSON_VALUES = st.recursive(
    SPECIAL_CHAR_STRINGS | st.integers(),
    lambda inner: st.lists(inner) | st.dictionaries(SPECIAL_CHAR_STRINGS, inner),
)
VALID_ELEMENTS = '{"id": "a,\\"]"}, [1, [2, 3]], "\\\\", {"id": "中, 😀", "x": {"id": ",", "y": [",", "}"]}}, null, 7'
ARRAY_PAYLOADS = [
    f"[{VALID_ELEMENTS}]",
    f" \n[{VALID_ELEMENTS} ]\n",
    f"[{VALID_ELEMENTS},]",
    f"[,{VALID_ELEMENTS}]",
    f"[{VALID_ELEMENTS}, ,{VALID_ELEMENTS}]",
    f"[{VALID_ELEMENTS}",
    f"[{VALID_ELEMENTS}}}",
    f"[{VALID_ELEMENTS}],",
    f"[{VALID_ELEMENTS}], [{VALID_ELEMENTS}]",
    f'[{VALID_ELEMENTS}, "{VALID_ELEMENTS}]',
    VALID_ELEMENTS,
    f'{{"a": [{VALID_ELEMENTS}], "b": 1, "c": 2}}',
    json.dumps(VALID_ELEMENTS),
    f"[{' ' * 40}]",
    "[1]",
    None,
]


def make_payloads_df(spark, payloads: list):
    return create_constant_table(
        spark, [*enumerate(payloads), (0, payloads[0])], "id int, payload string"
    )


@given(st.lists(JSON_VALUES, min_size=1, max_size=5))
def test_scan_finds_only_top_level_commas(elements):
    first, *rest = json.dumps(elements, ensure_ascii=False).encode().split(b",")
    in_string, depth, num_splits = False, 0, 0
    for chunk in [first, *(b"," + part for part in rest)]:
        num_splits += find_first_top_level_comma(chunk, in_string, depth) == 0
        change = compute_nesting_change(chunk)
        depth += change["from_inside" if in_string else "from_outside"]
        in_string ^= bool(change["flips"])
    assert (num_splits, in_string, depth) == (len(elements) - 1, False, 0)


def test_chunked_arrays_yield_same_entries_and_errors(spark):
    def parse_arrays() -> list[tuple]:
        entries_df = explode_json_array(
            make_payloads_df(spark, ARRAY_PAYLOADS),
            "struct<id: string>",
            keep_problems=True,
        )
        return [entries_df.dtypes, *rows(entries_df, "id entry_no problem entry")]

    expected = parse_arrays()
    with override_spark_conf(spark, TINY_CHUNKS_CONF):
        assert parse_arrays() == expected


def test_chunked_objects_keep_last_value_of_duplicate_key(spark):
    members = ", ".join(
        f'"{key}": {{"votes": [{VALID_ELEMENTS}, {{"id": "{n}"}}]}}'
        for n, key in enumerate("a,ba")
    )
    payloads = [
        f"{{{members}}}",
        f'{{{members}, "b": 0}}',
        f"{{{members},}}",
        f"{{{members}",
        f"[{VALID_ELEMENTS}]",
    ]

    def flatten_votes() -> list[tuple]:
        votes_df = flatten_keyed_json(
            make_payloads_df(spark, payloads),
            "votes",
            "struct<id: string>",
            required="id",
        )
        return rows(votes_df, "id key entry_no total entry")

    expected = flatten_votes()
    with override_spark_conf(spark, TINY_CHUNKS_CONF):
        assert flatten_votes() == expected


def test_large_json_file_is_read_and_parsed_in_parallel(spark, source):
    books_json = json.dumps(
        [{"id": f'{i}, "[', "title": "书" * (i % 9)} for i in range(3_000)]
    )
    for name, text in {
        "1.json": books_json,
        "2.json": books_json + ",",
        "é 3/4.json": books_json + "\n",
        "5.json": "[1]",
    }.items():
        Path(source, "book_list", name).parent.mkdir(parents=True, exist_ok=True)
        Path(source, "book_list", name).write_text(text)
    expected = rows(sites.book_file_scan(spark, source))
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        assert rows(sites.book_file_scan(spark, source)) == expected
        segments_df = split_json_segments(
            read_saved_files(spark, source, "book_list", in_pieces=True).filter(
                "file_id = 1"
            )
        )
        partition_sizes = rows(
            segments_df.groupBy(spark_partition_id()).agg(
                F.sum(length("payload")).alias("load")
            ),
            "load",
        )
    assert max(partition_sizes) < (len(books_json) / 3,)


@given(
    st.dictionaries(SPECIAL_CHAR_STRINGS, JSON_VALUES, min_size=2, max_size=3),
    st.lists(JSON_VALUES, max_size=3),
)
def test_member_is_split_only_if_it_is_an_object(members, elements):
    payload = json.dumps({"a": members}, ensure_ascii=False).encode()
    split_at = find_first_split_point(payload, False, 0, within_members=True)["_cut"]
    assert (
        json.loads(payload[:split_at] + b"}}")["a"]
        | json.loads(b'{"a":{' + payload[split_at + 1 :])["a"]
        == members
    )
    assert (
        find_first_split_point(payload, False, 0, within_members=False)["_cut"] is None
    )
    assert (
        find_first_split_point(
            json.dumps({"a": elements}).encode(), False, 0, within_members=True
        )["_cut"]
        is None
    )


@pytest.mark.parametrize("piece_bytes", ["2", "100000"])
def test_section_members_match_reference_parser(spark, piece_bytes):
    complex_section = (
        '{"k": "1", "a,\\"}": "中", "n": {"k": [1, 2], "m": 3}, "k": "2", "z": ":"}'
    )
    flat_section = '{"p": "3", "q": "4", "r": "5", "s": "6"}'
    sections = f'"x": {complex_section}, "y": {flat_section}'
    suffixes = [
        f', "x": {flat_section}',
        f', "other": {complex_section}',
        ', "x": 7',
        ', "y": {}',
        f', "y": [{VALID_ELEMENTS}]',
        ",",
        "",
    ]
    payloads = [
        *(f"{{{sections}{suffix}}}" for suffix in suffixes),
        f'{{"x": null, "other": {complex_section}, {sections}}}',
        f'{{{sections}, "z": ["a": 1, "b": 2, "c": 3]}}',
        f"{{{sections[:-1]},}}}}",
        f"{{{sections[:-1]}]}}",
        f"{{{sections}",
        f'{{"x": {complex_section}}}',
        f"[{complex_section}, {flat_section}]",
        None,
    ]

    def reference_parse(payload_id: int, text: str | None) -> list[tuple]:
        try:
            members = [
                (name, *member)
                for name in "xy"
                for member in json.loads(text)[name].items()
            ]
        except (ValueError, TypeError, KeyError, AttributeError):
            return []
        return [
            (payload_id, name, key, value if isinstance(value, str) else None)
            for name, key, value in members
        ]

    with override_spark_conf(spark, {CHUNK_BYTES_CONF: piece_bytes}):
        parsed_rows = parse_sectioned_json(
            make_payloads_df(spark, payloads), {"x": "string", "y": "string"}
        ).collect()
    actual = [
        (row.id, name, *member)
        for row in parsed_rows
        for name in "xy"
        for member in row[name].items()
    ]
    expected = [
        member
        for row in rows(make_payloads_df(spark, payloads))
        for member in reference_parse(*row)
    ]
    assert Counter(actual) == Counter(expected)


def test_large_vote_store_is_audited_in_parallel(spark, source):
    user_votes = {f"user {i}": [{"bookId": f"b{i % 500}"}] * 2 for i in range(2_000)}
    counters = {f"b{i}": 8 for i in range(1, 500)} | {"b7": 9, "b499": "8"}
    Path(source, "vote_store").mkdir()
    store_json = json.dumps({"bookVotes": counters, "userVotes": user_votes})
    Path(source, "vote_store", "1.json").write_text(store_json)
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        mismatches = rows(sites.vote_counter_audit(spark, source))
        segments_df = split_json_segments(
            read_saved_files(spark, source, "vote_store", in_pieces=True),
            within_members=True,
        )
        (max_segment_length,) = segments_df.agg(F.max(length("payload"))).first()
    assert mismatches == [(1, "b0", 0, 8), (1, "b499", None, 8), (1, "b7", 9, 8)]
    assert max_segment_length < len(store_json) / 20


def test_reads_large_csv_file_with_quoted_newlines(spark, tmp_path):
    rng = random.Random(1)
    field_values = [
        "plain",
        "a,b",
        'say "hi"',
        "two\nlines",
        '"\n\n"',
        "é" * 30,
        "long\n" * 900,
    ]
    records = [
        (i, *rng.choices(field_values, [99] * 6 + [1], k=2)) for i in range(1, 3_001)
    ]
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        file.write('n,left,right\n0,5" disk,"stray\nquote before"\n')
        csv.writer(file).writerows(records)
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        result_df = scan_csv(
            spark,
            str(tmp_path),
            "line bigint, n int, left string, right string",
            line_number="line",
        )
        assert rows(result_df) == [
            (row[0] + 1, *row)
            for row in [(0, '5" disk', "stray\nquote before"), *records]
        ]


def test_rejects_chunked_csv_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n"x\ny",1\n')
    (tmp_path / "2.csv").write_text('b,a\n"x\ny",1\n')
    with pytest.raises(ValueError, match="does not have the header"):
        scan_csv(spark, str(tmp_path), "a string")


def test_chunked_csv_text_yields_same_records(spark):
    valid_csv = '\nh1,h2\r\n\r\n"a\r\n\nb","say ""hi""\n"\r\n"", \n,\nlone\rreturn\n'
    valid_csv += '"é\n""\n中",5" disk\n"\n\n\n\n"'
    payloads = [
        valid_csv,
        f"{valid_csv}\n",
        f'{valid_csv},"cut\noff\nhere',
        None,
        "h\n1",
    ]
    expected = rows(parse_csv_records(make_payloads_df(spark, payloads), "payload"))
    with override_spark_conf(spark, TINY_CHUNKS_CONF):
        assert (
            rows(parse_csv_records(make_payloads_df(spark, payloads), "payload"))
            == expected
        )


def test_loads_large_passenger_manifest(spark, source):
    lines = (f'{i},1,2,"Lee,\nAl",male,3,0,0,t,4.5,,S\r\n' for i in range(2_000))
    Path(source, "passenger_csv").mkdir()
    Path(source, "passenger_csv", "1.csv").write_text(
        "header\n" + "".join(lines), newline=""
    )
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        actual = rows(
            survival.passenger_csv_load(spark, source),
            "record_no passenger_id full_name embarked",
        )
    assert actual == [(i + 1, i, "Lee,\nAl", "S") for i in range(2_000)]
