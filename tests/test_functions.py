"""Tests for column expressions, covering edge cases where Spark built-ins would give the wrong result."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, lit, lpad, to_json, unhex

from tallyloom.functions import (
    categories,
    json_values,
    markup,
    matching,
    numbers,
    text,
    times,
    urls,
)
from tallyloom.functions.categories import Bins
from tallyloom.sources import json_documents
from tallyloom.sources.json_documents import parse_documents
from tests.helpers import START_TIME

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"


@pytest.fixture
def check(spark):
    def check(
        function, cases: dict, data_type: str = "string", prepare=lambda df: df
    ) -> None:
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"id int, value {data_type}"
        ).coalesce(1)
        results = (
            prepare(input_df)
            .select("id", function(col("value")))
            .orderBy("id")
            .collect()
        )
        assert dict(zip(cases, (result for _, result in results))) == cases

    return check


def test_whitespace_pattern_matches_whitespace_chars(spark):
    pattern = rf"\A{text.WHITESPACE_PATTERN}\z"
    char_col = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    matched_df = (
        spark.range(0x3100)
        .select(char_col.alias("letter"))
        .filter(col("letter").rlike(pattern))
    )
    assert sorted(char for (char,) in matched_df.collect()) == sorted(
        text.WHITESPACE_CHARS
    )


def test_strip_lowercase_and_normalize_whitespace(check):
    check(text.strip, {f"\t{IDEOGRAPHIC_SPACE}a b\n": "a b", " ": "", None: None})
    check(text.strip_and_lower, {" ÉA ": "éa", IDEOGRAPHIC_SPACE: None})
    check(text.normalize_whitespace, {f" a\n\n b{IDEOGRAPHIC_SPACE}c d\t": "a b c d"})


def test_truncate_text_counts_code_points(check):
    check(
        lambda value: text.truncate_text(value, 3),
        {"😀😀😀": "😀😀😀", "😀😀😀😀": "😀😀…", "a\nbc": "a\n…", "": ""},
    )


def test_full_match_rejects_trailing_newline(check):
    check(
        lambda value: text.is_full_match(value, "a|ab"),
        {"ab": True, "ab\n": False, "abc": False},
    )


def test_parse_number(check):
    valid = {"-3.5": -3.5, "+60.": 60.0, ".5": 0.5, "1.2E+3": 1200.0}
    invalid = [
        "",
        ".",
        "1,204.50",
        "$88",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "１２",
        None,
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))
    check(numbers.parse_number, {" 1": None, "-1e999": None})
    check(
        lambda value: numbers.parse_number(value, padded=True),
        {f"{IDEOGRAPHIC_SPACE}1\n": 1.0, "1 2": None},
    )
    integers = {"+007": 7, "-999999999": -999999999}
    check(numbers.parse_integer, integers | dict.fromkeys(["1234567890", "1.0", " 1"]))


def test_exact_rounding(check):
    divisor = lit(8)
    check(
        lambda n: numbers.divide_half_up(n, divisor),
        {3: 0, 4: 1, 12: 2, 20: 3},
        "bigint",
    )
    check(
        lambda n: numbers.divide_half_even(n, divisor),
        {3: 0, 4: 0, 5: 1, 12: 2, 20: 2},
        "bigint",
    )
    check(lambda n: numbers.integer_divide(lit(-7), n), {2: -3, 0: None}, "bigint")


def test_format_money(check):
    cases = {
        70.0: "70.0",
        29.8: "29.8",
        2.675: "2.68",
        2.665: "2.66",
        1e15: "1000000000000000.0",
    }
    check(numbers.format_money, cases | {float("inf"): None}, "double")


def test_timestamp_functions_ignore_session_time_zone(check):
    timestamp = START_TIME.replace(microsecond=120_999)
    iso_cases = {
        timestamp: "2025-03-09T02:30:00.120Z",
        START_TIME: "2025-03-09T02:30:00.000Z",
    }
    check(times.format_iso_timestamp, iso_cases, "timestamp_ntz")
    check(times.truncate_to_hour, {timestamp: datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    check(times.to_micros, {timestamp: 1741487400120999}, "timestamp_ntz")
    check(times.from_micros, {1741487400120999: timestamp}, "bigint")


def test_parse_iso_timestamp_requires_exact_format_and_valid_datetime(check):
    out_of_range = ["2025-02-30T08:00:00.000Z", "2025-01-31T24:00:00.000Z"]
    invalid = [*out_of_range, "2025-01-31T08:00:00Z", "2025-01-31", ""]
    check(
        times.parse_iso_timestamp,
        {"2025-03-09T02:30:00.000Z": START_TIME} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("bins", "labels"),
    [
        (Bins((0, 6, 12)), [None, None, "0-6", "6-12", None]),
        (Bins((0, 6, 12), both_ends=True), [None, "0-6", "0-6", "6-12", None]),
        (Bins((0, 6, 12), closed="left"), [None, "0-6", "6-12", None, None]),
        (
            Bins((0, 6, 12), closed="left", both_ends=True, names="ab"),
            [None, "a", "b", "b", None],
        ),
    ],
)
def test_cut_at_bin_edges(check, bins, labels):
    expected = dict(zip([-1, 0, 6, 12, 13], labels)) | {None: None}
    check(lambda value: categories.cut(value, bins), expected, "int")


def test_categories(check):
    mapped = {"a": "x", "A": "other", None: "other"}
    check(lambda value: categories.map_values(value, {"a": "x"}, "other"), mapped)
    check(
        lambda value: categories.bucketize(value, [2, 2, 5]),
        {2: 1, 3: 3, 6: 4, None: None},
        "int",
    )
    failures = {0: "small", 3: None, 9: "big", None: "small"}
    check(
        lambda n: categories.first_failed_rule({"small": n > 1, "big": n < 5}),
        failures,
        "int",
    )


def test_entities_are_decoded_once(check):
    decoded = {
        "&amp;lt;": "&lt;",
        "&#38;amp;": "&amp;",
        "&amp;#38;": "&#38;",
        "&&#35;38;": "&#38;",
        "&LT;&Nbsp;&apos;": "< '",
        "a&#20013;&#x1F600;b&#00000065;": "a中😀bA",
        "&#xFEFF;": "\N{ZERO WIDTH NO-BREAK SPACE}",
    }
    unchanged = [
        "&#1114112;",
        "&#xD800;",
        "&#99999999999;",
        "&copy;",
        "&amp",
        "&#;",
        "",
        None,
    ]
    check(markup.decode_entities, decoded | {value: value for value in unchanged})


def test_html_to_text_strips_tags_produced_by_entity_decoding(check):
    check(markup.html_to_text, {"a&lt;b&gt;c<script>x</script> <> d": "a c x <> d"})


def test_unclosed_tags_are_parsed_in_linear_time(check):
    unclosed = "<a " * 300_000
    check(
        markup.replace_tags,
        {f"<p>{unclosed}": unclosed, "<>" * 300_000 + "<p>": "<>" * 300_000},
    )
    blocks = {
        "x<p>a\n<p>b</p></p><p></p>" + "<p>never closed" * 100_000: ["a\n<p>b", ""]
    }
    check(
        lambda page: text.extract_all_matches(page, markup.between("<p>", "</p>")),
        blocks,
    )


def test_urls(check):
    check(
        urls.upgrade_to_https,
        {
            " http://a/http://b ": "https://a/http://b",
            "HTTP://a": "HTTP://a",
            " ": None,
        },
    )
    check(urls.encode_component, {"a b+~!'()*中": "a%20b%2B~!'()*%E4%B8%AD"})
    valid = {"a+b%20%e4%b8%ad": "a+b 中", "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}"}
    invalid = ["%", "%zz", "%-0", "%ff", "%E4%B8", "%C0%80", "%ED%A0%80"]
    check(urls.decode_component, valid | dict.fromkeys(invalid))


def test_match_keys(check):
    keys = {
        "Ｃｌｅａｎ－Code ＆ 2": "cleancodeand2",
        "Cafe\N{COMBINING ACUTE ACCENT}": "café",
        "ﬁ①": "fi1",
        "?!": "",
    }
    check(matching.build_match_key, keys | {None: None})
    check(
        matching.build_author_keys,
        {"Ann Lee & B、王五 等": ["annlee", "王五"], "A\nB／C": ["abc"], "": []},
    )


def _parse_payloads(df, schema: str = "variant"):
    return parse_documents(df.toDF("id", "payload"), schema).withColumn(
        "value", col("document")
    )


@pytest.fixture(params=["both parsers", "the second alone"])
def either_parser(request, monkeypatch):
    """Rerun a test with Spark's parser rejecting all input, to check the fallback parser yields the same types."""
    if request.param == "the second alone":
        monkeypatch.setattr(
            json_documents,
            "try_parse",
            lambda _, schema: json_values.try_parse(lit(""), schema),
        )


def test_parser_accepts_only_single_strict_json_value(check, either_parser):
    # These malformed documents are synthetic test data.
    trailing_data = ['{"a":1} x', "[1][2]", "1,2", "1]", '1,"x"]']
    malformed = [
        *trailing_data,
        "",
        " ",
        "[1,]",
        "{'a':1}",
        "[1",
        "NaN",
        "01",
        '"a\tb"',
    ]
    valid = {' {"a": 1}\n': '{"a":1}', "null": "null", '{"a":1,"a":2}': '{"a":2}'}
    check(to_json, valid | dict.fromkeys([*malformed, None]), prepare=_parse_payloads)


def test_json_accessors_are_strict_about_types(check, either_parser):
    check(
        json_values.as_string,
        {'"7"': "7", "7": None, "null": None, '["a"]': None},
        prepare=_parse_payloads,
    )
    non_integers = dict.fromkeys(["7.0", '"7"', str(2**63), "true"])
    check(json_values.as_integer, {"-7": -7} | non_integers, prepare=_parse_payloads)
    whole_number_cases = {"7.0": 7, "7e2": 700, "7.5": None, str(2**53 + 1): 2**53 + 1}
    check(json_values.as_whole_number, whole_number_cases, prepare=_parse_payloads)
    null_cases = {"{}": True, '{"a":null}': True, '{"a":""}': False, '{"A":1}': True}
    check(
        lambda value: json_values.is_missing_or_null(value["a"]),
        null_cases,
        prepare=lambda df: _parse_payloads(df, "struct<a: variant>"),
    )


def test_type_mismatch_does_not_affect_sibling_fields(check, either_parser):
    schema = (
        "array<struct<id: string, tags: array<string>, links: map<string, string>>>"
    )
    cases = {
        '[{"id": 7, "tags": ["a", 1, {}], "links": {"k": "v", "n": 0}}, 3]': [
            (None, ["a", None, None], {"k": "v", "n": None}),
            None,
        ],
        '[{"id": "中", "ID": "other", "tags": "a", "links": []}]': [("中", None, None)],
        '{"id": "not in an array"}': None,
    }
    check(lambda value: value, cases, prepare=lambda df: _parse_payloads(df, schema))
