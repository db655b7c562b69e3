"""Test URL filtering against brute-force matching of every rule to every URL."""

from collections import Counter
from itertools import product

import pytest

from tallyloom.llm.queries import URL_RULES, url_verdicts
from tallyloom.llm.sql import URL_VERDICTS
from tallyloom.llm.url_filters import (
    drop_blocked_urls,
    apply_url_rules,
    create_rules_df,
)
from tallyloom.session import create_constant_table
from tests.helpers import assert_same_table, rows, run_sql
from tests.llm.samples import with_clashing_columns

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    (1, None),
    (2, ""),
    (3, "example.org/es/"),
    (4, "HTTP://WWW.Example.ORG/es/A?b=/en/1#c"),
    (5, "http://example.org"),
    (6, "http://example.org?/es/"),
    (7, "http://notexample.org/es/"),
    (8, "http://example.org:80/es/"),
    (9, "x://É.example.org/en/19\n://com/de/"),
    (10, "http://example.org/EN/1"),
    (11, "://com/de/"),
    (12, "http:///de/"),
    (13, f"http://{'a.' * 50_000}com/fr/{'b' * 500_000}"),
    (14, "http://example.org/es/"),
    (14, "http://example.org/es/"),
    (None, "http://shop.com/de/"),
]


def make_pages_df(spark, urls):
    return create_constant_table(spark, urls, "page_id bigint, url string")


def test_sample_pages_match_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_same_table(
        url_verdicts(spark, str(folder)).toArrow(), run_sql(folder, URL_VERDICTS)
    )


def test_edge_case_urls_match_sql(either_session, source):
    with_clashing_columns(make_pages_df(either_session, EDGE_CASE_URLS)).write.parquet(
        f"{source}/pages.parquet"
    )
    verdicts_df = url_verdicts(either_session, source)
    assert_same_table(verdicts_df.toArrow(), run_sql(source, URL_VERDICTS))
    assert rows(verdicts_df.filter("verdict = 'block'"), "page_id") == list(
        zip([None, 4, 9, 11, 14])
    )


def test_drop_blocked_urls_preserves_allowed_rows_and_schema(spark):
    pages_df = with_clashing_columns(make_pages_df(spark, [*EDGE_CASE_URLS, (1, None)]))
    allowed_df = drop_blocked_urls(pages_df, create_rules_df(spark, URL_RULES))
    assert allowed_df.dtypes == pages_df.dtypes
    assert rows(allowed_df, "page_id") == list(
        zip([1, 1, 2, 3, 5, 6, 7, 8, 10, 12, 13])
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_resolves_prefix_collisions_and_tied_rules(either_session, prefix_bytes):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("abc", repeat=depth)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/xy", "/x/y", "/y", "/yxx"]))
    rules = [("allow", *host_path) for host_path in host_paths[::3]] + [
        ("block", *host_path) for host_path in host_paths[::5]
    ]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a", ".b"),
    ]
    expected = Counter()
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected[page_id, rule, verdict] += 1
    rules_df = create_constant_table(
        either_session,
        2 * rules + invalid_rules,
        "verdict string, host string, path string",
    )
    pages_df = make_pages_df(
        either_session, enumerate(f"http://{host}{path}" for host, path in host_paths)
    )
    assert (
        Counter(
            rows(
                apply_url_rules(pages_df, rules_df, "block", prefix_bytes),
                "page_id rule verdict",
            )
        )
        == expected
    )


def test_applies_default_verdict_without_rules(spark):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, EDGE_CASE_URLS), create_rules_df(spark, [])
    )
    assert set(rows(verdicts_df, "rule verdict")) == {(None, "allow")}
