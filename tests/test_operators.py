"""Test the distributed operators against brute-force results on random data with hot keys, ties and nulls.

Chunk and slice sizes are kept small so that a few hundred rows exercise the same code paths as billions.
"""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators import clean, profile
from tallyloom.operators.claims import get_granted_claims, check_unique_constraints
from tallyloom.operators.components import connected_components
from tallyloom.operators.containment import LONG_TEXT_LENGTH, find_containment_pairs
from tallyloom.operators.joins import (
    lookup_join,
    semi_join,
    cross_join_values,
    anti_join,
    zero_fill_join,
)
from tallyloom.operators.journeys import compute_step_times
from tallyloom.operators.maintain import assign_ids, upsert_patch
from tallyloom.operators.ordering import with_neighbours, running_total
from tallyloom.operators.quantiles import compute_quantiles
from tallyloom.session import save_step
from tests.helpers import rows


def make_clustered_ids(rng: random.Random, count: int) -> list[int]:
    """Return distinct ids clustered around fine and coarse block boundaries."""
    centres = [
        -(2**63) + 99,
        -(2**40),
        0,
        2**16,
        2**17,
        2**40,
        2**41 + 2**16,
        2**63 - 99,
    ]
    return rng.sample(
        [centre + offset for centre in centres for offset in range(-60, 60)], count
    )


def test_running_total(either_session):
    rng = random.Random(1)
    keys = ["hot"] * 9 + ["warm"] * 4 + [None] * 4 + ["cold"]
    data = [
        (rng.choice(keys), row_id, rng.randint(-5, 9))
        for row_id in make_clustered_ids(rng, 400)
    ]
    totals, expected = defaultdict(int), {}
    for key, row_id, weight in sorted(data, key=lambda row: row[1]):
        totals[key] += weight
        expected[row_id] = totals[key]
    df = either_session.createDataFrame(data, "key string, id bigint, weight int")
    assert (
        dict(rows(running_total(df, "total", "id", ["key"], "weight"), "id total"))
        == expected
    )
    assert [
        row_number
        for _, row_number in rows(running_total(df, "place", "id"), "id place")
    ] == list(range(1, 401))


@pytest.mark.parametrize("count", [1, 12, 300])
def test_with_neighbours_adds_lag_and_lead_values(spark, count):
    rng = random.Random(count)
    data = [
        (rng.choice(["a", "a", None]), row_id, f"item{row_id}")
        for row_id in make_clustered_ids(rng, count)
    ]
    expected = []
    for key in ("a", None):
        items = [
            item
            for row_key, _, item in sorted(data, key=lambda row: row[1])
            if row_key == key
        ]
        expected += zip(items, [None, *items], [*items[1:], None])
    df = spark.createDataFrame(data, "key string, id bigint, item string")
    result_df = with_neighbours(df, "item", "id", ["key"])
    assert rows(result_df, "item previous next") == sorted(expected)


def test_quantiles_are_exact(either_session):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "narrow": [1e9 + rng.random() for _ in range(301)],
        "adjacent": [*(1 + index * 2**-52 for index in range(99)), 1 + 1e-9, 1.0005],
        "tied": [rng.choice([-0.0, 0.0, 5e-324, 7.25]) for _ in range(100)],
        "single": [-3.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    invalid_rows = [
        (key, value)
        for key in [*groups, "junk only"]
        for value in (None, float("nan"), float("-inf"))
    ]
    data = [
        (key, value) for key, values in groups.items() for value in values
    ] + invalid_rows
    probabilities = {
        "lowest": 0.0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.75,
        "highest": 1.0,
    }
    df = either_session.createDataFrame(data, "key string, x double")
    actual = compute_quantiles(df, "x", ["key"], probabilities).collect()
    assert {row.key: row.n for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *values in actual:
        assert values == pytest.approx(
            np.quantile(groups[key], list(probabilities.values())),
            rel=1e-13,
            abs=1e-320,
        )


def test_step_times_match_sequential_scan_per_visitor(either_session):
    rng = random.Random(8)
    visitors = [0] * 20 + list(range(1, 40))
    events = [
        (rng.choice(visitors), rng.choice("abc"), rng.randrange(30), event_id)
        for event_id in range(400)
    ]
    expected = []
    for visitor in range(40):
        history = sorted(
            (ts, event_id, step)
            for event_visitor, step, ts, event_id in events
            if event_visitor == visitor
        )
        matched = []
        for ts, event_id, step in history:
            if (
                len(matched) < 3
                and step == "abc"[len(matched)]
                and (not matched or ts > matched[-1][0])
            ):
                matched.append((ts, event_id))
        if matched:
            expected.append(
                (
                    visitor,
                    matched[0][1],
                    *(ts for ts, _ in matched),
                    *[None] * (3 - len(matched)),
                )
            )
    df = either_session.createDataFrame(
        events, "visitor int, step string, at int, number int"
    )
    result_df = compute_step_times(df, ["visitor"], ["a", "b", "c"], details=["number"])
    assert rows(result_df, "visitor number a_at b_at c_at") == expected


def test_joins_handle_null_keys(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    right = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "key string, n int")
    assert rows(lookup_join(left, right, ["key"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert rows(lookup_join(left, right, ["key"], "inner", match_nulls=True)) == [
        (None, 2),
        ("a", 1),
    ]
    assert rows(semi_join(left, right, ["key"])) == [("a",)]
    assert rows(anti_join(left, right, ["key"])) == [(None,), ("b",)]
    assert rows(zero_fill_join(left, right, ["key"])) == [(None, 0), ("a", 1), ("b", 0)]


@pytest.mark.parametrize("max_inline", [2, 3])
def test_cross_join_values_within_and_above_inline_limit(spark, max_inline):
    values_df = spark.createDataFrame([(7,), (7,), (8,), (9,), (None,)], "value int")
    expected = [(row_id, value) for row_id in range(4) for value in (7, 8, 9)]
    assert rows(cross_join_values(spark.range(4), values_df, max_inline)) == expected


def test_containment_pairs_match_brute_force(spark):
    rng = random.Random(3)
    long_text = "".join(rng.choices("ab中𠀀", k=400))

    def sample_substrings() -> list[str]:
        starts = (rng.randrange(400) for _ in range(120))
        return [long_text[start : start + rng.randint(0, 14)] for start in starts]

    left = [*sample_substrings(), long_text]
    right = [*sample_substrings(), long_text[-90:]]
    expected = {(a, b) for a in left for b in right if a and b and (a in b or b in a)}
    input_dfs = (
        spark.createDataFrame([*side, None], "string") for side in (left, right)
    )
    assert rows(find_containment_pairs(*input_dfs)) == sorted(expected)


def test_containment_matches_long_texts_across_window_boundaries(either_session):
    full_text = "".join(random.Random(9).choices("abc中𠀀", k=30_000))
    boundary_values = [
        1,
        LONG_TEXT_LENGTH - 1,
        LONG_TEXT_LENGTH,
        LONG_TEXT_LENGTH + 1,
        2 * LONG_TEXT_LENGTH,
        2 * LONG_TEXT_LENGTH + 1,
    ]
    substrings = [
        full_text[start : start + length]
        for start in boundary_values
        for length in boundary_values
    ]
    left = [
        full_text,
        *substrings[::2],
        full_text[-LONG_TEXT_LENGTH:],
        full_text[5:400] + "x",
    ]
    right = [
        full_text,
        full_text[7:25_000],
        *substrings[1::2],
        full_text[:LONG_TEXT_LENGTH] + "x",
        full_text[-LONG_TEXT_LENGTH - 1 :],
    ]
    expected = {(a, b) for a in left for b in right if a in b or b in a}
    input_dfs = (
        either_session.createDataFrame(side, "string") for side in (left, right)
    )
    assert rows(find_containment_pairs(*input_dfs)) == sorted(expected)


@pytest.mark.parametrize("chunk_rows", [8, 10_000])
def test_connected_components(spark, chunk_rows):
    rng = random.Random(4)
    nodes = make_clustered_ids(rng, 460)
    chain = nodes[:300]
    star = nodes[300:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [*pairwise(chain), *((star[0], node) for node in star), *pairs, *pairs]
    rng.shuffle(edges)
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, component in connected_components(edges_df, chunk_rows).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )


@pytest.mark.parametrize("chunk_rows", [8, 40, 10_000])
def test_unique_constraints_resolve_conflict_chains(spark, chunk_rows):
    rng = random.Random(5)
    chain = [(f"chain{(index + 1) // 2}", f"chain{index // 2}") for index in range(90)]
    skewed_claims = [
        (f"n{rng.randrange(50)}", rng.choice(["hot", f"e{rng.randrange(50)}"]))
        for _ in range(90)
    ]
    interleaved = [claim for pair in zip(chain, skewed_claims) for claim in pair]
    claims = [(7 * index, *claim) for index, claim in enumerate(interleaved)]
    existing = [("n1", "e1"), ("n1", None), ("n2", "e1")]

    names, emails, expected = {"n1", "n2"}, {"e1"}, []
    for claim_id, name, email in claims:
        expected.append(
            (
                claim_id,
                "name" if name in names else "email" if email in emails else None,
            )
        )
        if expected[-1][1] is None:
            names.add(name)
            emails.add(email)
    result_df = check_unique_constraints(
        spark.createDataFrame(existing, "name string, email string"),
        spark.createDataFrame(claims, "id bigint, name string, email string"),
        "id",
        {"name": "name", "email": "email"},
        chunk_rows,
    )
    assert rows(result_df, "id clash") == expected


def test_conflict_chain_across_many_chunks_needs_few_checkpoints(spark, monkeypatch):
    save_step_spy = Mock(wraps=save_step)
    monkeypatch.setattr("tallyloom.operators.claims.save_step", save_step_spy)
    chain_df = spark.range(2001).selectExpr(
        "id", "(id + 1) div 2 AS name", "id div 2 AS email"
    )
    granted_df = get_granted_claims(chain_df, "id", ["name", "email"], chunk_rows=5)
    assert rows(granted_df) == [(claim_id,) for claim_id in range(0, 2001, 2)]
    assert save_step_spy.call_count < 20


def test_assign_ids_continues_from_the_highest_well_formed_id(spark):
    malformed_ids = ["book-1000x", "Book-5000", "book-" + "9" * 19, "book-7000\n"]
    existing = [(book_id,) for book_id in ["book-998", "book-05", *malformed_ids]]
    new_df = spark.createDataFrame([(2**50,), (-4,)], "request bigint")
    assigned_df = assign_ids(
        spark.createDataFrame(existing, "id string"), new_df, "request", "id", "book-"
    )
    assert rows(assigned_df, "request id") == [(-4, "book-999"), (2**50, "book-1000")]
    initial_load_df = assign_ids(assigned_df.limit(0), new_df, "request", "id", "book-")
    assert rows(initial_load_df, "id") == [("book-001",), ("book-002",)]


def test_upsert_patch_can_insert(spark):
    target_df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    patches_df = spark.createDataFrame(
        [(1, None, "c"), (2, "d", None)], "id int, new_x string, new_y string"
    )
    assert rows(upsert_patch(target_df, patches_df, "id", ["x", "y"], "full")) == [
        (1, "a", "c"),
        (2, "d", None),
    ]


@pytest.fixture(scope="module")
def untidy(spark):
    """Return a small dataset with nulls and ties as both a pandas and a Spark DataFrame."""
    rng = random.Random(6)
    data = [
        (
            rng.choice(["a", "b", "c", None]),
            rng.choice([0, 1, None]),
            rng.choice([None, 2.0, rng.uniform(0, 9)]),
            0.1,
        )
        for _ in range(200)
    ]
    df = spark.createDataFrame(data, "kind string, won int, size double, flat double")
    return pd.DataFrame(data, columns=df.columns), df


def test_rates_and_counts_match_pandas(untidy):
    pandas_df, df = untidy
    expected = pandas_df.groupby("kind")["won"].agg(["size", "mean"])
    rates_df = profile.compute_rates_by_factor(df, {"kind": "kind"}, "won")
    assert rows(rates_df, "label n rate") == list(expected.itertuples(name=None))
    counts_df = profile.value_counts(df, {"kind": "kind"}, {"kind": ["z", "b"]})
    assert rows(counts_df, "label_order label n") == [
        (1, "z", 0),
        (2, "b", expected["size"]["b"]),
    ]
    null_counts = pandas_df.drop(columns="flat").isna().sum()
    assert dict(rows(profile.profile_nulls(df), "label n")) == null_counts.to_dict()


def test_correlations_match_pandas(untidy):
    pandas_df, df = untidy
    matrix_df = profile.compute_corr_matrix(df.repartition(7), ["won", "size", "flat"])
    actual = {(x, y): r for x, y, _, r in matrix_df.collect()}
    assert (
        actual["won", "size"]
        == actual["size", "won"]
        == round(pandas_df["won"].corr(pandas_df["size"]), 2)
    )
    assert actual["won", "won"] == 1
    assert [r for pair, r in actual.items() if "flat" in pair] == [None] * 5


def test_imputation_matches_pandas(spark, untidy):
    pandas_df, df = untidy
    assert (
        clean.compute_medians(df, ["won", "size"])
        == pandas_df[["won", "size"]].median().to_dict()
    )
    tied_df = spark.createDataFrame(
        [("b", None), ("a", None), (None, None), (None, None)], "x string, y string"
    )
    assert rows(clean.impute_mode(tied_df, ["x", "y"])) == [("a", None)] * 3 + [
        ("b", None)
    ]


def test_qcut_matches_pandas(spark):
    values = [float(value) for value in random.Random(7).choices(range(30), k=101)]
    expected_bins, expected_edges = pd.qcut(values, 4, labels=False, retbins=True)
    df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    binned_df, actual_edges = clean.qcut(df, "x", 4, "band")
    assert actual_edges == list(expected_edges)
    assert rows(binned_df, "id band") == list(enumerate(expected_bins + 1))


def test_outcome_percentiles_do_not_interpolate(spark):
    df = spark.createDataFrame(
        [(value,) for value in (0.0, 2.0, 3.0, 4.0, float("nan"))], "x double"
    )
    summary_df = profile.summarize_outcomes(
        df.withColumn("key", lit("k")), "x", ["key"], col("x") == 0
    )
    assert rows(summary_df) == [("k", 4, 2.25, 0.0, 4.0, 0.25, 0.0, 3.0, 4.0)]
