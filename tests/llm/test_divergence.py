"""Test the divergence audit against brute-force reference SQL, and the quadtrees against plain matrices."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.divergence import TileSize, _smoothed_share, audit_sources
from tallyloom.llm.queries import source_divergence
from tallyloom.llm.sql import SOURCE_DIVERGENCE
from tallyloom.llm.tasks.quadtree import LEVELS, Tree, build_tree, iter_shared_leaves
from tallyloom.session import create_constant_table
from tests.helpers import assert_same_table, rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

CELL_SETS = st.sets(
    st.tuples(st.integers(0, 9), st.sampled_from([*range(12), 5_000])), min_size=1
)


def make_labelled_df(spark, records):
    return create_constant_table(
        spark, records, "doc_id bigint, text string, lang string, source string"
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with a third of its rows in one source, sources without terms and a language that keeps none."""
    rng = random.Random(2)
    sources = ["hot"] * 6 + [None, "", "Z", "é", "\uffff", "😀", *"abcdef"]
    langs = ["en", "en", "", None]
    generated_rows = [
        (n, generate_text(n % 150, 30), rng.choice(langs), rng.choice(sources))
        for n in range(300)
    ]
    edge_case_rows = [(*row, "en", "odd") for row in EDGE_CASE_DOCUMENTS]
    termless_texts = {"\uffff!": None, "😀!": "12"}
    termless_rows = [
        (1, text, lang, source)
        for source, text in termless_texts.items()
        for lang in ("en", "xx")
    ]
    return [*generated_rows, *edge_case_rows, *termless_rows, (2, "alone", "yy", "a")]


def make_tree(cells: set[tuple[int, int]]) -> Tree:
    row, column = np.array(sorted(cells)).T
    cell_columns = {"row": row, "source": row, "column": column, "share": 1 + column}
    unused_columns = dict.fromkeys(["lang", "strip", "band", "bands", "zero"], row)
    return Tree.of(build_tree(pa.table(cell_columns | unused_columns)), 0)


def get_visited_cell_pairs(upper: Tree, lower: Tree) -> list[tuple]:
    def get_cell(tree: Tree, node: int, row: int) -> tuple[int, int]:
        return tree.sources[row].as_py(), tree.shares[node] - 1

    pairs = (pair for batch in iter_shared_leaves(upper, lower) for pair in batch.T)
    return sorted(
        get_cell(upper, node_a, row_a) + get_cell(lower, node_b, row_b)
        for node_a, node_b, row_a, row_b in pairs
    )


@given(CELL_SETS, CELL_SETS)
def test_visits_only_cells_nonzero_in_both_trees(upper, lower):
    tree = make_tree(upper)
    assert get_visited_cell_pairs(tree, make_tree(lower)) == sorted(
        a + b for a, b in product(upper, lower) if a[1] == b[1]
    )
    assert get_visited_cell_pairs(tree, tree) == [
        a + b for a, b in combinations(sorted(upper), 2) if a[1] == b[1]
    ]


def test_zero_quadrants_have_no_nodes():
    assert len(make_tree({(0, 0), (1, 2**LEVELS - 1)}).children) <= 2 * LEVELS


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_same_table(
        source_divergence(spark, str(folder)).toArrow(),
        run_sql(folder, SOURCE_DIVERGENCE),
    )


@pytest.mark.parametrize(
    ("session", "tile"),
    [("spark", TileSize()), ("crowded", TileSize(sources=3, terms=16))],
)
def test_edge_cases_match_reference_sql_across_tile_sizes(
    request, tmp_path, session, tile
):
    docs_df = make_labelled_df(
        request.getfixturevalue(session), make_edge_case_corpus()
    )
    expected = run_sql(write_corpus(tmp_path, documents=docs_df), SOURCE_DIVERGENCE)
    assert_same_table(
        audit_sources(with_clashing_columns(docs_df), tile=tile).toArrow(), expected
    )


def test_matches_hand_computed_values(spark):
    def compute_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q + 2)

    docs_df = make_labelled_df(spark, [(1, "Cat", "en", "a"), (2, "dog", "en", "b")])
    pair_score = 2 * compute_divergence(600_000_000, 400_000_000)
    term_score = compute_divergence(600_000_000, 500_000_000)
    assert rows(audit_sources(docs_df, min_docs=1), "source part item value") == [
        ("a", "pair", "b", pair_score),
        ("a", "term", "cat", term_score),
        ("b", "pair", "a", pair_score),
        ("b", "term", "dog", term_score),
    ]


def test_smoothed_share_is_exact_for_petabyte_scale_counts(spark):
    rng = random.Random(3)
    totals = [rng.randrange(9 * 10**digits) for digits in range(16) for _ in range(20)]
    cases = sorted(
        (count, total, 7)
        for total in totals
        for count in (0, rng.randint(0, total), total)
    )
    counts_df = create_constant_table(
        spark, cases, "count bigint, total bigint, terms bigint"
    )
    assert rows(
        counts_df.withColumn("share", _smoothed_share("count", "total", 2))
    ) == [
        (count, total, terms, 1 + 10**9 * (count + 2) // (total + 2 * terms))
        for count, total, terms in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_labelled_df(spark, [])).isEmpty()
