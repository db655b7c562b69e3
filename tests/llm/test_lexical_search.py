"""Tests for BM25 search, checked against reference SQL that scores every document for every benchmark item."""

import math
import pickle
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm.lexical_search import (
    BM25Params,
    group_identical_bags,
    bm25_search,
    build_bags_of_words,
)
from tallyloom.llm.queries import benchmark_search
from tallyloom.llm.sql import BENCHMARK_SEARCH
from tallyloom.session import create_constant_table
from tests.helpers import assert_same_table, get_physical_plan, rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "..."),
    (3, "ONE one words 345"),
    (4, "é É 漢字　かな it"),
    (5, generate_text(1, 20)),
    (5, generate_text(4, 20)),
    (None, generate_text(5, 9)),
    (6, "x" * 40_000),
    (7, "nowhere"),
]


def items(spark, records):
    return create_constant_table(spark, records, "item_id bigint, text string")


def test_sample_data_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_table(
        benchmark_search(spark, str(sample_dir)).toArrow(),
        run_sql(sample_dir, BENCHMARK_SEARCH),
    )


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_edge_cases_with_single_or_multiple_blocks(spark, tmp_path, block_bytes):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    items_df = items(spark, EDGE_CASE_ITEMS)
    expected = run_sql(
        write_corpus(tmp_path, documents=docs, benchmark=items_df), BENCHMARK_SEARCH
    )
    result_df = bm25_search(
        with_clashing_columns(docs),
        with_clashing_columns(items_df),
        block_bytes=block_bytes,
    )
    assert_same_table(result_df.toArrow(), expected)


def test_ties_across_groups_are_broken_by_doc_id(crowded, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=3)) for _ in range(2_000)]
    docs = make_documents_df(
        crowded, zip(rng.sample(range(10**6), len(texts)), texts)
    ).repartition(7)
    items_df = items(crowded, enumerate(["a", "a b", "c d e", "b"]))
    expected = run_sql(
        write_corpus(tmp_path, documents=docs, benchmark=items_df), BENCHMARK_SEARCH
    )
    assert_same_table(bm25_search(docs, items_df).toArrow(), expected)


def test_score_matches_hand_computed_value(spark):
    docs = make_documents_df(spark, [(1, "Cat, cat; dog"), (2, "dog"), (3, "")])
    result_df = bm25_search(
        docs, items(spark, [(9, "cat cat")]), scoring=BM25Params(12, 75)
    )
    length_norm = 25 + 75 * 3 * 2 // 4
    assert rows(result_df) == [
        (
            9,
            1,
            1,
            math.floor(1_000 * math.log(6 / 3))
            * (2 * 10**9 // (2_000 + 12 * length_norm)),
        )
    ]


def test_term_in_every_document_returns_no_results(spark):
    docs = spark.range(600).select(col("id").alias("doc_id"), lit("the").alias("text"))
    assert bm25_search(docs, items(spark, [(1, "the")])).isEmpty()


def test_groups_texts_differing_only_in_out_of_vocabulary_terms(spark):
    docs = spark.range(5_000).selectExpr(
        "4999 - id AS doc_id", "concat('Dog cat cat ', id) AS text"
    )
    groups_df = group_identical_bags(
        build_bags_of_words(docs, pa.array([b"cat", b"dog"])).withColumn("m", col("n")),
        k=3,
    )
    assert rows(groups_df) == [(4, [0, 1], [2, 1], [0, 1, 2])]
    assert "3, Partial" in get_physical_plan(groups_df)


def test_broadcasts_deserialize_without_library_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    bm25_search(
        make_documents_df(spark, [(1, "cat"), (2, "dog")]), items(spark, [(9, "cat")])
    )
    assert broadcast_spy.called
    assert b"tallyloom" not in pickle.dumps(
        [call.args for call in broadcast_spy.call_args_list]
    )


def test_empty_tables(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:5])
    items_df = items(spark, EDGE_CASE_ITEMS)
    assert bm25_search(docs.limit(0), items_df).isEmpty()
    assert bm25_search(docs, items_df.limit(0)).isEmpty()
