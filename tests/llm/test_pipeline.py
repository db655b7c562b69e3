"""Integration tests for the corpus pipeline and invariants shared by all corpus queries."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, explode, expr, lit, repeat, spark_partition_id

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.joins import (
    salted_lookup_join,
    join_by_rank,
    select_one_row_per_document,
    row_hash,
    exclude_documents,
)
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.quality import compute_quality_signals
from tallyloom.llm.words import text_key
from tallyloom.operators.skew import fits_broadcast
from tallyloom.session import create_constant_table, save_step
from tests.helpers import (
    lose_shuffle_files,
    get_physical_plan,
    rows,
    override_spark_conf,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

QUERIES = [
    queries.simhash_groups,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.sentencepiece_round_trip,
    queries.quality_verdicts,
    queries.warc_round_trip,
    queries.nearest_vectors,
    queries.document_shards,
    queries.document_languages,
    queries.license_findings,
    queries.benchmark_search,
    queries.minhash_groups,
    queries.source_divergence,
    corpus_pipeline.run,
]


def test_each_stage_filters_expected_rows_and_preserves_schema(spark):
    clean_records = [
        (100 + n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 8, start=10)
    ]
    # The low-quality documents and near-duplicates are synthetic test data.
    dirty_records = [
        (200, "ελληνικά " * 60, None),
        (201, generate_text(50).replace(" ", " | "), "en"),
        (202, generate_text(51, 5_000), "en"),
        (203, generate_text(51, 5_000) + " Thing.", "en"),
    ]
    records = (
        clean_records
        + dirty_records
        + [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    )
    docs = with_clashing_columns(
        create_constant_table(spark, records, "doc_id bigint, text string, lang string")
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = save_step(stage(spark, docs, ""))
        ids_by_stage.append(Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))
    identified, high_quality, deduplicated, packed = ids_by_stage
    assert deduplicated == Counter(
        [*(row[0] for row in clean_records), 202, 8, 10, 10, None, None, -(2**63)]
    )
    assert high_quality - deduplicated == Counter([8, 9, 203])
    assert 201 in identified and not {1, 2, 3, 7, 200} & identified.keys()
    assert packed.keys() == deduplicated.keys()


def test_writes_target_language_shards_from_unlabelled_crawl(spark, tmp_path, output):
    records = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 12)
    ]
    labelled_df = create_constant_table(
        spark, records, "doc_id bigint, text string, lang string"
    )
    assert corpus_pipeline.filter_by_language(
        spark, labelled_df.drop("lang"), ""
    ).count() == len(records)
    crawl_dir = write_corpus(tmp_path, documents=labelled_df.drop("lang"))
    corpus_pipeline.write_sequences(
        spark, crawl_dir, output, 2, fit_language_model(labelled_df), ["de"]
    )
    sequences = spark.read.parquet(output)
    assert set(rows(sequences.select(explode("pieces.doc_id")))) == set(
        zip(range(1, len(records), 2))
    )
    assert set(rows(sequences, "shard")) == {(0,), (1,)}


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory) -> str:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in (
        "documents.parquet",
        "pages.parquet",
        "embeddings.parquet",
        "benchmark.parquet",
    ):
        spark.read.parquet(str(data_dir / "sf0.001" / name)).limit(0).write.parquet(
            str(empty_dir / name)
        )
    return str(empty_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query", [queries.packed_sequences, queries.document_shards, queries.simhash_groups]
)
def test_results_are_deterministic_after_executor_loss(crowded, data_dir, query):
    result_df = query(crowded, str(data_dir / "sf0.001"))
    expected = rows(result_df)
    lose_shuffle_files(crowded)
    assert rows(result_df) == expected


def test_url_and_quality_rules_avoid_python_udfs_and_text_shuffles(spark, data_dir):
    quality_plan = get_physical_plan(
        compute_quality_signals(
            spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
        )
    )
    url_plan = get_physical_plan(queries.url_verdicts(spark, str(data_dir / "sf0.001")))
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", quality_plan + url_plan
    )
    assert "Exchange" not in quality_plan and quality_plan.count("sort_array") == 2


def test_skewed_join_key_is_spread_across_partitions(crowded):
    skewed_df = crowded.range(30_000).withColumn(
        "k", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    key_counts = dict(skewed_df.groupBy("k").count().collect())
    ranges_df = create_constant_table(
        crowded,
        [(k, 0, n) for k, n in key_counts.items()],
        "k long, first_rank int, ranks int",
    )
    with override_spark_conf(
        crowded,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        for joined_df in (
            salted_lookup_join(skewed_df, ranges_df, "k", ["id"]),
            join_by_rank(
                skewed_df.withColumn("lot", row_hash(skewed_df)),
                "k",
                "lot",
                key_counts,
                ranges_df,
            ),
        ):
            partition_sizes = dict(
                joined_df.groupBy(spark_partition_id()).count().collect()
            ).values()
            assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_heavily_duplicated_document_is_handled_before_text_shuffle(crowded):
    docs = crowded.range(900).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'x' AS text", "id AS rows"
    )
    counts_df = docs.groupBy("doc_id", text_key().alias("text_key")).agg(
        count("*").alias("rows")
    )
    keys_df = save_step(counts_df.where("doc_id IS NULL OR doc_id % 3 = 1"))
    remaining_df = exclude_documents(docs, keys_df)
    deduplicated_df = select_one_row_per_document(docs, keys_df)
    assert re.search(
        "(?s)SortMergeJoin.*Exchange hashpartitioning.*BroadcastHashJoin",
        get_physical_plan(remaining_df),
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        deduplicated_df
    ) and "partial_min_by" in get_physical_plan(deduplicated_df)
    assert rows(remaining_df, "doc_id") == list(zip(range(2, 900, 3)))
    assert rows(deduplicated_df, "doc_id") == list(zip([None, *range(1, 900, 3)]))
    assert remaining_df.dtypes == deduplicated_df.dtypes == docs.dtypes


def test_table_with_few_large_rows_is_not_broadcast(spark):
    assert fits_broadcast(spark.range(40).withColumn("text", lit("x")))
    assert not fits_broadcast(
        spark.range(40).withColumn("text", repeat(lit("x"), 2**20))
    )
