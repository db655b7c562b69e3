"""Tests for MinHash deduplication, checked against reference SQL that compares all pairs of full shingle sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from tallyloom.llm import set_links
from tallyloom.llm.minhash import (
    minhash_components,
    compute_sketches,
    build_lsh_entries,
)
from tallyloom.llm.queries import minhash_groups
from tallyloom.llm.sql import MINHASH_GROUPS
from tallyloom.llm.tasks.shingle_sets import (
    Banding,
    compute_half_keys,
    build_shingle_sets,
)
from tallyloom.llm.tasks.terms import build_normalization_table, split_words
from tallyloom.llm.words import WORD_PATTERN
from tests.helpers import assert_same_table, rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def make_near_duplicates(count: int, max_edits: int) -> list[str]:
    rng = random.Random(3)
    words = generate_text(1, 200).split()
    return [
        " ".join(apply_random_edits(words, rng.randint(1, max_edits), rng))
        for _ in range(count)
    ]


def make_texts_with_shared_passage(count: int) -> list[str]:
    return [
        f"{generate_text(2, 100)} {generate_text(1_000 + i, 30)}" for i in range(count)
    ]


def make_edit_chain(count: int) -> list[str]:
    rng = random.Random(4)
    versions = [generate_text(3, 100).split()]
    for _ in range(count):
        versions.append(apply_random_edits(versions[-1], 1, rng))
    return [" ".join(words) for words in versions]


@pytest.fixture
def tiled(monkeypatch) -> list[int]:
    """Record the number of shingle sets in each tile that is verified."""
    tile_sizes = []
    original_link_tiles = set_links._link_tiles

    def link_tiles_spy(sets, tile, percent):
        tile_sizes.extend(
            count for (count,) in rows(sets.groupBy(*tile).count(), "count")
        )
        return original_link_tiles(sets, tile, percent)

    monkeypatch.setattr(set_links, "_link_tiles", link_tiles_spy)
    return tile_sizes


@given(st.lists(st.text("aAbé\x00\xa0 \n", max_size=30), min_size=1), st.integers(1, 5))
def test_set_sizes_match_distinct_shingle_counts(texts, shingle_size):
    words, counts = split_words(
        pa.array(texts).cast(pa.binary()), build_normalization_table(WORD_PATTERN)
    )
    tokenized = [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    assert words.cast(pa.string()).to_pylist() == [
        word for doc_words in tokenized for word in doc_words
    ]
    expected = [
        {
            tuple(doc_words[i : i + shingle_size])
            for i in range(max(len(doc_words) - shingle_size, 0) + 1)
        }
        for doc_words in tokenized
    ]
    assert build_shingle_sets(words, counts, shingle_size)[1].tolist() == [
        len(shingles - {()}) for shingles in expected
    ]


@pytest.mark.parametrize("shared", [30, 50, 85])
def test_lsh_miss_rate_matches_theoretical_probability(shared):
    num_pairs, banding = 3_000, Banding()
    unions = np.random.default_rng(shared).integers(
        0, 2**64, (num_pairs, 100), np.uint64
    )
    set_size = (100 + shared + 1) // 2
    sides = unions[:, :set_size], unions[:, set_size - shared :]
    left_keys, right_keys = (
        compute_half_keys(side.ravel(), np.full(num_pairs, side.shape[1]), banding)
        for side in sides
    )
    missed = (
        ~(left_keys == right_keys).reshape(num_pairs, 2, -1).any(axis=2).all(axis=1)
    )
    assert missed.mean() == pytest.approx(
        banding.miss_probability(shared / 100), rel=0.1, abs=1e-5
    )


def test_builds_one_lsh_key_per_pair_of_half_keys(spark):
    banding = Banding(halves=6, rows=2)
    sketches = compute_sketches(
        make_documents_df(
            spark, enumerate([generate_text(1), generate_text(1), generate_text(2)])
        ),
        banding=banding,
    )
    entries = build_lsh_entries(sketches.withColumnRenamed("doc_id", "node"), banding)
    assert rows(entries.groupBy("node").agg(count_distinct("key"))) == [
        (0, 36),
        (1, 36),
    ]


def test_sample_data_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_table(
        minhash_groups(spark, str(sample_dir)).toArrow(),
        run_sql(sample_dir, MINHASH_GROUPS),
    )


def test_edge_case_documents(either_session, tmp_path):
    duplicates = [(11, "two\twords"), (None, "ONE"), *[(12, generate_text(7))] * 60]
    docs = make_documents_df(either_session, EDGE_CASE_DOCUMENTS + duplicates)
    expected = run_sql(write_corpus(tmp_path, documents=docs), MINHASH_GROUPS)
    assert_same_table(
        minhash_components(with_clashing_columns(docs), percent=85).toArrow(), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", [100, 80, 100, 79])
    ]
    result_df = minhash_components(
        make_documents_df(spark, enumerate(texts)), shingle_words=1
    )
    assert rows(result_df) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_large_buckets_do_not_lose_matches(crowded, tmp_path):
    texts = [
        *make_near_duplicates(150, 5),
        *make_texts_with_shared_passage(100),
        *make_edit_chain(60),
    ]
    texts += [f"{text} more" for text in make_texts_with_shared_passage(20)]
    docs = make_documents_df(
        crowded, zip(random.Random(5).sample(range(10**6), len(texts)), texts)
    )
    expected = run_sql(write_corpus(tmp_path, documents=docs), MINHASH_GROUPS)
    assert_same_table(
        minhash_components(docs, percent=85, block_shingles=6_000).toArrow(), expected
    )


def test_verification_cost_is_linear_in_bucket_size(spark, tiled):
    texts = [*make_near_duplicates(1_000, 1), *make_texts_with_shared_passage(1_000)]
    result_df = minhash_components(
        make_documents_df(spark, enumerate(texts)), percent=85, block_shingles=20_000
    )
    assert result_df.filter("kept").count() == 1 + 1_000
    assert max(tiled) < 100 and sum(tiled) < 1_100


def test_empty_table(spark):
    assert minhash_components(make_documents_df(spark, [])).isEmpty()
