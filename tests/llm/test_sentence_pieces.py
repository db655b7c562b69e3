"""Test chunked encoding against SentencePiece's whole-text encoding, and encode/decode round trips."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.inputs import read_tokenizer
from tallyloom.llm.queries import sentencepiece_round_trip
from tallyloom.llm.sentence_pieces import MODEL, decode, encode, max_plus_product
from tallyloom.session import create_constant_table
from tests.helpers import get_physical_plan, rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

# Texts where the token at a chunk boundary depends on context far before or after it.
UNSPLITTABLE_TEXTS = [
    *("a" * length for length in range(200, 204)),
    " " * 211,
    "x" + "=" * 157 + "-" * 90,
    "ab" * 120,
    "漢字😀\x00ǅ" * 40,
    generate_text(1, 100).replace(" ", ""),
    generate_text(2, 100, "ru").replace(" ", "  "),
    "".join(random.Random(0).choices("aeinrst ▁", k=1_500)),
]
# Protobuf field that sets the model type to unigram when appended to a serialized model.
UNIGRAM_MODEL_TYPE_PROTO = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_proto=read_tokenizer(MODEL))


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_chunked_encoding_matches_whole_text_encoding(spark, model, chunk_chars):
    encoded = rows(
        encode(
            make_documents_df(spark, enumerate(UNSPLITTABLE_TEXTS)),
            MODEL,
            chunk_chars,
            3,
        ),
        "doc_id ids chunks",
    )
    assert [ids for _, ids, _ in encoded] == model.encode(UNSPLITTABLE_TEXTS)
    assert all(num_chunks > 3 for _, _, num_chunks in encoded)


def test_unigram_tie_breaking_matches_whole_text_encoding(spark, tmp_path):
    (model_path := tmp_path / "unigram.model").write_bytes(
        read_tokenizer(MODEL) + UNIGRAM_MODEL_TYPE_PROTO
    )
    unigram_model = SentencePieceProcessor(model_file=str(model_path))
    tied_texts = [char * length for char in "a=-l0." for length in range(200, 204)]
    texts = [
        *tied_texts,
        "ab" * 120,
        generate_text(1, 100).replace(" ", ""),
        generate_text(2, 100),
    ]
    encoded = rows(
        encode(make_documents_df(spark, enumerate(texts)), str(model_path), 17, 3),
        "doc_id ids",
    )
    assert [ids for _, ids in encoded] == unigram_model.encode(texts)


def test_duplicate_long_texts_are_partially_aggregated_before_shuffle(spark, model):
    encoded_df = encode(
        make_documents_df(spark, [(1, generate_text(1, 300))] * 300), chunk_chars=200
    )
    assert rows(encoded_df, "ids") == [(model.encode(generate_text(1, 300)),)] * 300
    assert "partial_first(body" in get_physical_plan(encoded_df)


def test_edge_case_documents_round_trip(crowded, model):
    encoded_df = encode(
        with_clashing_columns(make_documents_df(crowded, EDGE_CASE_DOCUMENTS)),
        chunk_chars=500,
    )
    actual = Counter(
        (doc_id, text, *ids)
        for doc_id, text, ids in encoded_df.select(
            "doc_id", decode("ids"), "ids"
        ).collect()
    )
    assert actual == Counter(
        (doc_id, text or "", *model.encode(text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_constant_table(
        spark, enumerate([None, [None], [-1], [32_000], []]), "n int, ids array<int>"
    )
    assert rows(ids_df.select("n", decode("ids"))) == list(
        enumerate([None, None, None, None, ""])
    )


def test_max_plus_product_is_associative_and_keeps_best_path(spark):
    rng = random.Random(1)
    scores = [
        {(a, b): float(rng.randrange(10**6)) for a in range(3) for b in range(3)}
        for _ in "abc"
    ]
    matrix_type = (
        "array<struct<entry: int, exit: int, score: double, states: array<int>>>"
    )
    matrices = [
        [(a, b, score, [b]) for (a, b), score in matrix.items()] for matrix in scores
    ]
    df = create_constant_table(
        spark, [matrices], f"a {matrix_type}, b {matrix_type}, c {matrix_type}"
    )
    a, b, c = map(col, "abc")
    products = max_plus_product(max_plus_product(a, b), c), max_plus_product(
        a, max_plus_product(b, c)
    )
    left_assoc, right_assoc = df.select(*products).first()
    assert left_assoc == right_assoc and len(left_assoc) == 9
    for entry_state, exit_state, score, states in left_assoc:
        paths = (
            (
                scores[0][entry_state, x] + middle_score + scores[2][y, exit_state],
                [exit_state, y, x],
            )
            for (x, y), middle_score in scores[1].items()
        )
        assert (score, states) == max(paths)


def test_sample_documents_round_trip(spark, data_dir, model):
    texts = run_sql(data_dir / "sf0.01", "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    _, sizes, chunks, round_trips, ids = zip(
        *rows(sentencepiece_round_trip(spark, str(data_dir / "sf0.01")))
    )
    assert list(ids) == model.encode(texts) and sizes == tuple(map(len, ids))
    assert all(round_trips) and max(chunks) > 1
