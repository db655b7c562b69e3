"""Tests for sequence packing, checked against the reference tokenizer and by unpacking the sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm.inputs import read_tokenizer
from tallyloom.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    plan_gap_filling_splits,
    pack_pieces,
    shortest_pack_first,
)
from tallyloom.llm.queries import packed_sequences
from tallyloom.llm.tasks import token_ids
from tallyloom.session import create_constant_table
from tests.helpers import rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    collect_rows_with_task_ids,
    with_clashing_columns,
    write_corpus,
)

FRAGMENTS = [
    *"ab .,'\n\t1é漢😀\xa0\u3000\u2009\x85\x1c",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("file", [TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(file, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 1_000)
    encoder = token_ids.WordEncoder(read_tokenizer(file))
    assert encoder.by_words == (file == TOKENIZER)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)))
def test_plan_covers_all_pieces_and_matches_greedy_sequence_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    assert (
        Counter(
            length for pattern in patterns for length in pattern.lengths * pattern.count
        )
        == histogram
    )
    assert all(pattern.filled == sum(pattern.lengths) <= 32 for pattern in patterns)
    assert len(patterns) <= 2 * len(histogram)
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        sequence_lengths.sort(reverse=True)
        sequence_lengths.append(
            length
            + (
                sequence_lengths.pop()
                if sequence_lengths and sequence_lengths[-1] + length <= 32
                else 0
            )
        )
    assert sum(pattern.count for pattern in patterns) == len(sequence_lengths)


def test_plan_size_is_independent_of_piece_counts():
    assert shortest_pack_first({1: 10**15, 1000: 10**9}, 1024)[0].count == 10**9


def test_edge_case_documents_round_trip(either_session, ids_of):
    docs = EDGE_CASE_DOCUMENTS + [(100 + i, generate_text(7, 5)) for i in range(200)]
    pieces = tokenize_and_split(
        with_clashing_columns(make_documents_df(either_session, docs)), max_length=100
    )
    sequences = assemble_sequences(pack_pieces(pieces, 100), 100, pad_id=7).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    unpacked = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.tokens :] == (
            [] if row.tokens.bit_count() == 1 else [7] * (100 - row.tokens)
        )
        unpacked.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in row.pieces
        )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in docs]
    assert unpacked == Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    schema = (
        "doc_id int, start int, length int, Offset string, place string, piece string"
    )
    packed = pack_pieces(
        create_constant_table(
            spark, [(1, 0, 3, "a", "b", "c"), (2, 0, 5, "d", "e", "f")], schema
        ),
        8,
    )
    assert rows(packed) == [(1, 0, 3, 5, "b", "c", 0), (2, 0, 5, 0, "e", "f", 0)]


def test_rejects_piece_longer_than_max_length(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_constant_table(
                spark, [(1, 0, 9)], "doc_id int, start int, length int"
            ),
            8,
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 1_024), st.integers(10**5, 10**9), min_size=1, max_size=6
    )
)
@example({513: 400})
@example({600: 400})
@example({700: 400})
def test_splitting_achieves_high_packing_efficiency_for_any_lengths(histogram):
    splits = plan_gap_filling_splits(histogram, 1_024, 0.03)
    split_histogram = Counter()
    for length, count in histogram.items():
        for part_length in splits.get(length, [length]):
            split_histogram[part_length] += count
    assert all(sum(part_lengths) == length for length, part_lengths in splits.items())
    num_sequences = sum(
        pattern.count for pattern in shortest_pack_first(split_histogram, 1_024)
    )
    assert (
        sum(length * count for length, count in histogram.items())
        >= 0.95 * 1_024 * num_sequences
    )


@pytest.fixture(params=["sample", "just over half a sequence each"])
def corpus(request, spark, data_dir, tmp_path):
    if request.param == "sample":
        return data_dir / "sf0.01"
    texts = (f"{i}" + " cat dog" * (260 + i % 40) for i in range(400))
    return write_corpus(tmp_path, documents=make_documents_df(spark, enumerate(texts)))


def test_packs_every_token_exactly_once_with_minimal_padding(spark, corpus, ids_of):
    docs = run_sql(corpus, "SELECT doc_id, text FROM documents").to_pylist()
    tokens_by_doc = {doc["doc_id"]: ids_of(doc["text"]) for doc in docs}
    packed_counts = Counter()
    positions_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, num_tokens, sequence_id, offset in rows(
        packed_sequences(spark, corpus)
    ):
        assert (start, num_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert crc == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 1024
        for positions in positions_by_sequence.values()
    )
    assert packed_counts.total() / (1024 * len(positions_by_sequence)) > 0.98


def test_identical_pieces_are_distributed_across_tasks(crowded):
    pieces = create_constant_table(
        crowded, [(7, 256)] * 2_000, "doc_id bigint, length bigint"
    )
    actual = collect_rows_with_task_ids(pack_pieces(pieces), "sequence_id offset")
    assert sorted(row[1:] for row in actual) == [
        (i // 4, i % 4 * 256) for i in range(2_000)
    ]
    assert max(Counter(row[0] for row in actual).values()) < len(actual) / 3
