"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

import re
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyloom.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tallyloom.llm.queries import document_languages
from tallyloom.llm.tasks import word_scores
from tallyloom.llm.tasks.scripts import WordSegmenter
from tallyloom.llm.tasks.viterbi import decode_best_spans
from tallyloom.session import create_constant_table
from tests.helpers import rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def make_labelled_df(spark, records):
    return create_constant_table(
        spark, records, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (seed, generate_text(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 200)
    ]
    invalid_records = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(1, lang="de"), None),
        (None, None, None),
    ]
    return fit_language_model(
        with_clashing_columns(make_labelled_df(spark, records + invalid_records)),
        sample_per_language=50,
    )


@pytest.mark.parametrize("penalty", [0, 7, 400])
def test_viterbi_finds_optimal_score_across_chunks(penalty):
    scores = np.random.default_rng(penalty).integers(-5, 1, (3_000, 3), np.int32)
    doc_starts = np.array([0, 1, 2, 128, 129, 700])
    starts, labels = decode_best_spans(
        np.split(scores, [1, 129, 1_000]), np.isin(range(3_000), doc_starts), penalty
    )
    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    for doc_scores, doc_path in zip(
        np.split(scores, doc_starts[1:]), np.split(path, doc_starts[1:])
    ):
        best_scores = np.zeros(3)
        for emissions in doc_scores:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emissions
            )
        path_score = doc_scores[np.arange(len(doc_path)), doc_path].sum()
        assert (
            path_score - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )


def test_segmenter_splits_on_script_change_and_keeps_combining_marks():
    texts = ["İx1y abcабв", "", "\u0301 😀 हिन्दी 漢字かな"]
    words = WordSegmenter().cut(pa.array(texts))
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.text, words.start, words.end)
    ]
    assert actual == ["İx", "y", "abc", "абв", "हिन्दी", "漢字", "かな"]


def test_passages_get_spans_but_single_words_only_if_script_differs(spark, model):
    passages = [
        generate_text(1, 40),
        generate_text(2, 30, "de"),
        generate_text(3, 10, "uk"),
        generate_text(4, 50),
    ]
    texts = [
        " ".join(passages),
        f"{generate_text(5, 20)} schungkeit {generate_text(6, 20)}",
        f"{generate_text(5, 20)} стовы {generate_text(6, 20)}",
    ]
    mixed, same_script, other_script = (
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [span.lang for span in mixed.spans] == ["en", "de", "uk", "en"]
    assert [texts[0][span.start : span.end] + "." for span in mixed.spans] == passages
    assert mixed.lang_pred == "en" and 0.6 < mixed.score < 0.75
    assert [
        [span.lang for span in row.spans] for row in (same_script, other_script)
    ] == [["en"], ["en", "ru", "en"]]


def test_edge_case_documents(spark, model):
    assert model.languages == sorted(SYLLABLES)
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, (20, "ελληνικά"), (21, "thing стовы")]
        )
    )
    predictions = rows(identify_languages(docs, model), "doc_id lang_pred score")
    assert Counter(row[0] for row in predictions) == Counter(
        [*(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS), 20, 21]
    )
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(n, 0) for n in (None, 1, 2, 3, 7)]
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert {(20, "de"), (21, "en"), (-(2**63), "en")} < {row[:2] for row in predictions}
    identified_df = drop_unidentified(
        docs.filter("doc_id IS NULL OR doc_id IN (1, 7, 8, 20)"), model
    )
    assert identified_df.dtypes == docs.dtypes and rows(
        identified_df, "doc_id"
    ) == list(zip([None, None, 8, 8]))


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_labelled_df(spark, [(1, generate_text(1), None), (2, "123", None)])
    model = fit_language_model(docs)
    assert rows(identify_languages(docs, model), "lang_pred score") == [
        ("und", 0),
        ("und", 0),
    ]
    assert rows(drop_unidentified(docs, model), "doc_id") == [(1,)]


def test_predicts_every_row_with_hundreds_of_labels(spark):
    docs = make_labelled_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 20), f"label {doc_id}")
            for doc_id in range(600)
        ],
    )
    model = fit_language_model(docs)
    assert len(model.languages) == 600 and model.points.nbytes < 2**20
    assert (
        len(
            [
                lang
                for (lang,) in rows(identify_languages(docs, model), "lang_pred")
                if lang != "und"
            ]
        )
        == 600
    )
    assert 30 < len(fit_language_model(docs, max_sample=60).languages) < 90


def label(model, texts: list[str]) -> list[dict]:
    return pa.concat_arrays(
        list(word_scores.predict_language_batches([pa.array(texts)], model, 3_072))
    ).to_pylist()


def test_chunking_preserves_spans_and_bounds_memory(model, monkeypatch):
    texts = [
        " ".join(
            generate_text(n, 10 + n, lang) for n in range(9) for lang in SYLLABLES
        ),
        "ab" * 900 + " стовы",
    ]
    expected = label(model, texts)
    with monkeypatch.context() as patch:
        patch.setattr(word_scores, "SCORES_AT_ONCE", 99)
        assert label(model, texts) == expected
    large_model = replace(
        model, languages=model.languages * 20, uses=np.tile(model.uses, 20)
    )
    tracemalloc.start()
    label(large_model, [generate_text(1, 1_000) * 200])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 250 * 2**20


def reference_prediction(model, text: str) -> str:
    """Return the language with the most letters on the best path, using naive word-by-word Viterbi."""
    paths = [(0, Counter())] * len(model.languages)
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        ngram_hashes = word_scores._iter_ngram_hashes(
            np.array([*map(ord, word), 0], np.uint32)
        )
        scores = sum(model.points_of(hashes).sum(axis=0) for hashes in ngram_hashes)
        emissions = np.maximum(scores - scores.max(), -word_scores.MAX_WORD_POINTS)
        best_score, best_letter_counts = max(paths, key=lambda path: path[0])
        predecessors = (
            max(
                path, (best_score - 3_072, best_letter_counts), key=lambda path: path[0]
            )
            for path in paths
        )
        paths = [
            (score + emission, letter_counts + Counter({lang: len(word)}))
            for (score, letter_counts), emission, lang in zip(
                predecessors, emissions, model.languages
            )
        ]
    _, letter_counts = max(paths, key=lambda path: path[0])
    return max(sorted(letter_counts), key=letter_counts.get)


def test_query_matches_reference_predictions(spark, tmp_path):
    latin_langs = ["en", "de", "fi"]
    records = [
        (
            n,
            f"{generate_text(n, 30, latin_langs[n % 3])} {generate_text(n, n % 45, latin_langs[n // 3 % 3])}",
            latin_langs[n % 3],
        )
        for n in range(90)
    ]
    model = fit_language_model(
        make_labelled_df(
            spark, [row for row in records if zlib.crc32(b"%d" % row[0]) % 5]
        )
    )
    result_df = document_languages(
        spark, write_corpus(tmp_path, documents=make_labelled_df(spark, records))
    )
    assert rows(result_df, "doc_id lang_pred") == [
        (n, reference_prediction(model, text)) for n, text, _ in records
    ]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, source):
    true_labels = dict(
        zip(
            *run_sql(data_dir / "sf0.01", "SELECT doc_id, lang FROM documents")
            .to_pydict()
            .values()
        )
    )
    held_out_ids = sorted(
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(f"{source}/documents.parquet")
    predictions = dict(
        rows(document_languages(spark, source).filter("held_out"), "doc_id lang_pred")
    )
    assert list(predictions) == held_out_ids and "wrong" not in predictions.values()
    assert (
        np.mean([lang == true_labels[doc_id] for doc_id, lang in predictions.items()])
        > 0.98
    )
