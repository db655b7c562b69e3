"""Tests for quality filtering, checked against Python references, known rule accuracies and ground-truth labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, avg, col, lit

from tallyloom.llm import label_model, quality
from tallyloom.llm.label_model import BAD, GOOD, LabelModel
from tallyloom.llm.queries import quality_verdicts
from tallyloom.session import create_constant_table
from tests.helpers import rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
REPETITIVE_TEXTS = [
    "a a a",
    "a a a a",
    "a b c x a b c",
    "a bc d ab c d",
    "A b c a b c",
    "x\n \n \nx\nx\r\nx\n#*$%&|<>",
]


def reference_base_signals(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_edge_case_documents(spark):
    half_repeated = " ".join(f"w{i}" for i in [*range(75), *range(25)])
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [*REPETITIVE_TEXTS, half_repeated, half_repeated + " w25"], start=100
        ),
    ]
    classified_df = quality.classify_quality(
        with_clashing_columns(make_documents_df(spark, docs))
    )
    assert Counter(rows(classified_df, BASE_COLUMNS)) == Counter(
        (doc_id, *reference_base_signals(text)) for doc_id, text in docs
    )
    assert (
        rows(
            classified_df.filter("kept AND base_failed OR quality NOT BETWEEN 0 AND 1")
        )
        == []
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLACE_BITS", 62)
    texts = [*REPETITIVE_TEXTS, generate_text(1) + " " + generate_text(1, 20)]
    actual = rows(
        quality.compute_quality_signals(make_documents_df(spark, enumerate(texts))),
        "doc_id n_repeat_words",
    )
    assert actual == [
        (doc_id, reference_base_signals(text)[4]) for doc_id, text in enumerate(texts)
    ]


def test_tolerates_single_bad_vote_but_drops_low_quality_documents(spark):
    # The low-quality texts are synthetic test data.
    acceptable_texts = [
        generate_text(1).replace(".", ""),
        generate_text(2).upper(),
        generate_text(3, lang="ru"),
    ]
    low_quality_texts = [
        generate_text(4).replace(" ", " | "),
        generate_text(5).replace(" ", "$$$ "),
        generate_text(6).upper().replace(" ", "!! "),
    ]
    texts = (
        acceptable_texts
        + low_quality_texts
        + [generate_text(seed) for seed in range(10, 40)]
    )
    actual = rows(
        quality.classify_quality(make_documents_df(spark, enumerate(texts))),
        "doc_id kept votes",
    )
    assert [doc_id for doc_id, kept, _ in actual if not kept] == [3, 4, 5]
    assert [votes.count(BAD) for _, _, votes in actual[:3]] == [1, 1, 0]


def test_drop_low_quality_preserves_schema_and_passing_rows(either_session):
    docs = with_clashing_columns(make_documents_df(either_session, EDGE_CASE_DOCUMENTS))
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id") == list(
        zip([None, None, -(2**63), 8, 8, 9, 10, 10])
    )


def simulate_votes(
    spark,
    good_fraction: float,
    accuracy_on_good: np.ndarray,
    accuracy_on_bad: np.ndarray,
):
    rng = np.random.default_rng(0)
    shape = (20_000, len(accuracy_on_good))
    is_good = rng.random((shape[0], 1)) < good_fraction
    is_good_vote = rng.random(shape) < np.where(
        is_good, accuracy_on_good, 1 - accuracy_on_bad
    )
    votes = np.where(is_good_vote, GOOD, BAD) * (rng.random(shape) < 0.8)
    return create_constant_table(
        spark,
        zip(is_good[:, 0].tolist(), votes.tolist()),
        "good boolean, votes array<int>",
    )


def test_label_model_recovers_accuracies_and_beats_all_rules_baseline(spark):
    accuracy_on_good = np.array([0.99, 0.99, 0.98, 0.95, 0.97, 0.6, 0.7])
    accuracy_on_bad = np.array([0.9, 0.5, 0.7, 0.8, 0.6, 0.4, 0.3])
    votes_df = simulate_votes(spark, 0.6, accuracy_on_good, accuracy_on_bad)
    model = LabelModel.fit(votes_df, len(accuracy_on_good))
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.04)
    predictions = model.probability(col("votes")) >= 0.5, ~array_contains("votes", BAD)
    model_accuracy, baseline_accuracy = votes_df.agg(
        *(avg((prediction == col("good")).cast("int")) for prediction in predictions)
    ).first()
    assert model_accuracy > 0.95 and baseline_accuracy < 0.75


def test_clean_corpus_is_not_split_into_two_classes(spark):
    accuracies = np.array([0.9, 0.95, *[0.999] * 10])
    votes_df = simulate_votes(spark, 1.0, accuracies, accuracies)
    model = LabelModel.fit(votes_df, len(accuracies))
    dropped = rows(votes_df.filter(model.probability(col("votes")) < 0.5), "votes")
    assert model.good_share > 0.98 and all(
        votes.count(BAD) >= 2 for (votes,) in dropped
    )


def test_perfect_precision_rule_cannot_reject_document_alone(spark):
    model = LabelModel.fit(
        simulate_votes(spark, 0.85, np.ones(12), np.full(12, 0.3)), 12
    )
    single_bad_vote = lit([BAD] + [GOOD] * 11)
    assert spark.range(1).select(model.probability(single_bad_vote)).first()[0] > 0.5


def test_sample_data_matches_reference_signals_and_labels(spark, data_dir):
    query = "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    docs = run_sql(data_dir / "sf0.01", query).to_pylist()
    actual = rows(
        quality_verdicts(spark, str(data_dir / "sf0.01")), f"{BASE_COLUMNS} kept"
    )
    assert [row[:-1] for row in actual] == [
        (doc["doc_id"], *reference_base_signals(doc["text"])) for doc in docs
    ]
    passed_base_rules = [
        (kept, doc["quality"])
        for (*_, failed, kept), doc in zip(actual, docs)
        if not failed
    ]
    assert (
        np.mean(
            [kept == label for kept, label in passed_base_rules if label is not None]
        )
        > 0.99
    )


def reference_posteriors(votes: np.ndarray) -> np.ndarray:
    """Return P(good) for each document, using naive per-row expectation-maximisation with probability products."""
    prior_weight = (
        label_model.PRIOR_WEIGHT_FRACTION * len(votes)
        + label_model.PRIOR_DOCUMENT_COUNT
    )
    p_good = p_bad = np.zeros(len(votes))
    for _ in range(500):
        good_fraction = (p_good.sum() + 0.8 * prior_weight) / (
            p_good.sum() + p_bad.sum() + prior_weight
        )
        accuracy_on_good = (p_good @ (votes == GOOD) + 0.995 * 0.8 * prior_weight) / (
            p_good @ abs(votes) + 0.8 * prior_weight
        )
        accuracy_on_bad = (p_bad @ (votes == BAD) + 0.25 * 0.2 * prior_weight) / (
            p_bad @ abs(votes) + 0.2 * prior_weight
        )
        likelihood_good, likelihood_bad = (
            np.select(
                [votes == GOOD, votes == BAD], [p_good_vote, 1 - p_good_vote], 1
            ).prod(axis=1)
            for p_good_vote in (
                np.minimum(accuracy_on_good, 0.997),
                1 - accuracy_on_bad,
            )
        )
        p_good = (
            good_fraction
            * likelihood_good
            / (good_fraction * likelihood_good + (1 - good_fraction) * likelihood_bad)
        )
        p_bad = 1 - p_good
    return p_good


def test_query_matches_reference_posteriors_and_downweights_noisy_rule(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    noisy_df = quality.classify_quality(
        docs, quality.RULES | {"noise": ("n_words % 3 > 0", "n_words % 3 = 0")}
    )
    _, votes, scores_with_noise, kept_with_noise = map(
        np.array, zip(*rows(noisy_df, "doc_id votes quality kept"))
    )
    baseline_rows = rows(
        quality_verdicts(spark, str(data_dir / "sf0.01")), "doc_id quality kept"
    )
    _, scores_without_noise, kept = map(np.array, zip(*baseline_rows))
    assert scores_with_noise == pytest.approx(reference_posteriors(votes), abs=1e-6)
    assert scores_without_noise == pytest.approx(
        reference_posteriors(votes[:, :-1]), abs=1e-6
    )
    assert (
        np.mean(kept & (votes[:, -1] == BAD)) > 0.2
        and np.mean(kept_with_noise != kept) < 0.01
    )
