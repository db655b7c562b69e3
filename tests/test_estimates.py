"""Tests that validate sketches against exact counts and models against holdout labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tallyloom.operators import classifier
from tallyloom.operators.sketches import heavy_hitters
from tallyloom.plans import churn, survival, votes
from tests.helpers import (
    at,
    make_records,
    rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

SAMPLES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_quartile_estimates_are_within_rank_error(spark, data_dir, sample):
    query = """SELECT contract, (churn = 'Yes') IS TRUE AS churned, list(monthly_charges) AS charges
               FROM subscribers WHERE isfinite(monthly_charges) AND contract <> '' GROUP BY ALL"""
    exact_rows = run_sql(data_dir / sample, query).to_pylist()
    groups = {
        (row["contract"], row["churned"]): np.array(row["charges"])
        for row in exact_rows
    }
    estimates = churn.approx_charge_quartiles(spark, str(data_dir / sample)).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        charges = groups[row.contract, row.churned]
        assert (row.n, row.lowest, row.highest) == (
            len(charges),
            charges.min(),
            charges.max(),
        )
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (charges < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (charges <= estimate).sum() >= (quantile - 0.01) * row.n - 1


@pytest.mark.parametrize("sample", SAMPLES)
def test_voter_estimates_are_within_five_percent(spark, data_dir, sample):
    query = """SELECT bucket, count(DISTINCT member_id) AS voters
               FROM vote_attempts, unnest([voted_at::DATE::VARCHAR, round_no::VARCHAR, 'all']) AS b(bucket)
               WHERE member_id IS NOT NULL GROUP BY 1"""
    exact_counts = {
        row["bucket"]: row["voters"]
        for row in run_sql(data_dir / sample, query).to_pylist()
    }
    estimates = dict(
        rows(
            votes.approx_distinct_voters(spark, str(data_dir / sample)), "bucket voters"
        )
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


@pytest.mark.parametrize("sample", SAMPLES)
def test_hot_books_have_no_false_negatives(spark, data_dir, sample):
    query = """SELECT round_no, book_id, count(*) AS n
               FROM vote_attempts WHERE book_id IS NOT NULL GROUP BY ALL"""
    counts = (
        run_sql(data_dir / sample, query)
        .to_pandas()
        .set_index(["round_no", "book_id"])["n"]
    )
    totals = counts.groupby("round_no").transform("sum")
    hot_books = votes.approx_hot_books(spark, str(data_dir / sample)).collect()
    reported = {(row.round_no, row.book_id): row for row in hot_books}
    required, allowed = (
        set(counts[counts >= share * totals].index) for share in (0.01, 0.008)
    )
    assert required <= reported.keys() <= allowed
    for key, row in reported.items():
        assert row.round_rows == totals[key]
        assert abs(row.rows_estimate - counts[key]) <= 0.002 * totals[key] + 1


def test_quartile_estimates_skip_invalid_rows(spark, source):
    valid = [("a", "Yes", float(charge)) for charge in (5, 1, 4, 2, 3)] + [
        ("A", "yes", -7.0)
    ]
    invalid = [("a", "Yes", charge) for charge in (None, np.nan, np.inf)] + [
        ("", "No", 1.0),
        (None, "No", 1.0),
    ]
    write_tables(
        source,
        subscribers=make_records(
            "contract churn monthly_charges", *valid, *invalid, line_no=1
        ),
    )
    assert rows(churn.approx_charge_quartiles(spark, source)) == [
        ("A", False, 1, -7, -7, -7, -7, -7),
        ("a", True, 5, 1, 2, 3, 4, 5),
    ]


def test_vote_estimates_are_exact_on_small_input_with_edge_cases(spark, source):
    today, tomorrow = at(0), at(86_400)
    attempts = make_records(
        "attempt_id round_no member_id book_id voted_at",
        *[(1, 1, -1, "a", today)] * 197,
        (2, 1, None, "", today),
        (3, 1, 2**62, "", tomorrow),
        (4, 1, -1, "A", tomorrow),
        (5, 2, -1, None, tomorrow),
        (6, 3, None, None, at(-86_400)),
    )
    write_tables(source, vote_attempts=attempts)
    assert rows(votes.approx_hot_books(spark, source)) == [
        (1, "", 2, 200),
        (1, "a", 197, 200),
    ]
    assert rows(votes.approx_distinct_voters(spark, source)) == [
        ("all", "all", 2),
        ("day", "2025-03-09", 1),
        ("day", "2025-03-10", 2),
        ("round", "1", 2),
        ("round", "2", 1),
    ]


def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    item = expr(
        "CASE WHEN id % 1000 < 10 THEN 'hot' WHEN id % 1000 < 17 THEN 'warm' ELSE string(id) END"
    )
    events_df = spark.range(200_000, numPartitions=5).select(
        lit(1).alias("key"), item.alias("item")
    )
    result_df = heavy_hitters(events_df, "item", ["key"], 0.01, 0.002)
    assert rows(result_df) == [(1, "hot", pytest.approx(2000, abs=200), 200_000)]


def holdout_with_baseline(
    scores: pd.DataFrame, table_path, factor: str
) -> pd.DataFrame:
    join_key = scores.columns[0]
    scored = scores.merge(
        pq.read_table(table_path, columns=[join_key, factor])
        .to_pandas()
        .fillna("null"),
        on=join_key,
    )
    train = scored[scored.split == "train"]
    holdout = scored[scored.split == "holdout"]
    rates = (
        holdout[factor]
        .map(train.groupby(factor).label.mean())
        .fillna(train.label.mean())
    )
    return pd.DataFrame(
        {"label": holdout.label, "model": holdout[scores.columns[3]], "baseline": rates}
    )


def compute_auc_and_mse(holdout: pd.DataFrame, predictor: str) -> tuple[float, float]:
    """Return the rank-based ROC AUC and the mean squared error."""
    n_pos = (holdout.label == 1).sum()
    n_neg = (holdout.label == 0).sum()
    auc = (
        holdout[predictor].rank()[holdout.label == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    return auc, ((holdout[predictor] - holdout.label) ** 2).mean()


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize(
    ("model", "report", "table", "factor"),
    [
        (churn.churn_risk_model, churn.churn_model_quality, "subscribers", "contract"),
        (survival.survival_model, survival.survival_model_quality, "passengers", "sex"),
    ],
)
def test_models_are_calibrated_and_beat_baseline(
    spark, data_dir, sample, model, report, table, factor
):
    sample_dir = data_dir / sample
    scores = model(spark, str(sample_dir)).toArrow().to_pandas()
    probability = scores.iloc[:, 3]
    is_train = scores.split == "train"
    assert probability.between(0, 1).all()
    assert probability[is_train].mean() == pytest.approx(
        scores.label[is_train].mean(), abs=0.005
    )

    holdout = holdout_with_baseline(scores, sample_dir / f"{table}.parquet", factor)
    metrics = {
        predictor: compute_auc_and_mse(holdout, predictor)
        for predictor in ("baseline", "model")
    }
    assert (
        metrics["model"][0] > metrics["baseline"][0]
        and metrics["model"][1] < metrics["baseline"][1]
    )
    for predictor, count, *reported in rows(report(spark, str(sample_dir))):
        assert (count, *reported) == pytest.approx(
            (len(holdout), *metrics[predictor]), abs=1e-5
        )


@pytest.mark.parametrize(
    ("model", "table", "label", "values"),
    [
        (churn.churn_risk_model, "subscribers", "churn", ["Yes", "No"]),
        (survival.survival_model, "passengers", "survived", [1, 0]),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, data_dir, source, model, table, label, values
):
    original = pq.read_table(data_dir / "sf0.01" / f"{table}.parquet")
    labels = pa.array(values, original[label].type)
    inverted = pc.coalesce(
        labels[::-1].take(pc.index_in(original[label], labels)), original[label]
    )
    holdout_flipped = pc.if_else(
        original.column(0).to_numpy() % 5 == 0, inverted, original[label]
    )
    modified = original.set_column(
        original.column_names.index(label), label, holdout_flipped
    )
    pq.write_table(modified, f"{source}/{table}.parquet")
    before_df, after_df = (
        model(spark, folder).drop("label")
        for folder in (str(data_dir / "sf0.01"), source)
    )
    assert rows(after_df) == rows(before_df)


def test_model_learns_injected_signal_from_noisy_data(spark, source, output):
    """Only tech_support predicts churn. Payment methods are all unique, and most charges are null or non-finite."""
    rng = np.random.default_rng(0)
    churn_rates = {"No": 0.8, "Yes": 0.1, None: 0.5}
    tech_support = rng.choice(list(churn_rates), 3000)
    subscribers = [
        {
            "line_no": line_no,
            "tech_support": value,
            "payment_method": f"card {line_no}",
            "monthly_charges": [None, np.nan, np.inf, rng.random()][line_no % 4],
            "churn": "Yes" if rng.random() < churn_rates[value] else "No",
        }
        for line_no, value in enumerate(tech_support)
    ]
    write_tables(source, subscribers=subscribers)
    churn.run_churn_risk_model(spark, source, output)
    holdout = read_stored_rows(
        spark, output, "churn_scores", "line_no churn_probability"
    )[::5]
    assert (
        max(
            abs(probability - churn_rates[tech_support[line_no]])
            for line_no, probability in holdout
        )
        < 0.1
    )
    weights = read_stored_rows(spark, output, "churn_model_weights", "feature")
    assert weights.count(("payment_method",)) == 2400


def test_model_learns_signal_in_fortieth_most_frequent_category(spark, source):
    rng = np.random.default_rng(0)
    methods = [rank for rank in range(1, 46) for _ in range(400 - 5 * rank)]
    labels = [
        "Yes" if rng.random() < (0.9 if rank == 40 else 0.1) else "No"
        for rank in methods
    ]
    subscribers = zip(range(len(methods)), map(str, methods), labels)
    write_tables(
        source, subscribers=make_records("line_no payment_method churn", *subscribers)
    )
    scores = {
        methods[line_no]: score
        for line_no, *_, score in rows(churn.churn_risk_model(spark, source))
    }
    assert scores.pop(40) > 0.75 and max(scores.values()) < 0.2


def test_models_score_all_rows_with_degenerate_training_data(spark, source, output):
    subscribers = make_records(
        "line_no churn contract monthly_charges",
        (1, "Yes", "a", None),
        (2, "No", None, None),
        (5, "yes", "new", 1e308),
    )
    passengers = make_records("passenger_id survived", (1, 1), (5, 0), (6, 2))
    write_tables(source, subscribers=subscribers, passengers=passengers)
    churn.run_churn_risk_model(spark, source, output)
    survival.run_survival_model(spark, source, output)
    scores = read_stored_rows(spark, output, "churn_scores")
    assert [split for _, split, *_ in scores] == ["train", "train", "unlabelled"]
    assert all(0 < probability < 1 for *_, probability in scores)
    assert (
        read_stored_rows(spark, output, "survival_predictions", "predicted")
        == [(1,)] * 3
    )
    quality = read_stored_rows(spark, output, "survival_model_quality")
    assert quality == [("baseline", 1, None, 1), ("model", 1, None, 1)]


def test_probabilities_do_not_depend_on_joint_fit_limit(spark, monkeypatch):
    features_df = spark.range(4_000).selectExpr(
        "id", "string(int(sqrt(id)) div 3) AS town", "double(id % 3) AS plan"
    )
    label = expr(
        "int(pmod(xxhash64(id), 100) < 10 + 20 * int(plan) + 7 * (int(town) % 6))"
    )
    labelled_df = classifier.with_split(features_df, "id", label)

    def fit_and_predict() -> list[float]:
        model = classifier.Classifier.fit(labelled_df, ["town"], ["plan"])
        return [
            probability
            for _, probability in rows(model.score(labelled_df), "id probability")
        ]

    expected = fit_and_predict()
    monkeypatch.setattr(classifier, "JOINT_VALUES", 8)
    assert fit_and_predict() == pytest.approx(expected, abs=2e-6)
