"""A binary classifier for messy tabular data, with evaluation against a single-factor baseline.

Rows have a ``label`` (0, 1 or null) and a ``split``. All parameters are fitted on the ``train`` split only.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    exp,
    first,
    isnull,
    lit,
    rint,
    tanh,
    try_divide,
    zeroifnull,
)

from tallyloom.functions.categories import bucketize, derive_tier, map_values
from tallyloom.functions.numbers import finite_or_null
from tallyloom.functions.text import null_to_empty
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import first_n_per_key
from tallyloom.operators.quantiles import compute_column_quantiles
from tallyloom.operators.skew import broadcast_if_small
from tallyloom.session import create_constant_table, materialize, save_step

HOLDOUT_MODULUS = 5
NUM_QUANTILE_BINS = 6
# Number of most frequent values per feature that the solver fits jointly; other weights are kept in DataFrames.
# The two sets are refitted alternately under the same penalty until they converge within TOLERANCE to one model.
JOINT_VALUES = 32
TOLERANCE = 1e-6
# Ridge penalty strength, in equivalent rows. It regularises rare values and matters less as the data grows.
PRIOR_ROWS = 10.0
MIN_PENALTY = 1e-6
# Round probabilities so that results do not depend on the order in which partial sums are combined.
DECIMALS = 6


def with_split(df: DataFrame, id_col: str, label: Column) -> DataFrame:
    """Add ``label`` and ``split``: ``unlabelled`` if null, ``holdout`` for every fifth ID, else ``train``."""
    splits = {
        "unlabelled": isnull("label"),
        "holdout": col(id_col) % HOLDOUT_MODULUS == 0,
    }
    return df.withColumn("label", label).withColumn(
        "split", derive_tier(splits, "train")
    )


def _round_probability(probability: Column) -> Column:
    return rint(probability * 10**DECIMALS) / 10**DECIMALS


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def _fit_features(
    train: DataFrame, categories: Sequence[str], numbers: Sequence[str]
) -> dict[str, Column]:
    """Return a string expression per feature. Numeric features are median-imputed and binned by quantile."""
    features = {name: col(name) for name in categories}
    levels = [
        0.5,
        *(index / NUM_QUANTILE_BINS for index in range(1, NUM_QUANTILE_BINS)),
    ]
    for name, (median, *edges) in sorted(
        compute_column_quantiles(train, numbers, levels).items()
    ):
        features[name] = bucketize(coalesce(finite_or_null(name), lit(median)), edges)
    return {
        name: null_to_empty(value.cast("string")) for name, value in features.items()
    }


def _most_frequent_values(
    grouped: DataFrame, features: Sequence[str], rows: int
) -> list[tuple[str, str, int]]:
    """Rank each feature's top ``JOINT_VALUES + 1`` values by frequency, skipping uninformative constants."""
    counts = (
        grouped.unpivot("count", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") < rows)
    )
    top_values = first_n_per_key(
        counts, ["feature"], [desc("rows"), "value"], JOINT_VALUES + 1, "rank"
    )
    return sorted((row.feature, row.value, row.rank) for row in top_values.collect())


@dataclass(frozen=True)
class Classifier:
    """Logistic regression in which each value of each feature adds its weight to the log-odds."""

    features: Mapping[str, Column]
    weights: Mapping[str, Mapping[str, float]]
    intercept: float
    # For each high-cardinality feature, a DataFrame with the ``value`` and ``weight`` of its rare values.
    rare_weights: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], numbers: Sequence[str]
    ) -> "Classifier":
        """Fit imputation values, bin edges and weights on the training split."""
        train = _filter_split(df, "train")
        features = _fit_features(train, categories, numbers)
        # The solver makes several passes, so aggregate to one row per feature combination, with its count and
        # positive rate. Using two heavily weighted rows instead, one per label, would make the solver diverge.
        aggregates = F.count("*").alias("count"), avg("label").alias("label")
        grouped = materialize(
            train.withColumns(features).groupBy(*features).agg(*aggregates)
        )
        totals = F.sum("count"), F.sum(col("count") * col("label"))
        rows, positives = grouped.agg(*map(zeroifnull, totals)).first()
        ranked = _most_frequent_values(grouped, features, rows)
        joint_values = [
            (feature, value) for feature, value, rank in ranked if rank <= JOINT_VALUES
        ]
        if not joint_values or positives in (0, rows):
            # No informative features or only one class: use an intercept-only model, smoothed to stay finite.
            return cls(
                features, {}, math.log((positives + 1e-9) / (rows - positives + 1e-9))
            )

        penalty = max(PRIOR_ROWS / rows, MIN_PENALTY)
        model = cls({name: col(name) for name in features}, {}, 0.0)._refit_joint(
            grouped, joint_values, penalty
        )
        needs_refit = high_cardinality = [
            feature for feature, _, rank in ranked if rank > JOINT_VALUES
        ]
        while needs_refit:
            deltas = []
            for feature in high_cardinality:
                model, delta = model._refit_rare(grouped, feature, penalty)
                deltas.append(delta)
            model = model._refit_joint(grouped, joint_values, penalty)
            needs_refit = max(deltas) > TOLERANCE
        return replace(model, features=features)

    def _refit_joint(
        self,
        grouped: DataFrame,
        joint_values: Sequence[tuple[str, str]],
        penalty: float,
    ) -> "Classifier":
        """Refit the intercept and the weights of ``joint_values``, holding the rare-value weights fixed."""
        indicators = array(
            *((col(feature) == value).cast("double") for feature, value in joint_values)
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", offsetCol="log_odds", regParam=penalty
        )
        with_offset = replace(self, weights={}, intercept=0.0)._with_log_odds(grouped)
        examples = with_offset.select(
            "label", "count", "log_odds", array_to_vector(indicators).alias("features")
        )
        model = regression.fit(examples.persist())
        examples.unpersist()
        weights = {}
        for (feature, value), weight in zip(
            joint_values, model.coefficients.toArray().tolist(), strict=True
        ):
            weights.setdefault(feature, {})[value] = weight
        return replace(self, weights=weights, intercept=model.intercept)

    def _refit_rare(
        self, grouped: DataFrame, feature: str, penalty: float
    ) -> tuple["Classifier", float]:
        """Take a Newton step for each rare value of a feature. Return the new model and the largest update.

        The feature's weights are then centred, as the penalty favours, and the intercept absorbs their mean.
        """
        p = 1 / (1 + exp(-col("log_odds")))
        count = col("count")
        joint_weights = self.weights[feature]
        old_weight = (
            col(f"_weight_{feature}") if feature in self.rare_weights else lit(0.0)
        )
        aggregates = (
            F.sum(count * (col("label") - p)),
            F.sum(count * p * (1 - p)),
            zeroifnull(first(old_weight)),
        )
        by_value = self._with_log_odds(grouped).groupBy(feature).agg(*aggregates)
        by_value = save_step(by_value.toDF("value", "slope", "curvature", "old"))
        # Match the solver, which scales its penalty by the total curvature.
        ridge = penalty * by_value.agg(F.sum("curvature")).first()[0]
        step = (col("slope") - ridge * col("old")) / (col("curvature") + ridge)
        rare_df = by_value.filter(~col("value").isin(*joint_weights))
        weight = col("old") + tanh(step)
        weight_sum, num_rare, max_step = rare_df.agg(
            F.sum(weight), F.count("*"), F.max(F.abs(step))
        ).first()
        mean = (weight_sum + sum(joint_weights.values())) / (
            num_rare + len(joint_weights)
        )
        centred = {
            "weights": {
                **self.weights,
                feature: {value: old - mean for value, old in joint_weights.items()},
            },
            "rare_weights": {
                **self.rare_weights,
                feature: rare_df.select("value", (weight - mean).alias("weight")),
            },
        }
        return replace(self, intercept=self.intercept + mean, **centred), max(
            max_step, abs(mean)
        )

    def _with_log_odds(self, df: DataFrame) -> DataFrame:
        terms = [
            map_values(self.features[name], weights, 0.0)
            for name, weights in self.weights.items()
        ]
        for name, rare_df in self.rare_weights.items():
            weights = rare_df.toDF("_value", f"_weight_{name}")
            df = lookup_join(
                df.withColumn("_value", self.features[name]), weights, ["_value"]
            )
            terms.append(zeroifnull(f"_weight_{name}"))
        return df.withColumn("log_odds", sum(terms, lit(self.intercept)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1, which is never null. Unseen values have a weight of 0."""
        probability = _round_probability(1 / (1 + exp(-col("log_odds"))))
        return self._with_log_odds(df).select(
            *df.columns, probability.alias("probability")
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` of each ``feature`` and ``value``, for model inspection."""
        weights = [
            (name, *entry)
            for name, by_value in self.weights.items()
            for entry in by_value.items()
        ]
        rows = [("intercept", None, self.intercept), *weights]
        table = create_constant_table(
            spark, rows, "feature string, value string, weight double"
        )
        for name, rare_df in self.rare_weights.items():
            table = table.union(rare_df.select(lit(name), "value", "weight"))
        return table


def _with_baseline(scored: DataFrame, factor: str) -> DataFrame:
    """Return holdout rows with ``baseline``: their factor value's training positive rate, else the overall one."""
    aggregates = F.sum("label").alias("positives"), F.count("*").alias("cases")
    counts = broadcast_if_small(
        _filter_split(scored, "train").groupBy(factor).agg(*aggregates)
    )
    overall_rate = counts.agg(F.sum("positives") / F.sum("cases")).scalar()
    holdout = lookup_join(
        _filter_split(scored, "holdout"), counts, [factor], match_nulls=True
    )
    return holdout.withColumn(
        "baseline",
        _round_probability(coalesce(col("positives") / col("cases"), overall_rate)),
    )


def evaluate_holdout(scored: DataFrame, baseline_factor: str) -> DataFrame:
    """Compute holdout ``rows``, ``auc`` and ``brier`` score for the ``model`` and a single-factor ``baseline``.

    The area under the ROC curve counts ties as half. Its window runs over the distinct rounded
    probabilities, which limits each partition to about a million rows.
    """
    p = col("p")
    positives = col("yes")
    negatives = col("no")
    label = col("label").cast("double")
    return (
        _with_baseline(scored, baseline_factor)
        .withColumnRenamed("probability", "model")
        .unpivot("label", ["model", "baseline"], "predictor", "p")
        .groupBy("predictor", "p")
        .agg(F.sum(label).alias("yes"), F.sum(1 - label).alias("no"))
        .withColumn(
            "no_below",
            F.sum(negatives).over(Window.partitionBy("predictor").orderBy(p))
            - negatives / 2,
        )
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("rows"),
            try_divide(
                F.sum(positives * col("no_below")), F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
            (
                F.sum(positives * (1 - p) ** 2 + negatives * p**2)
                / F.sum(positives + negatives)
            ).alias("brier"),
        )
    )
