"""Weak-supervision label model that estimates rule accuracy without labelled data (Dawid and Skene, 1979).

Each document has a latent class, good or bad, and the votes of non-abstaining rules are conditionally
independent given that class. Each rule has two accuracies: one on good documents and one on bad documents.
The second is often low, because most rules detect only one kind of low-quality text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
# Under these priors, a document passes with one BAD vote out of a dozen rules, but not with two.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.995
PRIOR_ACCURACY_ON_BAD = 0.25
# The priors' pseudo-count is this fraction of the corpus plus a fixed number of documents. Without the
# fraction, a large clean corpus would be split into two classes on whatever else the rules happen to detect.
PRIOR_WEIGHT_FRACTION = 0.05
PRIOR_DOCUMENT_COUNT = 100
# Without a cap, a rule with no apparent false positives would override all others and reinforce its own estimate.
MAX_ACCURACY_ON_GOOD = 0.997
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each rule's log-likelihood ratios for GOOD and BAD votes."""
        good_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return float(np.log(self.good_share / (1 - self.good_share))), good_llr, bad_llr

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_llr, bad_llr = self._evidence()
        log_odds = lit(prior)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_llr.tolist(), bad_llr.tolist())
        ):
            log_odds += (
                when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    @classmethod
    def fit(cls, votes_df: DataFrame, rules: int) -> "LabelModel":
        """Fit the model to the ``votes`` column of every row by expectation-maximisation (EM).

        A single aggregation counts the documents with each vote pattern. These counts, at most ``3 ** rules``
        of them, are sufficient statistics, so the corpus is not rescanned on each iteration.
        """
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
            len(pattern_counts), rules
        )
        counts = np.array([count for _, count in pattern_counts], float)
        voted_good = patterns == GOOD
        voted_bad = patterns == BAD
        pseudo_count = PRIOR_WEIGHT_FRACTION * counts.sum() + PRIOR_DOCUMENT_COUNT
        pseudo_good = pseudo_count * PRIOR_GOOD_SHARE
        pseudo_bad = pseudo_count * (1 - PRIOR_GOOD_SHARE)

        n_good = n_bad = np.zeros_like(counts)
        for _ in range(MAX_ITERATIONS):
            acc_on_good = _smoothed_rate(
                n_good @ voted_good,
                n_good @ voted_bad,
                PRIOR_ACCURACY_ON_GOOD,
                pseudo_good,
            )
            model = cls(
                _smoothed_rate(
                    n_good.sum(), n_bad.sum(), PRIOR_GOOD_SHARE, pseudo_count
                ),
                np.minimum(acc_on_good, MAX_ACCURACY_ON_GOOD),
                _smoothed_rate(
                    n_bad @ voted_bad,
                    n_bad @ voted_good,
                    PRIOR_ACCURACY_ON_BAD,
                    pseudo_bad,
                ),
            )
            prior, good_llr, bad_llr = model._evidence()
            expected_good = counts / (
                1 + np.exp(-(prior + voted_good @ good_llr + voted_bad @ bad_llr))
            )
            if np.allclose(
                [expected_good, counts - expected_good], [n_good, n_bad], rtol=TOLERANCE
            ):
                break
            n_good = expected_good
            n_bad = counts - expected_good
        return model


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior_rate: float, pseudo_count: float
) -> np.ndarray:
    return (successes + prior_rate * pseudo_count) / (
        successes + failures + pseudo_count
    )
