"""A quality filter trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a linear function of its text features, and the probability that one document is preferred to
another is the logistic function of their strength difference. The weights minimise the logistic loss on the feature
differences of a bounded sample of pairs. Documents below a corpus-wide strength quantile are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.llm.quality_features import N_FEATURES, text_features
from cofollow.llm.tasks import apply_scalar_udf, to_utf8_bytes
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary

MAX_PAIRS = 20_000
PASS_THRESHOLD = 0.3

_PAIRS_PER_DOCUMENT = 4
_MAX_NEWTON_STEPS = 50
# Strengths are clipped and quantiles fall on multiples of the step, so the histogram has at most 16,385 bins.
_MAX_STRENGTH = 64.0
_STRENGTH_STEP = 1 / 128
_SLOPES = np.geomspace(0.25, 8, 21)


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with one weight per text feature."""

    weights: np.ndarray

    def strength(self) -> Column:
        """Return the clipped Bradley-Terry strength of ``text``, or 0 if it is null or empty."""
        weights = self.weights
        strength = apply_scalar_udf(
            lambda text: (text_features(text) * weights).sum(),
            to_utf8_bytes(),
            "DOUBLE",
        )
        return F.greatest(
            F.least(strength, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
        )


@dataclass(frozen=True)
class QualityFilter:
    """A fitted ranker, its ``doc_id, strength`` output for the corpus, and the minimum strength for acceptance."""

    ranker: QualityRanker
    strengths: DataFrame
    threshold: float
    pass_mark: float
    slope: float

    def scores(self) -> DataFrame:
        """Return ``doc_id, score, accepted``. The score is P(good) and equals ``pass_mark`` at the threshold."""
        odds_ratio = F.exp(self.slope * (self.threshold - F.col("strength")))
        score = self.pass_mark / (self.pass_mark + (1 - self.pass_mark) * odds_ratio)
        return self.strengths.select(
            "doc_id", score.alias("score"), (score >= self.pass_mark).alias("accepted")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the documents at or above the threshold. Rescoring them is cheaper than shuffling them for a join."""
        return docs.filter(self.ranker.strength() >= self.threshold)


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = PASS_THRESHOLD,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Fit a filter on ``doc_id, quality`` labels (1 good, 0 bad), with the threshold at a corpus strength quantile.

    ``reject_share`` sets the quantile. The default minimises the misclassification cost on the labelled documents, where
    a false positive costs ``pass_mark`` and a false negative ``1 - pass_mark``. If the quantile falls among tied
    strengths, all of those documents are accepted. Multiple labels for a document are resolved by majority vote, and a
    tied vote leaves it unlabelled. Null labels and labels for missing documents are ignored. Unless both classes are
    present, nothing is learned and every document is accepted. Null text is scored as empty, and long text is not
    truncated. Every row gets one score, including rows with null or duplicate ids. Other columns are ignored.
    """
    majority_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("mean"))
    )
    majority_labels = majority_labels.filter("mean != 0.5").selectExpr(
        "doc_id", "mean > 0.5 AS good"
    )
    majority_labels = materialize(
        majority_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    ranker = fit_ranker(
        docs, _build_preference_pairs(majority_labels, max_pairs), max_pairs
    )
    strengths = materialize(docs.select("doc_id", ranker.strength().alias("strength")))
    histogram = _Histogram.of(strengths, majority_labels)
    if reject_share is None:
        reject_share = histogram.cheapest_share(pass_mark)
    threshold = histogram.quantile(reject_share)
    return QualityFilter(
        ranker,
        strengths,
        threshold,
        pass_mark,
        histogram.likeliest_slope(threshold, pass_mark),
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 4.0,
) -> QualityRanker:
    """Fit the weights on at most ``max_pairs`` ``winner, loser`` id pairs, sampled by hash.

    Pairs with a null or missing document are ignored. ``l2_penalty`` is the regularisation strength in units of
    documents, so its effect shrinks as the number of training documents grows.
    """
    non_null_pairs = preferences.selectExpr("bigint(winner)", "bigint(loser)").dropna()
    pairs = (
        non_null_pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.stack([pairs["winner"].to_numpy(), pairs["loser"].to_numpy()])
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    feature_table = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            apply_scalar_udf(text_features, to_utf8_bytes(), "ARRAY<FLOAT>").alias(
                "features"
            ),
        )
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    winners, losers = ids.searchsorted(pairs[:, np.isin(pairs, ids).all(axis=0)])
    if not len(winners):
        return QualityRanker(np.zeros(N_FEATURES))
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    differences = (features[winners] - features[losers]).astype(np.float64)
    return QualityRanker(
        _minimise_logistic_loss(differences, l2_penalty * len(winners) / len(ids))
    )


def _build_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Build (good, bad) pairs, matching each majority-class document round-robin with a few from the minority class."""
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    max_per_class = max(1, max_pairs // _PAIRS_PER_DOCUMENT)
    good_ids, bad_ids = (
        labels.filter(condition)
        .orderBy(*hash_order)
        .limit(max_per_class)
        .toArrow()["doc_id"]
        .to_numpy()
        for condition in ("good", "NOT good")
    )
    pair_indices = np.arange(
        _PAIRS_PER_DOCUMENT * max(len(good_ids), len(bad_ids))
        if len(good_ids) and len(bad_ids)
        else 0
    )
    majority_indices = pair_indices // _PAIRS_PER_DOCUMENT
    winners, losers = (
        (majority_indices, pair_indices)
        if len(good_ids) >= len(bad_ids)
        else (pair_indices, majority_indices)
    )
    pairs = {
        "winner": good_ids.take(winners, mode="wrap"),
        "loser": bad_ids.take(losers, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def _minimise_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, error_prob @ differences - l2_penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class _Histogram:
    """Total, good and bad document counts for each non-empty strength bin, in ascending order."""

    bins: np.ndarray
    n_docs: np.ndarray
    n_good: np.ndarray
    n_bad: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame, labels: DataFrame) -> "_Histogram":
        counts = (
            join_skewed_to_summary(strengths, labels, "doc_id", "left")
            .groupBy(F.floor(F.col("strength") / _STRENGTH_STEP))
            .agg(F.count("*"), F.expr("count_if(good)"), F.expr("count_if(NOT good)"))
        )
        return cls(*np.array(sorted(counts.collect()) or [(0, 1, 0, 0)]).T)

    def cheapest_share(self, pass_mark: float) -> float:
        """Return the rejected fraction that minimises misclassification cost, breaking ties by the widest bin gap."""
        costs = (1 - pass_mark) * _exclusive_cumsum(
            self.n_good
        ) - pass_mark * _exclusive_cumsum(self.n_bad)
        gaps = np.diff(self.bins, prepend=self.bins[0])
        best_index = np.argmax(np.where(costs <= costs.min() + 1e-9, gaps, -1))
        return self._shares_below()[best_index]

    def quantile(self, reject_share: float) -> float:
        """Return the threshold, midway between non-empty bins, that rejects the most documents within ``reject_share``."""
        first_accepted_index = max(
            0, self._shares_below().searchsorted(reject_share, "right") - 1
        )
        last_rejected_bin = (
            self.bins[first_accepted_index - 1]
            if first_accepted_index
            else self.bins[0] - 2 / _STRENGTH_STEP
        )
        return (
            float(last_rejected_bin + 1 + self.bins[first_accepted_index])
            / 2
            * _STRENGTH_STEP
        )

    def likeliest_slope(self, threshold: float, pass_mark: float) -> float:
        """Grid-search the maximum-likelihood logistic slope, with P(good) fixed to ``pass_mark`` at the threshold."""
        log_odds = np.outer(
            _SLOPES, (self.bins + 0.5) * _STRENGTH_STEP - threshold
        ) - np.log(1 / pass_mark - 1)
        losses = (
            np.logaddexp(0, -log_odds) @ self.n_good
            + np.logaddexp(0, log_odds) @ self.n_bad
        )
        return float(_SLOPES[losses.argmin()])

    def _shares_below(self) -> np.ndarray:
        return _exclusive_cumsum(self.n_docs) / self.n_docs.sum()


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum() - counts
