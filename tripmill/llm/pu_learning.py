"""Positive-unlabelled (PU) learning of a logistic model, without negative examples.

Given a class prior p, the risk on negatives equals the risk on all rows minus p times that on positives.
A flexible model can drive this estimate below zero by overfitting the positives, so it is clamped at
zero (Kiryo et al., 2017). The prior p is found by best-bin estimation (Garg et al., 2021).

The risk is defined over the full dataset, but scanning it for each of hundreds of gradient steps would be
slow. The steps run on a sample instead, and a few full passes measure the sampling error in the risk and
its gradient (Shamir, Srebro and Zhang, 2014).
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.batches import sum_over_batches

_NUM_STEPS = 300
_LEARNING_RATE = 0.1
_RIDGE_PENALTY = 4.0
# Proximal penalty that keeps each pass close to the weights at which the sampling error was measured.
_DAMPING = 1e-3
_NUM_FOLDS = 3
_NUM_SCORE_BINS = 200
_BOUND_FAILURE_PROBABILITY = 0.1


class PUModel(NamedTuple):
    """Logistic model parameters and the estimated class prior used to fit them."""

    coefficients: tuple[float, ...]
    intercept: float
    prior: float | None


class _Rows(NamedTuple):
    """Standardised features with a trailing column of ones for the intercept."""

    inputs: np.ndarray
    positive: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(
        cls, means: np.ndarray, scales: np.ndarray, batch: pa.RecordBatch
    ) -> "_Rows":
        inputs = np.column_stack(
            [(_feature_matrix(batch) - means) / scales, np.ones(batch.num_rows)]
        )
        return cls(inputs, np.array(batch["positive"]), np.array(batch["fold"]))


def fit_positive_unlabelled(
    examples: DataFrame, min_scales: np.ndarray, sample_rows: int, passes: int
) -> PUModel:
    """Fit a model to materialised rows with ``features``, a known-``positive`` flag and a sampling hash ``lot``.

    Features are divided by their standard deviation, floored at ``min_scales``. The driver collects only
    sums and two samples of at most ``sample_rows`` rows each: one of positives and one of all rows. If
    there are no positives, every logit is 0.
    """
    df = examples.select(
        "features", "positive", "lot", F.pmod("lot", F.lit(_NUM_FOLDS)).alias("fold")
    )
    n_features = len(min_scales)
    (n_positive, n_total), sums, squared_sums = np.split(
        sum_over_batches(df, _compute_feature_moments, 2 + 2 * n_features),
        [2, 2 + n_features],
    )
    if not n_positive:
        return PUModel((0.0,) * n_features, 0.0, None)
    means = _round_sums(sums / n_total)
    scales = _round_sums(
        np.sqrt(np.maximum(squared_sums / n_total - means**2, min_scales**2))
    )
    standardise = partial(_Rows.of, means, scales)
    samples = [
        standardise(_sample(*population, sample_rows))
        for population in ((df.filter("positive"), n_positive), (df, n_total))
    ]
    ridge = np.append(np.full(n_features, _RIDGE_PENALTY / len(samples[0].inputs)), 0)

    # Use out-of-fold scores, since overfitting the positives would underestimate the prior.
    rankers = np.array(
        [
            _fit_logistic_ranker([s.inputs[s.fold != fold] for s in samples], ridge)
            for fold in range(_NUM_FOLDS)
        ]
    )
    prior = best_bin_prior(
        sum_over_batches(
            df,
            lambda batch: _compute_score_histograms(rankers, standardise(batch)),
            (_NUM_SCORE_BINS, 2),
        )
    )
    # Overestimating the prior causes false positives, while underestimating it by a standard error is harmless.
    prior /= 1 + 0.5 / math.sqrt(n_positive)

    def compute_sample_stats(weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _compute_score_gradient_and_sum(weights, sample.inputs)
                / len(sample.inputs)
                for sample in samples
            ]
        )

    def compute_full_stats(weights: np.ndarray) -> np.ndarray:
        totals = sum_over_batches(
            df,
            lambda batch: _compute_positive_and_total_score_sums(
                weights, standardise(batch)
            ),
            (2, len(weights) + 1),
        )
        return _round_sums(totals / [[n_positive], [n_total]])

    def compute_corrected_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _risk_gradient_and_value(
                prior, compute_sample_stats(weights) + sampling_error
            )[:-1]
            + ridge * weights
            + damping * (weights - start_weights)
        )

    candidates, start_weights, sampling_error, damping = (
        [],
        np.zeros(len(ridge)),
        0.0,
        0.0,
    )
    for _ in range(passes):
        weights = _minimise_with_adam(compute_corrected_gradient, start_weights)
        full_stats = compute_full_stats(weights)
        candidates.append(
            (
                _risk_gradient_and_value(prior, full_stats)[-1]
                + ridge @ weights**2 / 2,
                weights.tolist(),
            )
        )
        start_weights, sampling_error, damping = (
            weights,
            full_stats - compute_sample_stats(weights),
            _DAMPING,
        )
    *weights, intercept = min(candidates)[1]
    return PUModel(
        tuple((weights / scales).tolist()),
        float(intercept - weights / scales @ means),
        prior,
    )


def best_bin_prior(bin_counts: np.ndarray) -> float:
    """Estimate the class prior from histograms of known positives and of all rows, in descending score order.

    Above any threshold, the fraction of all rows divided by the fraction of positives is at least the prior,
    with equality when no negatives remain. The chosen threshold minimises this ratio's upper confidence bound.
    """
    totals = bin_counts.sum(axis=0)
    cumulative_fractions = bin_counts.cumsum(axis=0) / totals
    positive_fractions, overall_fractions = cumulative_fractions[
        cumulative_fractions[:, 0] > 0
    ].T
    confidence_margin = np.sqrt(
        math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * totals)
    ).sum()
    best_bin = np.argmin((overall_fractions + confidence_margin) / positive_fractions)
    return min(float(overall_fractions[best_bin] / positive_fractions[best_bin]), 1.0)


def _risk_gradient_and_value(prior: float, score_stats: np.ndarray) -> np.ndarray:
    """Return the gradient of the non-negative PU risk, followed by its value minus the prior.

    ``score_stats`` holds the gradient and value of the mean score, for positives and for all rows.
    Uses the sigmoid loss: ``score`` for a row treated as negative, and ``1 - score`` for a positive.
    """
    positive_stats, overall_stats = score_stats
    negative_risk = overall_stats - prior * positive_stats
    return negative_risk * (negative_risk[-1] > 0) - prior * positive_stats


def _fit_logistic_ranker(samples: list[np.ndarray], ridge: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights, treating all unlabelled rows as negative."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        class_gradients = (
            (_sigmoid(inputs @ weights) - label) @ inputs / max(len(inputs), 1)
            for inputs, label in zip(samples, (1, 0))
        )
        return sum(class_gradients) + ridge * weights

    return _minimise_with_adam(compute_gradient, np.zeros(len(ridge)))


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero, and return the final weights."""
    first_moment = second_moment = 0.0
    for step in range(1, _NUM_STEPS + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
    return weights


def _sample(df: DataFrame, row_count: float, sample_size: int) -> pa.RecordBatch:
    """Collect the rows with the smallest ``lot`` hashes, pre-filtering those unlikely to be selected."""
    sample = (
        df.filter(F.col("lot") / 2.0**64 + 0.5 < 2 * sample_size / float(row_count))
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )
    if sample.num_rows < min(sample_size, row_count):
        sample = df.orderBy("lot").limit(sample_size).toArrow()
    return sample.combine_chunks().to_batches()[0]


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["features"]
        .flatten()
        .to_numpy()
        .reshape(batch.num_rows, -1)
        .astype(np.float64)
    )


def _compute_feature_moments(batch: pa.RecordBatch) -> np.ndarray:
    features = _feature_matrix(batch)
    return np.hstack(
        [
            batch["positive"].true_count,
            batch.num_rows,
            features.sum(axis=0),
            (features**2).sum(axis=0),
        ]
    )


def _compute_score_histograms(rankers: np.ndarray, rows: _Rows) -> np.ndarray:
    bins = (
        _sigmoid(-(rows.inputs * rankers[rows.fold]).sum(axis=1))
        * (_NUM_SCORE_BINS - 1)
    ).astype(np.int64)
    return np.column_stack(
        [
            np.bincount(subset, minlength=_NUM_SCORE_BINS)
            for subset in (bins[rows.positive], bins)
        ]
    )


def _compute_score_gradient_and_sum(
    weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the gradient of the sum of scores, followed by the sum itself."""
    scores = _sigmoid(inputs @ weights)
    return np.append((scores * (1 - scores)) @ inputs, scores.sum())


def _compute_positive_and_total_score_sums(
    weights: np.ndarray, rows: _Rows
) -> np.ndarray:
    return np.array(
        [
            _compute_score_gradient_and_sum(weights, rows.inputs[rows.positive]),
            _compute_score_gradient_and_sum(weights, rows.inputs),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _round_sums(sums: np.ndarray) -> np.ndarray:
    """Round to float32 precision, dropping the low-order digits that depend on task completion order."""
    return sums.astype(np.float32).astype(np.float64)
