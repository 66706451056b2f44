"""Multinomial logistic regression for a single training set or multiple folds at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from barloom.functions.numbers import constant_array
from barloom.functions.softmax import log_softmax, with_softmax
from barloom.models.encoding import Moments
from barloom.models.examples import NEVER, ExampleBatch, Examples, Fit
from barloom.models.linear import LinearClassifier
from barloom.models.newton import NewtonSearch, minimise, pack_derivatives
from barloom.params import FEATURES
from barloom.sources.reports import from_records

# Rows per matrix multiplication, sized so that the products fit in the CPU cache.
_MATMUL_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Logistic:
    """Minimises total log loss plus the L2 penalty ``sum(w ** 2) / (2 * c)``. Intercepts are not penalised."""

    c: float = 1.0
    max_iterations: int = 2_000
    tolerance: float = 1e-10

    def fit(self, examples: Examples) -> Fit:
        """Fit each fold and return its ``weights`` (one row per class, intercept last) and total ``objective``."""
        counts = examples.counts
        penalty = np.tile([*[1 / self.c] * examples.n_inputs, 0.0], counts.shape[1])
        searches = [
            NewtonSearch(
                class_prior_weights(fold_counts, examples.n_inputs),
                penalty,
                done=np.count_nonzero(fold_counts) < 2,
            )
            for fold_counts in counts
        ]
        minimise(
            examples,
            [[search] for search in searches],
            _compute_derivatives,
            self.max_iterations,
            self.tolerance,
        )
        weights = np.array([search.best for search in searches]).reshape(
            *counts.shape, -1
        )
        for fold_weights, observed in zip(weights, counts > 0):
            fold_weights[observed, -1] -= fold_weights[observed, -1].sum() / max(
                1, observed.sum()
            )
        return Fit(
            {
                "weights": weights,
                "objective": np.array([search.objective for search in searches]),
            }
        )

    def with_probabilities(self, fit: Fit, encoded_df: DataFrame) -> DataFrame:
        """Add softmax probabilities, using the weights of each row's fold."""
        _, n_classes, n_terms = fit.arrays["weights"].shape
        inputs = [*[f"inputs[{i}]" for i in range(n_terms - 1)], "1"]
        terms = [
            [(f"_weights[{label}][{i}]", value) for i, value in enumerate(inputs)]
            for label in range(n_classes)
        ]
        weighted_df = encoded_df.withColumn(
            "_weights", get(constant_array(fit.arrays["weights"].tolist()), "fold")
        )
        return with_softmax(weighted_df, terms).drop("_weights")


def compute_softmax_coefficients(
    train: DataFrame, learner: Logistic = Logistic()
) -> DataFrame:
    """Fit on the standardised features only and return portable coefficients, one row per ``action`` and ``term``."""
    moments, fit = fit_on_features(train, learner)
    terms = [
        *zip(FEATURES, moments.means[0], moments.deviations[0]),
        ("intercept", None, None),
    ]
    records = [
        {
            "action": action,
            "term": term,
            "coefficient": weight,
            "feature_mean": mean,
            "feature_sd": stddev,
        }
        for action, weights in zip(moments.classes, fit.arrays["weights"][0].tolist())
        for (term, mean, stddev), weight in zip(terms, weights)
    ]
    schema = "action string, term string, coefficient double, feature_mean double, feature_sd double"
    objective = float(fit.arrays["objective"][0]) / sum(moments.counts[0])
    return from_records(train.sparkSession, records, schema).withColumn(
        "objective", lit(objective)
    )


def fit_unscaled_classifier(
    train: DataFrame, learner: Logistic = Logistic()
) -> LinearClassifier:
    """Fit the same model as ``compute_softmax_coefficients`` and rescale its weights to accept raw features."""
    moments, fit = fit_on_features(train, learner)
    return to_unscaled_classifier(fit.arrays["weights"][0], moments)


def to_unscaled_classifier(weights: np.ndarray, moments: Moments) -> LinearClassifier:
    """Convert weights on standardised features (one row per class, intercept last) to a raw-feature classifier."""
    stddevs = np.array(moments.deviations[0])
    coefficients = weights[:, :-1] / np.where(stddevs > 0, stddevs, np.inf)
    intercepts = weights[:, -1] - coefficients @ moments.means[0]
    return LinearClassifier(
        list(FEATURES), moments.classes, intercepts.tolist(), coefficients.tolist()
    )


def compute_validated_moments(train: DataFrame) -> Moments:
    """Compute feature moments, raising ``ValueError`` if the training data has fewer than two classes."""
    moments = Moments.of(train)
    if len(moments.classes) < 2:
        raise ValueError("Fitting needs training rows of at least two actions")
    return moments


def class_prior_weights(counts: np.ndarray, n_inputs: int) -> np.ndarray:
    """Return intercept-only weights that predict the class priors. The observed classes' intercepts sum to 0."""
    weights = np.zeros((len(counts), n_inputs + 1))
    observed = counts > 0
    log_counts = np.log(counts[observed])
    weights[observed, -1], weights[~observed, -1] = (
        log_counts - log_counts.sum() / max(1, len(log_counts)),
        NEVER,
    )
    return weights.ravel()


def fit_on_features(train: DataFrame, learner: Logistic) -> tuple[Moments, Fit]:
    """Fit on the standardised features only and return the feature moments and the fit result."""
    moments = compute_validated_moments(train)
    with Examples.cache_unordered(
        moments.standardise(train), moments, len(FEATURES)
    ) as examples:
        return moments, learner.fit(examples)


def softmax_hessian(probs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute the Hessian of the total log loss from ``probs`` (classes x rows) and ``inputs`` (inputs x rows)."""
    n_weights = len(probs) * len(inputs)
    hessian = np.zeros((n_weights, n_weights))
    diagonal_blocks = np.zeros((n_weights, len(inputs)))
    for start in range(0, inputs.shape[1], _MATMUL_CHUNK_ROWS):
        chunk = slice(start, start + _MATMUL_CHUNK_ROWS)
        weighted_inputs = (probs[:, None, chunk] * inputs[:, chunk]).reshape(
            n_weights, -1
        )
        diagonal_blocks += weighted_inputs @ inputs[:, chunk].T
        hessian -= weighted_inputs @ weighted_inputs.T
    for start in range(0, n_weights, len(inputs)):
        block = slice(start, start + len(inputs))
        hessian[block, block] += diagonal_blocks[block]
    return hessian


def _compute_derivatives(
    trials: Mapping[int, np.ndarray], batch: ExampleBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the batch's log loss, gradient and Hessian at the trial weights."""
    inputs = np.ones((batch.inputs.shape[1] + 1, len(batch.inputs)))
    inputs[:-1] = batch.inputs.T
    weights = trials[0].reshape(-1, len(inputs))
    one_hot = batch.labels == np.arange(len(weights))[:, None]
    log_probs = log_softmax((weights @ inputs).T).T
    probs = np.exp(log_probs)
    yield 0, pack_derivatives(
        -(one_hot * log_probs).sum(),
        (probs - one_hot) @ inputs.T,
        softmax_hessian(probs, inputs),
    )
