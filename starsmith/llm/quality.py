"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from starsmith.llm.classifiers import SampleLimit, fit_on_sample, sigmoid

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_REPEAT_MARKER = 1
# Fibonacci hashing constant (2**64 divided by the golden ratio), which distributes hashes evenly.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _unit_vector(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and the square roots of their relative frequencies, so scores are length-invariant."""
    features, counts = np.unique(ngrams, return_counts=True)
    return features, np.sqrt(counts / max(len(ngrams), 1))


@dataclass(frozen=True)
class QualityLearner:
    """N-gram feature settings and training hyperparameters.

    Each weight has its own learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` regularization
    keeps the weights of rare n-grams at exactly zero.
    """

    longest_ngram: int = 2
    hash_bits: int = 20
    alpha: float = 10.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.001
    epochs: int = 4

    def ngrams(self, text: str) -> np.ndarray:
        """Hash every n-gram of word and punctuation tokens, replacing consecutive repeats of a token with a marker."""
        tokens = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, _TOKEN.findall(text))),
            np.uint64,
        )
        tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARKER
        hashes_by_length = [tokens * _MULTIPLIER]
        for offset in range(1, self.longest_ngram):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + tokens[offset:]) * _MULTIPLIER
            )
        return (
            np.concatenate(hashes_by_length) >> np.uint64(64 - self.hash_bits)
        ).astype(np.int32)

    def fit_examples(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> QualityModel:
        """Train a model on the examples with FTRL-Proximal. The last weight is the intercept."""
        intercept_index = 2**self.hash_bits
        z, grad_sq_sums = np.zeros((2, intercept_index + 1))
        for _ in range(self.epochs):
            for ngrams, label in zip(examples, labels):
                features, values = _unit_vector(ngrams)
                features = np.append(features, intercept_index)
                values = np.append(values, 1.0)
                prev_z = z[features]
                prev_sq_sums = grad_sq_sums[features]
                weights = self._leader(prev_z, prev_sq_sums)
                gradient = (sigmoid(weights @ values) - label) * values
                new_sq_sums = prev_sq_sums + gradient**2
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums))
                    / self.alpha
                    * weights
                )
                grad_sq_sums[features] = new_sq_sums
        return QualityModel(self, self._leader(z, grad_sq_sums).astype(np.float32))

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss. ``z`` is the FTRL linear accumulator."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained model with one weight per hash bucket plus an intercept (4 MB by default, for any corpus size)."""

    learner: QualityLearner
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Score ``text`` using a sparse dot product. An empty text is scored by the intercept alone."""
        features, values = _unit_vector(self.learner.ngrams(text))
        return sigmoid(self.weights[features] @ values + self.weights[-1])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    learner: QualityLearner = QualityLearner(),
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train a model for ``text_score`` on a sample of ``labels`` (``doc_id``, ``label``) limited by ``bound``.

    Rows with a null label or ``doc_id`` are dropped, duplicate rows count once, and null texts are treated as empty.
    Other columns are ignored. If there are no labeled documents, all scores are 0.5.
    """
    return fit_on_sample(documents, labels, learner.ngrams, learner.fit_examples, bound)
