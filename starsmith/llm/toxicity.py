"""Score toxicity with a factorization machine (Rendle, 2010) over hashed term features.

Each term has a linear weight and a latent vector, and every pair of terms in a text adds their vectors' dot product.
This captures interactions, such as a slur that is toxic next to a group name even though neither is toxic alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from starsmith.llm.classifiers import SampleLimit, fit_on_sample, sigmoid

_WORD = re.compile(r"\w+")
_INIT_SCALE = 0.01


def _log_likelihood_ratio(
    positive: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's positive label rate against ``base_rate``."""

    def contribution(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))

    return contribution(positive, total * base_rate) + contribution(
        total - positive, total * (1 - base_rate)
    )


def _vocabulary_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of ``terms`` in the sorted ``vocabulary``, skipping out-of-vocabulary terms."""
    indices = np.searchsorted(vocabulary, terms)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == terms[in_bounds]]


@dataclass(frozen=True)
class ToxicityLearner:
    """Feature extraction and training hyperparameters for the toxicity model.

    Term features are binary, so one insult in a long text is not diluted. Noisy weights would likewise accumulate in
    a long text, so a weight stays zero unless its term's association with the label reaches ``min_evidence``. A term
    may matter only in interactions, so every term found in at least ``min_support`` texts also gets a latent vector.
    Vectors are regularized by ``factor_decay`` plus ``chance_decay`` times the estimated gradient noise, which is
    highest for a rare term in a long text. Training drops a ``dropout`` fraction of each text's terms, so that the
    model does not rely on several insults co-occurring.
    """

    stem_lengths: tuple[int, ...] = (3, 4, 5, 6)
    min_evidence: float = 5.0
    min_support: int = 2
    factors: int = 8
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.05
    factor_decay: float = 0.01
    chance_decay: float = 2.0
    dropout: float = 0.3
    updates: int = 40_000
    max_epochs: int = 30

    def terms(self, text: str) -> np.ndarray:
        """Return sorted hashes of the distinct lowercase words and their stems, which cover unseen word forms."""
        words = set(_WORD.findall(text.lower()))
        stems = {word[:length] for word in words for length in self.stem_lengths}
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, words | stems)), np.uint32
        )
        return np.sort(hashes.view(np.int32))

    def fit_examples(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> ToxicityModel:
        """Minimize the logistic loss by SGD, with an AdaGrad learning rate for each weight and vector."""
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        vocabulary, support, is_predictive = self._vocabulary(
            examples, labels, base_rate
        )
        rng = np.random.default_rng(0)
        # Rare terms get few updates, so initialize them near zero.
        init_stddev = _INIT_SCALE * np.sqrt(support / max(len(examples), 1))
        vectors = rng.normal(
            0, init_stddev[:, None], (len(vocabulary), self.factors)
        ).astype(np.float32)
        weights = np.append(
            np.zeros(len(vocabulary)), math.log(base_rate / (1 - base_rate))
        )
        model = ToxicityModel(self, vocabulary, weights, vectors)
        weight_grad_sq = np.ones_like(weights)
        vector_grad_sq = np.full(len(vocabulary), _INIT_SCALE)
        term_indices = [_vocabulary_indices(vocabulary, terms) for terms in examples]
        for _ in range(
            min(self.max_epochs, math.ceil(self.updates / max(len(examples), 1)))
        ):
            for example_idx in rng.permutation(len(examples)):
                active = term_indices[example_idx][
                    rng.random(len(term_indices[example_idx])) >= self.dropout
                ]
                error = sigmoid(model.margin(active)) - labels[example_idx]
                weight_indices = np.append(active[is_predictive[active]], -1)
                weight_grad_sq[weight_indices] += error**2
                weights[weight_indices] -= (
                    self.learning_rate * error / np.sqrt(weight_grad_sq[weight_indices])
                )
                term_vectors, vector_sum = model.vectors_at(active)
                gradient = error * (vector_sum - term_vectors)
                vector_grad_sq[active] += np.einsum(
                    "ij,ij->i", gradient, gradient
                ) / max(self.factors, 1)
                step_sizes = self.factor_learning_rate / np.sqrt(vector_grad_sq[active])
                # A text's vectors all move in the same direction. Scale the steps to avoid overshooting on long texts.
                step_sizes /= max(abs(error) * step_sizes.sum(), 1)
                decay = self.factor_decay + self.chance_decay * abs(error) * np.sqrt(
                    len(active) / support[active]
                )
                vectors[active] = (term_vectors - step_sizes[:, None] * gradient) / (
                    1 + step_sizes * decay
                )[:, None]
        return model

    def _vocabulary(
        self, examples: list[np.ndarray], labels: np.ndarray, base_rate: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted vocabulary, its document frequencies, and a mask of individually predictive terms."""
        terms, doc_counts = np.unique(
            np.concatenate([np.empty(0, np.int32), *examples]), return_counts=True
        )
        positive_counts = np.zeros_like(doc_counts)
        for example_idx in np.flatnonzero(labels):
            positive_counts[_vocabulary_indices(terms, examples[example_idx])] += 1
        is_predictive = (
            _log_likelihood_ratio(positive_counts, doc_counts, base_rate)
            >= self.min_evidence
        )
        is_selected = is_predictive | (doc_counts >= self.min_support)
        return terms[is_selected], doc_counts[is_selected], is_predictive[is_selected]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A weight and a latent vector for each hash in the sorted ``vocabulary``. The last weight is the intercept."""

    learner: ToxicityLearner
    vocabulary: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def vectors_at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors at ``indices`` and their sum, using a matrix product because it is faster than ``sum``."""
        vectors = self.vectors.take(indices, axis=0).astype(float)
        return vectors, np.ones(len(indices)) @ vectors

    def margin(self, indices: np.ndarray) -> float:
        """Return the log-odds for the terms at ``indices``. Pairwise interactions are summed in linear time."""
        vectors, total = self.vectors_at(indices)
        return (
            self.weights[-1]
            + self.weights[indices].sum()
            + (total @ total - np.vdot(vectors, vectors)) / 2
        )

    def score(self, text: str) -> float:
        """Return the probability that ``text`` is toxic. Empty text is scored by the intercept alone."""
        return sigmoid(
            self.margin(_vocabulary_indices(self.vocabulary, self.learner.terms(text)))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: ToxicityLearner = ToxicityLearner(),
    bound: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit a model for ``text_score`` to ``labels`` (``doc_id``, ``label``), using a sample limited by ``bound``.

    Null labels and rows without a ``doc_id`` are ignored, duplicate rows count once, and null text is treated as empty.
    Other columns are ignored. If there are no labelled documents, all scores are 0.5.
    """
    return fit_on_sample(documents, labels, learner.terms, learner.fit_examples, bound)
