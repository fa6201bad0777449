"""A factorization machine over sets of hashed terms (Rendle, 2010), trained on the logistic loss with AdaGrad.

Each term has a weight and a low-dimensional factor vector. A set's log-odds are the sum of the bias, its term weights
and the pairwise dot products of its factor vectors. The pairwise interactions are computed in linear time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fleetroll.llm.arrays import lengths_to_offsets, concat_ranges

# A term's strength is this base plus any excess of its absolute log-odds ratio over _STANDARD_ERRORS standard errors.
_BASE_STRENGTH = 0.1
_STANDARD_ERRORS = 2.0
_MIN_DOC_FREQUENCY = 3
_INITIAL_FACTOR = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Small datasets run extra epochs to reach at least ``min_steps`` batches."""

    rank: int = 4
    epochs: int = 3
    min_steps: int = 600
    batch_size: int = 32
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class TermSets:
    """Sets of term ids, stored as one flat array plus the size of each set."""

    terms: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


@dataclass
class FactorizationMachine:
    """A binary classifier over term sets.

    ``slots`` maps each term id to its index in the other arrays. Terms too rare to learn share index 0, which has zero
    strength. The first row of ``parameters`` holds the linear weights and the remaining rows hold the latent factors.
    Each term's feature value is its strength, and each set is L2-normalised, so the few informative terms of a long
    text are not outweighed by the rest.
    """

    slots: np.ndarray
    strengths: np.ndarray
    parameters: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        term_sets: TermSets,
        labels: np.ndarray,
        num_terms: int,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Fit a model to boolean labels, given sets of term ids from 0 to ``num_terms`` - 1."""
        rng = np.random.default_rng(config.seed)
        slots, strengths = _build_vocabulary(term_sets, labels, num_terms)
        parameters = rng.normal(
            0, _INITIAL_FACTOR, (1 + config.rank, len(strengths))
        ).astype(np.float32)
        parameters[0] = 0
        model = cls(
            slots,
            strengths,
            parameters,
            math.log((labels.sum() + 1) / ((~labels).sum() + 1)),
        )
        if len(labels):
            model._descend(term_sets, labels, config, rng)
        return model

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        """Predict the positive-class probability of each set. An empty set is scored on the bias alone."""
        return self._forward(term_sets)[0]

    def _forward(self, term_sets: TermSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the derivatives of each set's log-odds with respect to its terms' parameters."""
        slots = self.slots[term_sets.terms]
        set_indices = term_sets.owners

        def sum_per_set(values: np.ndarray) -> np.ndarray:
            return np.bincount(set_indices, values, len(term_sets.sizes)).astype(
                np.float32
            )

        strengths = self.strengths[slots]
        features = strengths / np.sqrt(1 + sum_per_set(strengths**2))[set_indices]
        scaled = self.parameters.take(slots, axis=1) * features
        other_factor_sums = np.stack(
            [sum_per_set(factor)[set_indices] - factor for factor in scaled[1:]]
        )
        log_odds = self.bias + sum_per_set(
            scaled[0] + (scaled[1:] * other_factor_sums).sum(axis=0) / 2
        ).astype(np.float64)
        return (1 + np.tanh(log_odds / 2)) / 2, np.vstack(
            [features, other_factor_sums * features]
        )

    def _descend(
        self,
        term_sets: TermSets,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        offsets = lengths_to_offsets(term_sets.sizes)
        num_batches = math.ceil(len(labels) / config.batch_size)
        learning_rates = np.array(
            [[config.weight_rate]] + [[config.factor_rate]] * config.rank, np.float32
        )
        # Initialise the AdaGrad accumulators above zero to keep the first updates of low-strength terms small.
        accumulators = np.full_like(self.parameters, 0.1)
        bias_accumulator = 1.0
        for _ in range(max(config.epochs, math.ceil(config.min_steps / num_batches))):
            for rows in np.array_split(rng.permutation(len(labels)), num_batches):
                batch = TermSets(
                    term_sets.terms[
                        concat_ranges(offsets[rows], term_sets.sizes[rows])
                    ],
                    term_sets.sizes[rows],
                )
                probabilities, derivatives = self._forward(batch)
                errors = probabilities - labels[rows]
                active_slots, inverse = np.unique(
                    self.slots[batch.terms], return_inverse=True
                )
                gradients = np.stack(
                    [
                        np.bincount(inverse, row)
                        for row in derivatives * errors[batch.owners]
                    ]
                )
                accumulators[:, active_slots] += gradients**2
                self.parameters[:, active_slots] -= (
                    learning_rates * gradients / np.sqrt(accumulators[:, active_slots])
                )
                bias_accumulator += errors.sum() ** 2
                self.bias -= (
                    config.weight_rate * errors.sum() / math.sqrt(bias_accumulator)
                )


def _build_vocabulary(
    term_sets: TermSets, labels: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot (vocabulary index) of each term and the strength of each slot."""
    doc_frequencies = np.bincount(term_sets.terms, minlength=num_terms)
    vocabulary = np.flatnonzero(doc_frequencies >= _MIN_DOC_FREQUENCY)
    slots = np.zeros(num_terms, np.int32)
    slots[vocabulary] = 1 + np.arange(len(vocabulary))

    pos_counts = np.bincount(
        term_sets.terms[np.repeat(labels, term_sets.sizes)], minlength=num_terms
    )[vocabulary]
    neg_counts = doc_frequencies[vocabulary] - pos_counts
    contingency = (
        np.array(
            [
                pos_counts,
                (~labels).sum() - neg_counts,
                neg_counts,
                labels.sum() - pos_counts,
            ]
        )
        + 0.5
    )
    log_odds_ratio = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    excess_log_odds = np.maximum(
        np.abs(log_odds_ratio)
        - _STANDARD_ERRORS * np.sqrt((1 / contingency).sum(axis=0)),
        0,
    )
    return slots, np.append(0, _BASE_STRENGTH + excess_log_odds).astype(np.float32)
