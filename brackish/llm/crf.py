"""A linear-chain conditional random field over batches of sequences.

Based on Lafferty, McCallum and Pereira (2001). Each token has one active feature per slot, and a
batch is a (slots, tokens) matrix of feature indices, ragged by sequence. All sequences in a batch
are processed in lockstep, longest first, so no padding is needed. Label 0 is the start and end
state of every sequence.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from brackish.llm.arrays import lengths_to_offsets, ranges


@dataclass(frozen=True)
class Crf:
    """CRF weights: feature-by-label emission scores and label-to-label transition scores."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        scores = self.emissions.take(features[0], axis=0)
        for slot in features[1:]:
            scores += self.emissions.take(slot, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label path for each sequence using Viterbi decoding."""
        token_indices, step_offsets = _order_by_position(offsets)
        best_scores = np.ascontiguousarray(self.scores(features[:, token_indices]).T)
        best_scores[:, : step_offsets[1]] += self.transitions[0, :, None]
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        ):
            prev_scores = best_scores[:, None, prev_start : prev_start + end - start]
            best_scores[:, start:end] += (
                prev_scores + self.transitions[:, :, None]
            ).max(axis=0)

        labels = np.zeros(len(token_indices), np.intp)
        next_labels = np.zeros(step_offsets[1], np.intp)
        for end, start in pairwise(reversed(step_offsets)):
            transition_scores = self.transitions[:, next_labels[: end - start]]
            next_labels[: end - start] = (
                best_scores[:, start:end] + transition_scores
            ).argmax(axis=0)
            labels[token_indices[start:end]] = next_labels[: end - start]
        return labels

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        token_indices, step_offsets = _order_by_position(offsets)
        scores = self.scores(features[:, token_indices]).astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        spans = list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))

        forward = exp_scores * exp_transitions[0]
        scale = np.ones((len(token_indices), 1))
        for prev_start, start, end in spans:
            forward[start:end] = (
                forward[prev_start : prev_start + end - start]
                @ exp_transitions
                * exp_scores[start:end]
            )
            scale[start:end] = forward[start:end].sum(axis=1, keepdims=True)
            forward[start:end] /= scale[start:end]

        backward = exp_transitions[:, 0] / (forward @ exp_transitions[:, :1])
        expected_counts = np.zeros_like(exp_transitions)
        for prev_start, start, end in reversed(spans):
            messages = exp_scores[start:end] * backward[start:end] / scale[start:end]
            backward[prev_start : prev_start + end - start] = (
                messages @ exp_transitions.T
            )
            expected_counts += (
                forward[prev_start : prev_start + end - start].T
                @ messages
                * exp_transitions
            )

        marginals = np.empty_like(forward)
        marginals[token_indices] = forward * backward
        expected_counts[0] += marginals[offsets[:-1]].sum(axis=0)
        expected_counts[:, 0] += marginals[offsets[1:] - 1].sum(axis=0)
        return marginals, expected_counts


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 6,
    batch_size: int = 64,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-3,
) -> Crf:
    """Maximise the L2-penalised likelihood of ``labels`` with AdaGrad. Training is deterministic.

    ``shape`` is ``(n_features, n_labels)``. All sequences must be non-empty.
    """
    model = Crf(np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32))
    parameters = model.emissions, model.transitions
    accumulators = [np.ones(weights.shape) for weights in parameters]
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            token_indices = ranges(offsets[batch], lengths[batch])
            batch_offsets = lengths_to_offsets(lengths[batch])
            grads = compute_gradients(
                model, features[:, token_indices], batch_offsets, labels[token_indices]
            )
            for weights, squared_grad_sum, grad in zip(parameters, accumulators, grads):
                grad += l2_penalty * weights
                squared_grad_sum += grad**2
                weights -= learning_rate * grad / np.sqrt(squared_grad_sum)
    return model


def compute_gradients(
    model: Crf, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood: expected minus observed counts."""
    marginals, transition_grad = model.expectations(features, offsets)
    marginals[np.arange(len(labels)), labels] -= 1
    path = np.insert(labels, offsets, 0)
    np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)
    active_features = features.ravel()
    n_features = len(model.emissions)
    emission_grads = [
        np.bincount(active_features, np.tile(column, len(features)), n_features)
        for column in marginals.T
    ]
    return np.column_stack(emission_grads), transition_grad


def _order_by_position(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return token indices in time-major order, longest sequence first, and the step offsets."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    return (
        starts[ranges(0, batch_sizes)] + positions,
        lengths_to_offsets(batch_sizes).tolist(),
    )
