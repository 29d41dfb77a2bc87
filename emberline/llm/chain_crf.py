"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import group_by_position, segment_ids, positions


class ChainBatch:
    """A batch of concatenated, non-empty chains, indexed for forward and backward passes."""

    def __init__(self, offsets: np.ndarray):
        position = positions(offsets)
        self.last = offsets[1:] - 1
        self.followers = np.flatnonzero(position)
        self._forward = group_by_position(position)[1:]
        self._backward = group_by_position(
            np.diff(offsets)[segment_ids(offsets)] - 1 - position
        )[1:]

    def messages(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Return each item's forward and backward messages as log odds for label 1."""
        results = []
        passes = (self._forward, -1, transitions), (self._backward, 1, transitions.T)
        for steps, prev_offset, transition_scores in passes:
            message = np.zeros(len(emissions))
            for indices in steps:
                belief = (
                    emissions[indices + prev_offset] + message[indices + prev_offset]
                )
                to_zero, to_one = np.logaddexp(
                    transition_scores[0], belief[:, None] + transition_scores[1]
                ).T
                message[indices] = to_one - to_zero
            results.append(message)
        return results


class ChainCrf(NamedTuple):
    """A fitted CRF. Label 1 scores `features @ weights + bias`; i -> j scores `transitions[i, j]`."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        emissions = features @ self.weights + self.bias
        return _logistic(
            sum(ChainBatch(offsets).messages(emissions, self.transitions), emissions)
        )


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> ChainCrf:
    """Maximize the conditional likelihood, with an L2 `penalty` on standardized weights."""
    if not len(labels):
        return ChainCrf(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    inputs = np.c_[(features - mean) / scale, np.ones(len(labels))]
    chains = ChainBatch(offsets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, inputs, labels, chains)
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    solution = _minimise_lbfgs(objective, np.zeros(inputs.shape[1] + 4))
    weights = solution[:-5] / scale
    return ChainCrf(weights, solution[-5] - weights @ mean, solution[-4:].reshape(2, 2))


def negative_log_likelihood(
    parameters: np.ndarray, inputs: np.ndarray, labels: np.ndarray, chains: ChainBatch
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient. `parameters` holds one weight per input, then four transitions."""
    emissions = inputs @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    forward, backward = chains.messages(emissions, transitions)
    prev_idx = chains.followers - 1
    next_idx = chains.followers
    left = (emissions + forward)[prev_idx]
    right = (emissions + backward)[next_idx]
    log_partition = (
        np.logaddexp(transitions[0, 0], left + transitions[1, 0]).sum()
        + np.logaddexp(0, (emissions + forward)[chains.last]).sum()
    )
    observed_transitions = np.bincount(
        2 * labels[prev_idx] + labels[next_idx], minlength=4
    )
    pair_scores = (
        np.c_[np.zeros_like(left), right, left, left + right] + parameters[-4:]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
    expected_transitions = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(
        axis=0
    )
    residuals = _logistic(emissions + forward + backward) - labels
    loss = log_partition - emissions @ labels - parameters[-4:] @ observed_transitions
    return loss, np.r_[residuals @ inputs, expected_transitions - observed_transitions]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, max_iterations: int = 80
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    history = deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient < 1e-6 * max(loss, 1):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += step * (alphas.pop() - grad_diff @ result / (step @ grad_diff))
    return result
