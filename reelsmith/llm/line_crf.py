"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineModel:
    """``weights`` give the log-odds of content for a line's features; ``steps[i, j]`` scores label j after i."""

    weights: np.ndarray
    steps: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines, found by Viterbi decoding; ties are content."""
        (from_0_to_0, from_0_to_1), (from_1_to_0, from_1_to_1) = self.steps.tolist()
        junk, content, came_from = 0.0, 0.0, []
        for i, odds in enumerate((features @ self.weights).tolist()):
            if i:
                to_0 = (junk + from_0_to_0, content + from_1_to_0)
                to_1 = (junk + from_0_to_1, content + from_1_to_1)
                came_from.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                junk, content = max(to_0), max(to_1)
            content += odds
        labels = [content >= junk] * len(features[:1])
        for back in reversed(came_from):
            labels.append(back[labels[-1]])
        return np.array(labels[::-1], bool)


def train(runs: list[np.ndarray], labels: list[int], rounds: int = 120, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the model to runs of lines, each with one label for all of its lines.

    Climbs the penalised log-likelihood by Adam steps; the expected counts come from the
    forward-backward recursion over all runs at once.
    """
    size = runs[0].shape[1] if runs else 0
    length = max(map(len, runs), default=0)
    features, there = np.zeros((len(runs), length, size)), np.zeros((len(runs), length), bool)
    for i, run in enumerate(runs):
        features[i, : len(run)], there[i, : len(run)] = run, True
    truth = np.array(labels, float)[:, None] * there
    pairs = there[:, 1:]
    n = max(1, int(there.sum()))
    seen = np.array([[(pairs * (1 - truth[:, :1])).sum(), 0], [0, (pairs * truth[:, :1]).sum()]]) if runs else np.zeros((2, 2))

    values, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(1, rounds * bool(runs) + 1):
        weights, steps = values[:size], values[size:].reshape(2, 2)
        scores = np.stack([np.zeros_like(truth), features @ weights], axis=2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
        for t in range(length - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
        whole = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)[:, None]
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - whole) * there
        joint = forward[:, :-1, :, None] + steps + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - whole[:, :, None, None]
        expected = (np.exp(np.where(pairs[:, :, None, None], joint, -np.inf))).sum(axis=(0, 1))
        slope = np.append(np.einsum("rt,rtf->f", truth - content, features), seen - expected) / n - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineModel(values[:size], values[size:].reshape(2, 2))
