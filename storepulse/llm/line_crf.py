"""A linear-chain conditional random field over the lines of documents, in numpy.

Two labels, 0 (bad) and 1 (good).  Lines of many documents are held in one
array; ``lengths`` says how many lines each document has (at least one).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineCrf:
    """``weights[feature]``: evidence for a good line; ``links[a, b]``: score of
    label b after label a; features are divided by ``scale`` first."""
    weights: np.ndarray
    links: np.ndarray
    scale: np.ndarray


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the first lines, of the second lines, and so on, longest
    document first, so that each step continues a prefix of the one before."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    left = lengths[order]
    return [starts[:np.searchsorted(-left, -t, side="left")] + t for t in range(left[0])] if len(left) else []


def marginals(score: np.ndarray, links: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: the probability that each line is good, the expected
    number of each label pair in a row, and the summed log partition.

    ``score``: evidence for a good line against a bad one.
    """
    steps = _steps(lengths)
    emit = np.stack([np.zeros_like(score), score], axis=1)
    ahead, back = np.empty_like(emit), np.zeros_like(emit)
    for t, rows in enumerate(steps):
        ahead[rows] = emit[rows]
        if t:
            before = ahead[steps[t - 1][:len(rows)]]
            ahead[rows] += np.logaddexp(before[:, :1] + links[0], before[:, 1:] + links[1])
    pairs = np.zeros((2, 2))
    ends = np.cumsum(lengths) - 1
    log_z = np.logaddexp(ahead[ends, 0], ahead[ends, 1])
    of = np.repeat(log_z, lengths)
    for t in range(len(steps) - 1, 0, -1):
        rows = steps[t]
        before = steps[t - 1][:len(rows)]
        after = emit[rows] + back[rows]
        back[before] = np.logaddexp(links[:, 0] + after[:, :1], links[:, 1] + after[:, 1:])
        pairs += np.exp(ahead[before][:, :, None] + links + after[:, None, :] - of[rows][:, None, None]).sum(axis=0)
    return np.exp(ahead[:, 1] + back[:, 1] - of), pairs, float(log_z.sum())


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 150,
        rate: float = 0.1, decay: float = 1e-4) -> LineCrf:
    """Maximum likelihood with a small quadratic penalty, by Adam steps."""
    scale = np.maximum(features.std(axis=0), 1e-3)
    x = features / scale
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths) - 1] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner.nonzero()[0]], labels[inner.nonzero()[0] + 1]), 1)
    n, theta = len(labels), np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        good, pairs, _ = marginals(x @ theta[:-4], theta[-4:].reshape(2, 2), lengths)
        slope = np.concatenate([x.T @ (labels - good), (seen - pairs).ravel()]) / n - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta += rate * (first / (1 - 0.9 ** k)) / (np.sqrt(second / (1 - 0.99 ** k)) + 1e-8)
    return LineCrf(theta[:-4].copy(), theta[-4:].reshape(2, 2).copy(), scale)


def good_lines(model: LineCrf, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The probability that each line is good."""
    return marginals(features / model.scale @ model.weights, model.links, lengths)[0]
