"""A tree-structured conditional random field (CRF) with binary node labels.

Each node's features produce three scores: one for label 1, and one each for the parent-to-child
transitions 0 -> 1 and 1 -> 0. Together they form the log-potential of the edge to its parent.
Roots have a virtual parent fixed at label 0. Inference uses sum-product message passing, which is
exact on trees, and is vectorized across many trees one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from termwatch.llm.arrays import sizes_to_offsets, find_run_offsets

UNKNOWN_LABEL = -1

# Log-odds used to clamp a node to its observed label.
_CLAMP_LOG_ODDS = 1e6


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as node features, parent indices and node indices by depth."""

    features: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, features: Sequence[np.ndarray], parents: Sequence[Sequence[int]]
    ) -> Forest:
        """Concatenate trees. Parents must precede their children, and a root's parent is -1."""
        offsets = sizes_to_offsets([len(tree) for tree in parents])
        depths = []
        for offset, tree in zip(offsets.tolist(), parents):
            for parent in tree:
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
        local_parents = np.concatenate(parents)
        order = np.argsort(depths, kind="stable")
        global_parents = np.where(
            local_parents < 0,
            -1,
            local_parents + np.repeat(offsets[:-1], np.diff(offsets)),
        )
        levels = np.split(order, find_run_offsets(np.sort(depths))[1:-1])
        return cls(np.concatenate(features), global_parents, levels)

    def marginals(
        self, weights: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each node's marginals for label 1, 0 -> 1 and 1 -> 0, given any observed labels."""
        unary_scores, enter_scores, exit_scores = (self.features @ weights).T
        # The extra trailing element (index -1) represents the roots' virtual parent.
        subtree_log_odds = np.append(unary_scores, 0)
        if labels is not None:
            subtree_log_odds[:-1] += np.select(
                [labels == 1, labels == 0], [_CLAMP_LOG_ODDS, -_CLAMP_LOG_ODDS]
            )

        for nodes in reversed(self.levels):
            message_one = np.logaddexp(exit_scores[nodes], subtree_log_odds[nodes])
            message_zero = np.logaddexp(
                0, enter_scores[nodes] + subtree_log_odds[nodes]
            )
            np.add.at(subtree_log_odds, self.parents[nodes], message_one - message_zero)

        p_enter = _sigmoid(enter_scores + subtree_log_odds[:-1])
        p_stay = _sigmoid(subtree_log_odds[:-1] - exit_scores)
        p_one = np.zeros(len(subtree_log_odds))
        for nodes in self.levels:
            p_parent = p_one[self.parents[nodes]]
            p_one[nodes] = p_parent * p_stay[nodes] + (1 - p_parent) * p_enter[nodes]
        p_parent = p_one[self.parents]
        return np.column_stack(
            [p_one[:-1], (1 - p_parent) * p_enter, p_parent * (1 - p_stay)]
        )

    def fit(
        self, labels: np.ndarray, prior: np.ndarray, precision: float, num_steps: int
    ) -> np.ndarray:
        """Estimate the MAP weights with AdaGrad, under a Gaussian prior centred on ``prior``.

        Unknown labels are marginalized out, so the log-likelihood gradient is the difference
        between the expected features with and without conditioning on the observed labels.
        """
        weights = prior.astype(float)
        squared_gradient_sum = np.ones(prior.shape)
        for _ in range(num_steps):
            residuals = self.marginals(weights, labels) - self.marginals(weights)
            gradient = self.features.T @ residuals - precision * (weights - prior)
            squared_gradient_sum += gradient**2
            weights += 0.3 * gradient / np.sqrt(squared_gradient_sum)
        return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
