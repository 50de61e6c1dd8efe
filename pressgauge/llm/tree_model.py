"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

Each node has a unary potential per state, the sum of its feature weights, and a pairwise potential
with its parent per pair of states. Message passing is vectorized over all nodes at the same depth,
across many trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from pressgauge.llm.adam import Adam


class Trees(NamedTuple):
    """A batch of trees: each node's parent, feature ids and edge type, plus the nodes by depth."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    edge_kinds: np.ndarray


class TreeModel(NamedTuple):
    """Log potentials indexed by (feature, state) and by (edge type, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities of each node's states and (parent, child) states."""
        log_beliefs = self.node_weights[trees.features].sum(axis=1)
        edge_probs = np.zeros((len(log_beliefs), *self.edge_weights.shape[1:]))
        for level in trees.levels[:0:-1]:
            joint = (
                self.edge_weights[trees.edge_kinds[level]] + log_beliefs[level, None, :]
            )
            edge_probs[level], message = _softmax_with_log_norm(joint)
            np.add.at(log_beliefs, trees.parents[level], message)

        # `edge_probs` is still conditional on the parent's state. The downward pass makes it joint.
        node_probs = np.empty_like(log_beliefs)
        node_probs[trees.levels[0]], _ = _softmax_with_log_norm(
            log_beliefs[trees.levels[0]]
        )
        for level in trees.levels[1:]:
            edge_probs[level] *= node_probs[trees.parents[level], :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs

    def fitted(
        self, batches: Sequence[tuple[Trees, np.ndarray]], steps: int, shrinkage: float
    ) -> TreeModel:
        """Return a model trained to maximize the L2-regularized likelihood, one batch per step."""
        model, optimisers = self, [Adam(rate=0.2), Adam(rate=0.2)]
        for step, (trees, labels) in enumerate(islice(cycle(batches), steps)):
            node_grads, edge_grads = model.marginals(trees)
            children = np.flatnonzero(trees.parents >= 0)
            node_grads[np.arange(len(labels)), labels] -= 1
            edge_grads[children, labels[trees.parents[children]], labels[children]] -= 1
            gradients = (
                _sum_by_key(trees.features, node_grads, len(model.node_weights)),
                _sum_by_key(
                    trees.edge_kinds[:, None], edge_grads, len(model.edge_weights)
                ),
            )
            updated_weights = (
                weights
                + (1 - step / steps) * optimiser.step(gradient + shrinkage * weights)
                for weights, gradient, optimiser in zip(model, gradients, optimisers)
            )
            model = TreeModel(*updated_weights)
        return model


def group_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, roots first."""
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )


def _softmax_with_log_norm(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax along the last axis and its log normalizer (log-sum-exp)."""
    max_logit = logits.max(axis=-1, keepdims=True)
    exp_logits = np.exp(logits - max_logit)
    total = exp_logits.sum(axis=-1, keepdims=True)
    return exp_logits / total, (max_logit + np.log(total))[..., 0]


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """For each key, sum the values of all rows that contain it."""
    columns = np.repeat(values.reshape(len(values), -1).T, keys.shape[1], axis=1)
    sums = np.column_stack(
        [np.bincount(keys.ravel(), column, n_keys) for column in columns]
    )
    return sums.reshape(n_keys, *values.shape[1:])
