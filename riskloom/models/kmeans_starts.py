"""K-means initialization using several greedy k-means++ runs on a bounded sample of weighted points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike

_CANDIDATES_PER_CENTRE, _MAX_ROUNDS = 4, 100


class Sample:
    """Weighted points with numeric columns and zero-based categorical ``codes``, where -1 means no active indicator."""

    def __init__(
        self,
        numeric_cols: Sequence[ArrayLike],
        codes: Sequence[ArrayLike],
        weights: np.ndarray,
    ):
        self._weights = weights
        self._numbers = np.array(numeric_cols, float).reshape(
            len(numeric_cols), len(weights)
        )
        self._levels = [np.asarray(column, np.intp) + 1 for column in codes]
        self._squares = (self._numbers**2).sum(axis=0) + sum(
            levels > 0 for levels in self._levels
        )

    def best_clusters(self, k: int, n_init: int, seed: int) -> np.ndarray:
        """Return the cluster labels from the best of ``n_init`` runs, since one run can end in a poor local optimum."""
        if k == 1 or not len(self._weights):
            return np.zeros(len(self._weights), int)
        runs = [
            self._settle(self._spread_out(k, np.random.default_rng([seed, k, i])))
            for i in range(n_init)
        ]
        return min(runs, key=lambda run: run[0])[1]

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Return initial labels for up to k distinct centroids, sampled by weighted squared distance (k-means++)."""
        labels = np.zeros(len(self._weights), int)
        min_dists = self._distances_from(
            rng.choice(len(labels), p=self._weights / self._weights.sum())
        )
        for cluster in range(1, k):
            costs = self._weights * min_dists
            if not costs.any():
                break
            candidate_dists = map(
                self._distances_from,
                rng.choice(len(labels), _CANDIDATES_PER_CENTRE, p=costs / costs.sum()),
            )
            new_min_dists = min(
                (np.minimum(min_dists, dists) for dists in candidate_dists),
                key=self._weights.dot,
            )
            labels[new_min_dists < min_dists], min_dists = cluster, new_min_dists
        return labels

    def _distances_from(self, point_index: int) -> np.ndarray:
        distances = ((self._numbers - self._numbers[:, [point_index]]) ** 2).sum(axis=0)
        for levels in self._levels:
            distances += (levels != levels[point_index]) * (
                (levels > 0) + float(levels[point_index] > 0)
            )
        return distances

    def _settle(self, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Run Lloyd's algorithm and return the cost and labels, stopping early if a cluster would become empty."""
        k = labels.max() + 1
        for _ in range(_MAX_ROUNDS):
            distances = self._distances_to_means(labels, k)
            new_labels = distances.argmin(axis=1)
            if (
                np.array_equal(new_labels, labels)
                or not np.bincount(new_labels, minlength=k).all()
            ):
                break
            labels = new_labels
        return (
            self._weights @ (self._squares + distances[np.arange(len(labels)), labels]),
            labels,
        )

    def _distances_to_means(self, labels: np.ndarray, k: int) -> np.ndarray:
        """Return the squared distance from each point to each centroid, minus the point's squared norm."""
        sizes = np.bincount(labels, self._weights, k)
        squared_norms = np.zeros(k)
        dot_products = np.zeros((len(labels), k))
        for values in self._numbers:
            means = np.bincount(labels, self._weights * values, k) / sizes
            squared_norms += means**2
            dot_products += np.outer(values, means)
        for levels in self._levels:
            means = (
                np.bincount(
                    levels * k + labels, self._weights, (levels.max() + 1) * k
                ).reshape(-1, k)
                / sizes
            )
            means[0] = 0
            squared_norms += (means**2).sum(axis=0)
            dot_products += means.take(levels, axis=0)
        return squared_norms - 2 * dot_products
