"""Logistic regression on sparse binary features, trained with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np

from parcelcast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`.

    A weight is exactly zero until its accumulated gradient exceeds `l1` in magnitude. The bias is not regularised.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 10
    examples_per_step: int = 16

    def _weights(
        self, z: np.ndarray, grad_sq_sum: np.ndarray, penalty_mask: np.ndarray
    ) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1 * penalty_mask, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2 * penalty_mask
        )

    def fit(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        num_features: int,
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its weights and bias.

        `features` concatenates each example's distinct feature indices, all of which must be below `num_features`.
        """
        features = np.insert(features, sizes_to_offsets(sizes)[1:], num_features)
        sizes = sizes + 1
        offsets = sizes_to_offsets(sizes)
        z = np.zeros(num_features + 1)
        grad_sq_sum = np.zeros(num_features + 1)
        for _ in range(self.epochs):
            for start in range(0, len(labels), self.examples_per_step):
                stop = min(start + self.examples_per_step, len(labels))
                active, coordinate_ids = np.unique(
                    features[offsets[start] : offsets[stop]], return_inverse=True
                )
                example_ids = sizes_to_segment_ids(sizes[start:stop])
                weights = self._weights(
                    z[active], grad_sq_sum[active], active < num_features
                )
                gradients = (
                    sigmoid(np.bincount(example_ids, weights[coordinate_ids]))
                    - labels[start:stop]
                )[example_ids]
                new_grad_sq_sum = grad_sq_sum[active] + np.bincount(
                    coordinate_ids, gradients**2
                )
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[active])
                ) / self.alpha
                z[active] += np.bincount(coordinate_ids, gradients) - sigma * weights
                grad_sq_sum[active] = new_grad_sq_sum
        weights = self._weights(
            z, grad_sq_sum, np.arange(num_features + 1) < num_features
        )
        return weights[:-1], float(weights[-1])
