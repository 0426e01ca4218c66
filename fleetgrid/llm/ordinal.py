"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix of bounded size."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format, storing the indices and values of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade <= grades[k]) = sigmoid(thresholds[k] - weights . x)``, with increasing thresholds and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: CooMatrix, grades: np.ndarray, penalty: float
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with an L1 ``penalty`` on the weights, using accelerated proximal gradient descent.

        If all examples have the same grade, the model always predicts it. With no examples, it predicts grade 0.
        """
        unique_grades, levels, grade_counts = np.unique(
            grades, return_inverse=True, return_counts=True
        )
        num_features = features.shape[1]
        if len(unique_grades) < 2:
            return cls(
                unique_grades if len(unique_grades) else np.zeros(1, np.int64),
                np.empty(0),
                np.zeros(num_features),
            )
        cumulative_counts = np.cumsum(grade_counts)[:-1]
        thresholds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
        initial_params = np.concatenate(
            [np.zeros(num_features), thresholds[:1], np.log(np.diff(thresholds))]
        )
        curvatures = 1 + np.append(
            np.bincount(features.columns, features.values**2, num_features),
            grade_counts[1:],
        )
        penalties = np.append(np.full(num_features, penalty), np.zeros(len(thresholds)))
        fitted_params = _minimise(
            _NegativeLogLikelihood(features, levels),
            initial_params,
            curvatures,
            penalties,
        )
        return cls(
            unique_grades,
            _decode_thresholds(fitted_params[num_features:]),
            fitted_params[:num_features],
        )

    def probabilities(self, features: CooMatrix) -> np.ndarray:
        """Return the predicted probability of each of the ``grades`` for each row."""
        cumulative_probs = np.exp(
            _log_sigmoid(self.thresholds - features.times(self.weights)[:, None])
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


@dataclass(frozen=True)
class _NegativeLogLikelihood:
    """Computes the negative log-likelihood and its gradient.

    The parameter vector holds the weights, the first threshold, and the logs of the gaps between thresholds.
    """

    features: CooMatrix
    levels: np.ndarray

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, threshold_params = np.split(params, [self.features.shape[1]])
        cutpoints = np.concatenate(
            [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
        )
        scores = self.features.times(weights)
        lower = cutpoints[self.levels] - scores
        upper = cutpoints[self.levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = -np.sum(_log_sigmoid(upper) + _log_sigmoid(-lower) + np.log(gap_factor))

        grad_upper = 1 - np.exp(_log_sigmoid(-upper)) - 1 / gap_factor
        grad_lower = np.exp(_log_sigmoid(lower)) + 1 / gap_factor - 1
        grad_cutpoints = np.bincount(
            self.levels + 1, grad_upper, len(cutpoints)
        ) + np.bincount(self.levels, grad_lower, len(cutpoints))
        grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        return loss, np.append(
            -self.features.transposed_times(grad_upper + grad_lower),
            grad_threshold_params,
        )


def _minimise(
    objective: _NegativeLogLikelihood,
    initial_params: np.ndarray,
    curvatures: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run FISTA with per-parameter step sizes, backtracking line search and gradient-based adaptive restart."""
    current = initial_params
    lookahead = initial_params
    step_size = 1.0
    steps_since_restart = 0
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = objective(lookahead)
        step_size *= 1.2
        while True:
            updated = lookahead - step_size * gradient / curvatures
            candidate = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalties / curvatures, 0
            )
            step = candidate - lookahead
            if objective(candidate)[
                0
            ] <= loss + gradient @ step + curvatures @ step**2 / (2 * step_size):
                break
            step_size /= 2
        if np.abs(step).max() < _TOLERANCE:
            return candidate
        steps_since_restart = (
            steps_since_restart + 1
            if (curvatures * step) @ (candidate - current) > 0
            else 0
        )
        current, lookahead = candidate, candidate + steps_since_restart / (
            steps_since_restart + 3
        ) * (candidate - current)
    return current


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)
