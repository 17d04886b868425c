"""Class-weighted logistic regression, used as a baseline for the network.

One-hot features are collinear and regularization is weak, so the loss is nearly flat in many
directions. A gradient method such as MLlib's stops when the loss converges, before the coefficients
do. This module solves each Newton step by conjugate gradients, with Spark computing the
Hessian-vector products (Lin, Weng and Keerthi, 2008). Only a bounded submatrix of the Hessian is
materialized, as the preconditioner, so there is no limit on the number of feature slots.
"""

from __future__ import annotations

import numpy as np

from staycast.model.blocks import Block, Blocks
from staycast.model.network import Inputs

L2_PENALTY = 1e-4
TOLERANCE = 1e-6
MAX_STEPS = 100
MAX_HESSIAN_PRODUCTS = 200
STEP_TOLERANCE = 1e-4
ROWS_PER_BATCH = 2_048
# Number of most frequent categories in the preconditioner's dense block; the rest use the diagonal.
COUPLED_SLOTS = 200


def fit_logistic(
    rows: Blocks, pos_weight: float, penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit a logistic regression and return one coefficient per slot, followed by the intercept.

    The objective is the mean weighted cross-entropy plus ``penalty / 2`` times the sum of the
    squared coefficients. The intercept is not penalized.
    """
    ridge = np.append(np.full(rows.width, penalty), 0.0)
    coupled_slots = _select_coupled_slots(rows)
    coefficients = np.zeros(rows.width + 1)
    step = np.zeros(rows.width + 1)
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        trial = _ObjectiveState(
            rows, coefficients - step, pos_weight, ridge, coupled_slots
        )
        if trial.loss <= best_loss:
            coefficients = trial.coefficients
            best_loss = trial.loss
            step = trial.newton_step()
        else:
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            return coefficients - step
    raise RuntimeError(f"The logistic baseline did not converge in {MAX_STEPS} steps")


class _ObjectiveState:
    """The loss, gradient and preconditioner at the given coefficients, computed in one pass."""

    def __init__(
        self,
        rows: Blocks,
        coefficients: np.ndarray,
        pos_weight: float,
        ridge: np.ndarray,
        coupled_slots: np.ndarray,
    ):
        self.rows = rows
        self.coefficients = coefficients
        self.pos_weight = pos_weight
        self.ridge, self.coupled = ridge, coupled_slots
        n_params = len(coefficients)
        n_coupled = len(coupled_slots)
        coupled_index = np.full(n_params + 1, -1)
        coupled_index[coupled_slots] = np.arange(n_coupled)

        def compute_block_stats(block: Block) -> np.ndarray:
            loss, errors, curvatures = _compute_loss_and_derivatives(
                block, coefficients, pos_weight
            )
            coupled_inputs = Inputs(block.inputs.dense, coupled_index[block.inputs.hot])
            sub_hessian = 0
            for start in range(0, len(errors), ROWS_PER_BATCH):
                batch = slice(start, start + ROWS_PER_BATCH)
                design = coupled_inputs.matrix(batch, n_coupled, np.float64)
                design[:, -1] = 1
                sub_hessian = sub_hessian + (design.T * curvatures[batch]) @ design
            sums = [
                _weighted_feature_sum(block.inputs, weights, n_params)
                for weights in (errors, curvatures)
            ]
            return np.concatenate([[loss], *sums, sub_hessian.ravel()])

        means = (
            rows.add_up(compute_block_stats, 1 + 2 * n_params + n_coupled**2)
            / rows.n_rows
        )
        (loss,), gradient, diagonal, sub_hessian = np.split(
            means, [1, 1 + n_params, 1 + 2 * n_params]
        )
        self.loss = loss + ridge @ coefficients**2 / 2
        self.slope = gradient + ridge * coefficients
        self.core = sub_hessian.reshape(n_coupled, n_coupled) + np.diag(
            ridge[coupled_slots]
        )
        self.diagonal = np.where(coupled_index[:-1] < 0, diagonal + ridge, 1)

    def newton_step(self) -> np.ndarray:
        """Solve ``hessian @ step = gradient`` using preconditioned conjugate gradients."""
        residual = self.slope
        direction = self._precondition(self.slope)
        if len(self.coupled) == len(residual):
            return direction
        step = np.zeros_like(residual)
        norm_sq = residual @ direction
        threshold = STEP_TOLERANCE**2 * norm_sq
        for _ in range(MAX_HESSIAN_PRODUCTS):
            if norm_sq <= threshold:
                break
            product = self._hessian_times(direction)
            step_size = norm_sq / (direction @ product)
            step = step + step_size * direction
            residual = residual - step_size * product
            scaled = self._precondition(residual)
            direction = scaled + (residual @ scaled) / norm_sq * direction
            norm_sq = residual @ scaled
        return step

    def _precondition(self, vector: np.ndarray) -> np.ndarray:
        scaled = vector / self.diagonal
        scaled[self.coupled] = np.linalg.solve(self.core, vector[self.coupled])
        return scaled

    def _hessian_times(self, vector: np.ndarray) -> np.ndarray:
        coefficients = self.coefficients
        pos_weight = self.pos_weight

        def compute_block_product(block: Block) -> np.ndarray:
            *_, curvatures = _compute_loss_and_derivatives(
                block, coefficients, pos_weight
            )
            return _weighted_feature_sum(
                block.inputs,
                curvatures * _compute_logits(block.inputs, vector),
                len(vector),
            )

        return (
            self.rows.add_up(compute_block_product, len(vector)) / self.rows.n_rows
            + self.ridge * vector
        )


def _select_coupled_slots(rows: Blocks) -> np.ndarray:
    """Return the sorted slots of the dense features, most frequent categories and intercept."""
    n_params, n_dense = rows.width + 1, rows.n_dense
    if rows.width <= n_dense + COUPLED_SLOTS:
        return np.arange(n_params)
    counts = rows.add_up(
        lambda block: _weighted_feature_sum(
            block.inputs, np.ones(len(block.labels)), n_params
        ),
        n_params,
    )
    counts[:n_dense] = counts[-1] = np.inf
    return np.sort(np.argsort(-counts, kind="stable")[: n_dense + COUPLED_SLOTS + 1])


def _compute_loss_and_derivatives(
    block: Block, coefficients: np.ndarray, pos_weight: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's total loss and its first and second derivatives with respect to each logit."""
    logits = _compute_logits(block.inputs, coefficients)
    weights = np.where(block.labels, pos_weight, 1.0)
    softplus = np.logaddexp(0, logits)
    probs = np.exp(logits - softplus)
    loss = weights @ (softplus - block.labels * logits)
    return loss, weights * (probs - block.labels), weights * probs * (1 - probs)


def _compute_logits(inputs: Inputs, coefficients: np.ndarray) -> np.ndarray:
    return inputs.times(slice(None), coefficients[:, None])[:, 0] + coefficients[-1]


def _weighted_feature_sum(
    inputs: Inputs, weights: np.ndarray, n_params: int
) -> np.ndarray:
    """Return the weighted sum of the feature vectors, each with a trailing 1 for the intercept."""
    sums = np.zeros(n_params)
    for slots in inputs.hot.T:
        sums += np.bincount(slots + 1, weights, n_params + 1)[1:]
    sums[: inputs.dense.shape[1]], sums[-1] = weights @ inputs.dense, weights.sum()
    return sums
