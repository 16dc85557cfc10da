"""Temperature scaling (Guo et al., 2017): calibrate scores by dividing all logits by a single temperature.

The log loss is convex in the inverse temperature, ``beta``. A grid search brackets the minimum in one pass
over the images, and a few Newton steps, one pass each, refine it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.models.arrays import as_matrix, sum_over_batches
from eventlake.session import materialize

MAX_TEMPERATURE = 20.0

_GRID_POINTS = 17
_MAX_STEPS = 60
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CalibrationResult:
    images: int
    divisor: float | None = None
    loss_before: float | None = None
    loss_after: float | None = None


def fit_temperature(examples: DataFrame) -> CalibrationResult:
    """Find the temperature between 1/20 and 20 that minimises log loss on ``logits, true_position`` rows."""
    examples = materialize(examples.select("logits", "true_position"))
    image_count = examples.count()
    if not image_count:
        return CalibrationResult(0)

    def evaluate(betas) -> np.ndarray:
        return (
            sum_over_batches(examples, lambda batch: _loss_terms(batch, betas)).reshape(
                -1, 3
            )
            / image_count
        )

    grid = MAX_TEMPERATURE ** np.linspace(-1, 1, _GRID_POINTS)
    grid_results = evaluate(grid)
    loss_before = grid_results[_GRID_POINTS // 2, 0]
    best_index = int(grid_results[:, 0].argmin())
    low = grid[max(best_index - 1, 0)]
    high = grid[min(best_index + 1, _GRID_POINTS - 1)]
    beta, (loss, gradient, curvature) = grid[best_index], grid_results[best_index]
    for _ in range(_MAX_STEPS):
        low, high = (low, beta) if gradient > 0 else (beta, high)
        if high - low <= _TOLERANCE or abs(gradient) <= _TOLERANCE * curvature * beta:
            break
        newton_estimate = beta - gradient / curvature if curvature > 0 else low
        beta = newton_estimate if low < newton_estimate < high else (low + high) / 2
        ((loss, gradient, curvature),) = evaluate([beta])
    if loss >= loss_before:
        beta, loss = 1.0, loss_before
    return CalibrationResult(
        image_count, float(1 / beta), float(loss_before), float(loss)
    )


def _loss_terms(batch: pa.RecordBatch, betas) -> np.ndarray:
    """Return the batch's total loss and its first two derivatives at each inverse temperature."""
    logits = as_matrix(batch["logits"])
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    true_logits = shifted_logits[
        np.arange(len(shifted_logits)), batch["true_position"].to_numpy()
    ]
    terms = []
    for beta in betas:
        exp_logits = np.exp(beta * shifted_logits)
        sum_exp = exp_logits.sum(axis=1)
        mean = (exp_logits * shifted_logits).sum(axis=1) / sum_exp
        variance = (exp_logits * shifted_logits**2).sum(axis=1) / sum_exp - mean**2
        terms.append(
            [
                (np.log(sum_exp) - beta * true_logits).sum(),
                (mean - true_logits).sum(),
                variance.sum(),
            ]
        )
    return np.array(terms)
