"""Linear models on county time series, fitted by iteratively reweighted least squares (IRLS).

A backtest needs one model per target year, each trained only on earlier years. Fitting them
sequentially would scan the data for each model; here a single pass updates all of them. The input
has one row per county and one column per year, and each task builds training examples from its own
rows, which moves far less data than materializing a feature row per county-year.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laborlake.scaling.partial_sums import sum_over_batches

# Maps predictions and targets to the per-example negative gradient and curvature (IRLS weight) of the loss.
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Weak L2 regularization toward the initial coefficients, so they stay unchanged where there is no data.
RIDGE_PENALTY = 0.1


class TrainingExamples(NamedTuple):
    """Training data for one model, with one row of ``features`` per element of ``targets``."""

    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray | float = 1.0


def to_rate_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the ``rate_*`` columns to a matrix of shape (years, counties). Nulls become NaN."""
    rate_columns = (name for name in batch.column_names if name.startswith("rate_"))
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in rate_columns]
    )


def make_absolute_loss(delta: float) -> LossFunction:
    """Build an absolute-error loss, so that outliers and recession years do not dominate the fit.

    The loss is quadratic for residuals smaller than ``delta``, as in the Huber loss.
    """

    def loss(
        predictions: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        curvature = 1 / np.maximum(np.abs(targets - predictions), delta)
        return (targets - predictions) * curvature, curvature

    return loss


def logistic_loss(
    log_odds: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and curvature of the logistic loss for 0/1 targets."""
    # Compute the sigmoid with tanh to avoid overflow.
    probability = (1 + np.tanh(log_odds / 2)) / 2
    return targets - probability, probability * (1 - probability)


def fit_linear_models(
    histories: DataFrame,
    build_examples: Callable[[pa.RecordBatch], Iterable[TrainingExamples]],
    loss: LossFunction,
    initial_coefs: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Fit one model per row of ``initial_coefs``. ``build_examples`` must yield one training set per model.

    The number of passes is fixed, so each model depends only on its own examples.
    """
    coefs = initial_coefs
    n_models, n_features = initial_coefs.shape

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        sums = []
        for model_coefs, (features, targets, weights) in zip(
            coefs, build_examples(batch), strict=True
        ):
            neg_gradient, curvature = loss(features @ model_coefs, targets)
            sums.append(
                np.column_stack(
                    [
                        (features.T * (weights * curvature)) @ features,
                        (weights * neg_gradient) @ features,
                    ]
                )
            )
        return np.array(sums)

    for _ in range(passes):
        sums = sum_over_batches(
            histories, compute_normal_equations, (n_models, n_features, n_features + 1)
        )
        neg_gradients = sums[:, :, n_features] - RIDGE_PENALTY * (coefs - initial_coefs)
        coefs = (
            coefs
            + np.linalg.solve(
                sums[:, :, :n_features] + RIDGE_PENALTY * np.eye(n_features),
                neg_gradients[:, :, None],
            )[:, :, 0]
        )
    return coefs
