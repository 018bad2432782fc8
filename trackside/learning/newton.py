"""Multinomial logistic regression by Newton's method, for tables with many rows and few features.

Spark aggregates the loss, gradient and Hessian over all rows. This converges in about twenty
passes, shared by all hyperparameter settings, whereas Spark ML's solver takes hundreds per setting.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trackside.learning.preparation import LEVEL_COLUMNS, SCALED_COLUMNS
from trackside.learning.samples import TrainingSample
from trackside.learning.sums import sum_over_batches
from trackside.sources.scratch import checkpoint

_NUMERIC_COLUMNS = ("label", "weight", *SCALED_COLUMNS.values())


def fit_newton(
    sample: TrainingSample,
    c_values: Sequence[float],
    tolerance: float,
    max_iterations: int,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the intercept followed by the encoded feature coefficients, for each `c` and class.

    `start` holds the initial parameters. Warm-starting from a similar sample saves iterations.
    """
    n_classes = len(sample.class_names)
    params_per_class = 1 + len(sample.preparation.encoded_names)
    n_levels = [
        len(encoding.levels) for encoding in sample.preparation.categorical.values()
    ]
    blocks_df = checkpoint(
        sample.rows.select(*LEVEL_COLUMNS.values(), *_NUMERIC_COLUMNS)
        .sortWithinPartitions(*LEVEL_COLUMNS.values())
        .mapInArrow(
            partial(_pack_matrices, n_levels=n_levels),
            "columns array<bigint>, numbers binary",
        )
    )
    n_params = n_classes * params_per_class
    is_intercept = np.arange(n_params) % params_per_class == 0
    # The loss is invariant to a common shift of the intercepts, so constrain their sum to zero.
    centring = np.outer(is_intercept, is_intercept)
    params, steps = np.zeros((2, len(c_values), n_params))
    params.reshape(-1, n_classes, params_per_class)[:] = start
    losses = np.full(len(c_values), np.inf)
    unconverged = list(range(len(c_values)))
    for _ in range(max_iterations):
        candidates = (params + steps)[unconverged]
        compute_derivatives = partial(
            _derivatives, points=candidates.reshape(-1, n_classes, params_per_class)
        )
        sums = sum_over_batches(
            blocks_df, compute_derivatives, (len(candidates), n_params + 2, n_params)
        )
        for i, candidate, model_sums in zip(
            unconverged.copy(), candidates, sums, strict=True
        ):
            penalty = ~is_intercept / c_values[i]
            loss = model_sums[-1, 0] + penalty @ candidate**2 / 2
            if abs(loss - losses[i]) <= max(tolerance, 1e-13 * loss):
                unconverged.remove(i)
            elif loss > losses[i]:
                steps[i] /= 2
                continue
            params[i], losses[i] = candidate, loss
            hessian = model_sums[:n_params] + np.diag(penalty) + centring
            steps[i] = -np.linalg.solve(
                hessian, model_sums[n_params] + penalty * candidate
            )
        if not unconverged:
            break
    return params.reshape(-1, n_classes, params_per_class)


def _pack_matrices(
    batches: Iterator[pa.RecordBatch], n_levels: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows with the same countries into a matrix and its active column indices."""
    level_offsets = np.cumsum([1 + len(SCALED_COLUMNS), *n_levels[:-1]])
    for batch in filter(len, batches):
        levels = np.column_stack([batch[name] for name in LEVEL_COLUMNS.values()])
        values = np.array([batch[name].to_numpy() for name in _NUMERIC_COLUMNS], float)
        block_starts = [0, *np.flatnonzero(np.diff(levels, axis=0).any(axis=1)) + 1]
        columns = [
            [
                *range(level_offsets[0]),
                *(level_offsets + block_levels)[block_levels >= 0],
            ]
            for block_levels in levels[block_starts]
        ]
        blocks = [
            values[:, start:end].tobytes()
            for start, end in pairwise([*block_starts, len(batch)])
        ]
        yield pa.record_batch({"columns": columns, "numbers": blocks})


def _derivatives(blocks: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
    """Return the Hessian, gradient and log loss stacked row-wise, per parameter set in `points`."""
    n_models, n_classes, params_per_class = points.shape
    sums = np.zeros(
        (n_models, n_classes * params_per_class + 2, n_classes * params_per_class)
    )
    classes = np.arange(n_classes)[:, None]
    n_inputs = 1 + len(SCALED_COLUMNS)
    same_class_mask = np.kron(np.eye(n_classes), np.ones((n_inputs, n_inputs)))
    for columns, blob in zip(
        blocks["columns"].to_pylist(), blocks["numbers"], strict=True
    ):
        labels, weights, *features = np.frombuffer(blob.as_py()).reshape(
            len(_NUMERIC_COLUMNS), -1
        )
        inputs = np.array([np.ones(len(labels)), *features])
        one_hot_labels = labels == classes
        # A block's active country indicators are all 1, so they reuse the intercept's sums.
        input_indices = [*range(n_inputs), *[0] * (len(columns) - n_inputs)]
        selection_matrix = np.eye(n_inputs)[input_indices]
        source_indices = (classes * n_inputs + input_indices).ravel()
        weighted_inputs = inputs * weights
        param_indices = (classes * params_per_class + columns).ravel()
        sqrt_weighted_inputs = inputs * np.sqrt(weights)
        for params, model_sums in zip(points, sums, strict=True):
            logits = params[:, columns] @ selection_matrix @ inputs
            logits -= logits.max(axis=0)
            exp_logits = np.exp(logits)
            sum_exp = exp_logits.sum(axis=0)
            probabilities = exp_logits / sum_exp
            hessian_factor = (probabilities[:, None] * sqrt_weighted_inputs).reshape(
                len(same_class_mask), -1
            )
            hessian = (
                np.tile(hessian_factor @ sqrt_weighted_inputs.T, n_classes)
                * same_class_mask
                - hessian_factor @ hessian_factor.T
            )
            model_sums[param_indices[:, None], param_indices] += hessian[
                source_indices[:, None], source_indices
            ]
            model_sums[-2, param_indices] += (
                (probabilities - one_hot_labels) @ weighted_inputs.T
            ).take(source_indices)
            model_sums[-1, 0] += weights @ (
                np.log(sum_exp) - (logits * one_hot_labels).sum(axis=0)
            )
    return sums
