"""Multinomial logistic regression, fitted on Spark and scored with column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.literals import sql_double
from trackside.learning.newton import fit_newton
from trackside.learning.preparation import LEVEL_COLUMNS, SCALED_COLUMNS, Preparation
from trackside.learning.samples import TrainingSample
from trackside.session import map_concurrently

MAX_ITERATIONS = 2_000

# Approximate convergence tolerance on the change in total loss. A tolerance on the mean loss would
# let a fit on a large table stop before the coefficients of its rarest countries have converged.
_TOLERANCE = 2e-4

# Use Newton's method when passes over the data are expensive and the Hessian is small.
_NEWTON_MIN_ROWS = 100_000
_NEWTON_MAX_FEATURES = 512


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with an intercept per class and a row of coefficients per encoded feature."""

    intercept: np.ndarray
    coefficients: np.ndarray

    def by_feature(self, preparation: Preparation) -> dict[str, np.ndarray]:
        """Group coefficient rows by feature: one per numeric feature, one per country level."""
        widths = dict.fromkeys(preparation.numeric, 1)
        widths |= {name: len(e.levels) for name, e in preparation.categorical.items()}
        blocks = np.split(self.coefficients, np.cumsum(list(widths.values()))[:-1])
        return dict(zip(widths, blocks, strict=True))

    def apply(
        self, rows: DataFrame, preparation: Preparation, output_columns: Sequence[str]
    ) -> DataFrame:
        """Add one probability column per class to prepared rows, named by `output_columns`."""
        coefficients = self.by_feature(preparation)
        logits = {
            name: self._score_sql(coefficients, label)
            for label, name in enumerate(output_columns)
        }
        # Subtract the maximum logit before the softmax to avoid overflow.
        max_logit = f"greatest({', '.join(output_columns)}, {output_columns[0]})"
        exp_logits = {name: f"exp({name} - {max_logit})" for name in output_columns}
        probabilities = {
            name: f"{name} / ({' + '.join(output_columns)})" for name in output_columns
        }
        for step in (logits, exp_logits, probabilities):
            rows = rows.withColumns({name: F.expr(sql) for name, sql in step.items()})
        return rows

    def _score_sql(self, coefficients: Mapping[str, np.ndarray], label: int) -> str:
        terms = [sql_double(self.intercept[label])]
        for name, column in SCALED_COLUMNS.items():
            terms.append(f"{column} * {sql_double(coefficients[name][0, label])}")
        for name, column in LEVEL_COLUMNS.items():
            # An unknown country has level -1, which selects the leading zero.
            by_level = ", ".join(map(sql_double, [0.0, *coefficients[name][:, label]]))
            terms.append(f"array({by_level})[{column} + 1]")
        return " + ".join(terms)

    def importances(self, n_features: int) -> np.ndarray:
        """Return the mean absolute coefficient of each encoded feature."""
        return np.abs(self.coefficients).mean(axis=1)


def fit_logistic(
    samples: Sequence[TrainingSample], settings: Sequence[Mapping]
) -> list[LinearScorer]:
    """Fit one model per hyperparameter setting and sample, ordered by setting and then sample.

    A setting's `c` is the inverse L2 regularisation strength: it scales the total weighted log loss
    relative to half the sum of the squared coefficients.
    """
    spark = samples[0].rows.sparkSession
    if not all(map(_should_use_newton, samples)):
        return map_concurrently(
            spark, lambda pair: _fit(pair[1], **pair[0]), product(settings, samples)
        )
    c_values = [setting["c"] for setting in settings]
    first_fit = fit_newton(samples[0], c_values, _TOLERANCE, MAX_ITERATIONS)

    def fit_with_warm_start(sample: TrainingSample) -> np.ndarray:
        initial_params = (
            first_fit
            if _model_signature(sample) == _model_signature(samples[0])
            else 0.0
        )
        return fit_newton(sample, c_values, _TOLERANCE, MAX_ITERATIONS, initial_params)

    fits = [first_fit, *map_concurrently(spark, fit_with_warm_start, samples[1:])]
    by_setting = zip(*fits, strict=True)
    return [
        LinearScorer(params[:, 0], params[:, 1:].T)
        for setting_fits in by_setting
        for params in setting_fits
    ]


def _model_signature(sample: TrainingSample) -> tuple:
    return sample.class_names, sample.preparation.encoded_names


def _should_use_newton(sample: TrainingSample) -> bool:
    n_features = len(sample.preparation.encoded_names)
    return sample.n_rows >= _NEWTON_MIN_ROWS and n_features <= _NEWTON_MAX_FEATURES


def _fit(sample: TrainingSample, c: float) -> LinearScorer:
    if len(sample.class_names) == 1:
        return LinearScorer(
            np.zeros(1), np.zeros((len(sample.preparation.encoded_names), 1))
        )
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        # Spark ML averages the loss over the total weight instead of summing it.
        regParam=1 / (c * sample.total_weight),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=max(_TOLERANCE / sample.total_weight, np.finfo(float).resolution),
    ).fit(
        sample.rows.select(
            sample.preparation.vector().alias("features"), "label", "weight"
        )
    )
    return LinearScorer(
        model.interceptVector.toArray(), model.coefficientMatrix.toArray().T
    )
