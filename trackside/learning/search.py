"""Hyperparameter search by stratified cross-validation on macro-F1."""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.domain import CLASSES, PROBABILITIES, TARGET
from trackside.errors import UnusableDataError
from trackside.learning.candidates import Candidate, Hyperparameters
from trackside.learning.classifier import Classifier
from trackside.learning.grid import N_BINS
from trackside.learning.preparation import COUNT_COLUMN
from trackside.learning.samples import FOLD, TrainingSample, build_fold_samples
from trackside.learning.trees import TreeScorer
from trackside.operators.metrics import confusion_counts, compute_overall_metrics
from trackside.operators.splits import stratified_fold
from trackside.session import map_concurrently, run_concurrently
from trackside.sources.scratch import checkpoint

log = logging.getLogger(__name__)

N_FOLDS = 5


class FoldResult(NamedTuple):
    """A setting's metrics on one validation fold. Confusion matrix rows are true classes."""

    fold: int
    n: int
    confusion_matrix: list[list[int]]
    accuracy: float
    f1_macro: float
    roc_auc: float | None


class Trial(NamedTuple):
    """A hyperparameter setting, its unweighted metrics averaged over folds, and per-fold results."""

    setting: Hyperparameters
    accuracy: float
    f1_macro: float
    roc_auc: float | None
    folds: list[FoldResult]

    @property
    def means(self) -> tuple[float, float, float | None]:
        return self.accuracy, self.f1_macro, self.roc_auc


class TuningResult(NamedTuple):
    """A candidate's trials in order, the best trial, and its model refitted on all rows."""

    candidate: Candidate
    trials: list[Trial]
    best: Trial
    model: Classifier


class CrossValidation:
    """Folds of the training rows and their preparations, shared by every candidate and setting."""

    def __init__(self, rows: DataFrame, n_folds: int = N_FOLDS, n_bins: int = N_BINS):
        """`rows` must be materialized, with the six features, the target and a random split key."""
        if n_folds < 2:
            raise UnusableDataError("cross-validation needs at least two folds")
        folds_df = rows.withColumn(FOLD, stratified_fold(rows, TARGET, n_folds))
        *self._without_fold, self._whole = build_fold_samples(folds_df, n_folds, n_bins)
        if self._whole.n_rows < n_folds:
            raise UnusableDataError(
                f"{self._whole.n_rows} rows cannot fill {n_folds} folds"
            )
        if n_bins:
            map_concurrently(
                rows.sparkSession,
                TrainingSample.cells,
                [*self._without_fold, self._whole],
            )

    def tune(self, candidate: Candidate) -> TuningResult:
        """Evaluate the candidate's settings and refit the best one, choosing the first on ties.

        If `shares_jobs` is set, models are fitted on all rows alongside the folds, not afterwards.
        """
        n_folds = len(self._without_fold)
        samples = self._without_fold + [self._whole] * candidate.shares_jobs
        trials, best, refitted = [], None, ()
        for settings in batched(candidate.settings(), candidate.settings_at_once):
            models = list(batched(candidate.fit_all(samples, settings), len(samples)))
            for trial in self._measure(settings, models):
                trials.append(trial)
                full_sample_models = models.pop(0)[n_folds:]
                if best is None or trial.f1_macro > best.f1_macro:
                    best, refitted = trial, full_sample_models
        log.info(
            "%s: best macro-F1 %.4f with %s",
            candidate.name,
            best.f1_macro,
            best.setting,
        )
        [model] = refitted or [candidate.fit(self._whole, best.setting)]
        return TuningResult(candidate, trials, best, model)

    def _measure(
        self,
        settings: Sequence[Hyperparameters],
        models: Sequence[Sequence[Classifier]],
    ) -> list[Trial]:
        """Evaluate each setting's models on their validation folds in one job."""
        by_cell = isinstance(models[0][0].scorer, TreeScorer)
        validation_dfs = (
            s.left_out_cells() if by_cell else s.left_out for s in self._without_fold
        )
        scored = (
            _score_fold(df, [fold_models[i] for fold_models in models])
            for i, df in enumerate(validation_dfs)
        )
        scored = checkpoint(reduce(DataFrame.unionByName, scored))
        keys = ["trial", FOLD]
        metric_rows, confusion_rows = run_concurrently(
            scored.sparkSession,
            compute_overall_metrics(scored, keys, COUNT_COLUMN).collect,
            confusion_counts(scored, keys, COUNT_COLUMN).collect,
        )
        counts = {tuple(row[:-1]): row.n for row in confusion_rows}
        folds = [[] for _ in settings]
        for trial, fold, n_rows, *metrics in sorted(metric_rows):
            matrix = [
                [counts[trial, fold, actual, predicted] for predicted in CLASSES]
                for actual in CLASSES
            ]
            folds[trial].append(FoldResult(fold, n_rows, matrix, *metrics))
        return list(map(_mean_over_folds, settings, folds))


def _score_fold(prepared_df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Score a fold with every model in one scan, stacking results with the model index as `trial`."""
    if all(isinstance(model.scorer, TreeScorer) for model in models):
        # Tree models give all rows in a grid cell the same score, so aggregate before scoring.
        prepared_df = prepared_df.groupBy(FOLD, TARGET, "cell").agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
        )
    stack_args = []
    for trial, model in enumerate(models):
        columns = {name: f"_{name}_{trial}" for name in CLASSES}
        prepared_df = model.score_prepared(prepared_df, columns)
        stack_args += [str(trial), *columns.values()]
    stack_expr = f"stack({len(models)}, {', '.join(stack_args)}) as (trial, {', '.join(PROBABILITIES)})"
    return prepared_df.selectExpr(FOLD, TARGET, COUNT_COLUMN, stack_expr)


def _mean_over_folds(setting: Hyperparameters, folds: list[FoldResult]) -> Trial:
    # ROC AUC is undefined for a fold with a single class.
    auc_scores = [fold.roc_auc for fold in folds if fold.roc_auc is not None]
    return Trial(
        setting,
        accuracy=fmean(fold.accuracy for fold in folds),
        f1_macro=fmean(fold.f1_macro for fold in folds),
        roc_auc=fmean(auc_scores) if auc_scores else None,
        folds=folds,
    )
