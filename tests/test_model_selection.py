import inspect
import json
from dataclasses import replace

import numpy as np
import pytest
from tests.odd_network import training_rows
from tests.support import TINY_SEARCH
from trackside.domain import TARGET, TRAIN
from trackside.learning.candidates import FOREST, FULL_SEARCH
from trackside.learning.samples import build_fold_samples
from trackside.learning.search import CrossValidation, _score_fold
from trackside.operators.metrics import compute_overall_metrics
from trackside.plans.training_data import TrainingData, stratified_folds


@pytest.fixture(scope="module")
def data(spark, odd_source):
    return TrainingData.read(spark, odd_source)


def test_full_search_samples_distinct_hyperparameters_from_search_space():
    assert [len(candidate.settings()) for candidate in FULL_SEARCH] == [5, 20, 20, 20]
    for candidate in FULL_SEARCH[1:]:
        param_sets = candidate.settings()
        assert len({tuple(params.values()) for params in param_sets}) == 20
        assert all(
            p[name] in values
            for p in param_sets
            for name, values in candidate.space.items()
        )
        assert candidate.narrowed(3).settings() == param_sets[:3]


def test_trials_are_independent_of_search_batch_size(data):
    candidate = TINY_SEARCH[0].narrowed(3, tree_size=(1, 2, 3))
    cv = CrossValidation(data.rows(TRAIN), n_folds=2)
    one_batch, two_batches = (
        cv.tune(replace(candidate, settings_at_once=n)).trials for n in (3, 2)
    )
    assert [trial.setting for trial in two_batches] == candidate.settings()
    assert np.allclose(
        [trial.means for trial in one_batch], [trial.means for trial in two_batches]
    )


def test_tree_metrics_per_grid_cell_match_row_level_metrics(data):
    train_df = data.rows(TRAIN).selectExpr("*", "int(pmod(row_id, 2)) as fold")
    sample = build_fold_samples(train_df, 2, n_bins=2)[0]
    model = FOREST.fit(
        sample, {"n_trees": 3, "max_depth": 3, "min_split": 2, "min_leaf": 1}
    )
    scored_df = _score_fold(sample.left_out, [model])
    n_cells = sample.left_out.select("cell", TARGET).distinct().count()
    assert scored_df.count() == n_cells < sample.left_out.count()
    expected = compute_overall_metrics(
        model.predict(train_df.filter("fold = 0"))
    ).first()
    assert tuple(
        compute_overall_metrics(scored_df, copies="copies").first()
    ) == pytest.approx(tuple(expected))
