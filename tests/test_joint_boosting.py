import numpy as np
import pytest

from trackside.domain import TRAIN
from trackside.learning import boosting, joint_boosting
from trackside.learning.candidates import DEPTHWISE
from trackside.learning.samples import FOLD, build_fold_samples
from trackside.learning.search import CrossValidation
from trackside.plans.training_data import TrainingData

ROUNDS = {(0.3, 2): 2, (0.1, 4): 3}


@pytest.fixture(scope="module")
def train(spark, odd_source):
    return TrainingData.read(spark, odd_source).rows(TRAIN)


@pytest.fixture(scope="module")
def samples(train):
    # Replicate rows unevenly to avoid tied splits, where Spark ML's choice depends on rounding.
    replicate_expr = "explode(sequence(0, pmod(xxhash64(row_id), 997)))"
    return build_fold_samples(
        train.selectExpr("*", f"int(row_id % 2) as {FOLD}", replicate_expr), 2
    )[1:]


@pytest.fixture(scope="module")
def grown(samples):
    return joint_boosting.boost_jointly(samples, ROUNDS)


def test_joint_boosting_matches_spark_ml(samples, grown):
    expected = boosting.boost_separately(samples, ROUNDS)
    inputs = [
        s.grid.encode(np.array([row.cell for row in s.rows.collect()])) for s in samples
    ]
    assert grown.keys() == expected.keys()
    for (series, n, label), trees in grown.items():
        expected_trees = expected[series, n, label]
        assert (len(trees.roots), trees.depth()) == (
            ROUNDS[series],
            expected_trees.depth(),
        )
        assert trees.total(inputs[n]) == pytest.approx(
            expected_trees.total(inputs[n]), abs=1e-9
        )
        assert trees.first(1).total(inputs[n]) == pytest.approx(
            expected_trees.first(1).total(inputs[n]), abs=1e-9
        )
        assert trees.gain.sum() == pytest.approx(expected_trees.gain.sum())


def test_trees_are_independent_of_partitioning(samples, grown, monkeypatch):
    monkeypatch.setattr(joint_boosting, "_FEWEST_TASKS", 5)
    monkeypatch.setattr(joint_boosting, "_CELLS_PER_BLOCK", 7)
    for model_key, trees in joint_boosting.boost_jointly(samples, ROUNDS).items():
        assert all(map(np.array_equal, trees, grown[model_key]))


def test_search_and_refit_run_one_job_per_tree_level_of_largest_model(
    train, monkeypatch
):
    jobs, histograms = [], joint_boosting._histograms
    monkeypatch.setattr(
        joint_boosting, "_histograms", lambda *a: jobs.append(1) or histograms(*a)
    )
    monkeypatch.setattr(boosting, "_JOINT_MIN_LEVELS", 100)
    monkeypatch.setattr(boosting, "GBTClassifier", None)
    candidate = DEPTHWISE.narrowed(
        None, n_rounds=(4,), learning_rate=(0.1,), tree_size=(2, 3)
    )

    result = CrossValidation(train, 2).tune(candidate)

    assert len(jobs) == 4 * 3
    trees = result.model.scorer.trees
    assert (len(trees.roots), trees.depth()) == (
        4 * 3,
        result.best.setting["tree_size"],
    )
