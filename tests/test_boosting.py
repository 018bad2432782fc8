import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from trackside.domain import TRAIN
from trackside.learning import boosting
from trackside.learning.samples import build_full_sample
from trackside.learning.trees import LEAF, Trees, to_probabilities
from trackside.plans.training_data import TrainingData


@pytest.fixture(scope="module")
def sample(spark, odd_source):
    return build_full_sample(TrainingData.read(spark, odd_source).rows(TRAIN))


def leaves_per_tree(trees):
    return np.bincount(trees.tree_of_node(), trees.feature == LEAF)


def test_stored_trees_match_normalised_spark_ml_probabilities(sample):
    cells = boosting.weighted_cells(sample)
    probs_by_class = []
    for label in range(3):
        scored_df = boosting.fit_one_vs_rest_gbt(
            sample, cells, label, 3, 0.3, 2
        ).transform(cells)
        probs_by_class.append([row.probability[1] for row in scored_df.collect()])
    inputs = np.array(
        [row[0] for row in cells.select(vector_to_array("features")).collect()]
    )

    param_sets = [{"n_rounds": n, "learning_rate": 0.3, "tree_size": 2} for n in (3, 5)]
    three_round_scorer, five_round_scorer = boosting.fit_depthwise([sample], param_sets)

    actual = to_probabilities(
        three_round_scorer.trees.total(inputs.astype(np.uint8)), as_log_odds=True
    )
    assert actual == pytest.approx(
        np.transpose(probs_by_class / np.sum(probs_by_class, axis=0))
    )
    assert (len(five_round_scorer.trees.roots), five_round_scorer.trees.depth()) == (
        5 * 3,
        2,
    )


def test_leafwise_trees_reach_but_do_not_exceed_max_leaves(sample):
    params = {"n_rounds": 4, "learning_rate": 0.1, "tree_size": 5}
    [scorer] = boosting.fit_leafwise([sample], [params])
    assert len(scorer.trees.roots) == 4 * 3
    assert leaves_per_tree(scorer.trees).max() == 5


def test_lowest_gain_terminal_split_is_pruned_first():
    trees = Trees(
        roots=np.array([0]),
        feature=np.array([0, 1, LEAF, LEAF, 1, LEAF, LEAF]),
        threshold=np.zeros(7, np.uint8),
        children=np.array([[1, 4], [2, 3], [0, 0], [0, 0], [5, 6], [0, 0], [0, 0]]),
        value=np.arange(7.0)[:, None],
        gain=np.array([1.0, 9, 0, 0, 5, 0, 0]),
    )
    inputs = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], np.uint8)
    assert trees.with_at_most(3).total(inputs).ravel().tolist() == [2, 3, 4, 4]
