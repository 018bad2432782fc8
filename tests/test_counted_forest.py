import numpy as np
import pytest

from trackside.domain import TRAIN
from trackside.errors import ModelError
from trackside.learning import counted_forest, ensembles, forest
from trackside.learning.candidates import FOREST
from trackside.learning.samples import build_full_sample
from trackside.plans.training_data import TrainingData

FOREST_PARAMS = {"n_trees": 6, "max_depth": 6, "min_split": 2, "min_leaf": 1}


@pytest.fixture(scope="module")
def sample(spark, odd_source):
    train_df = TrainingData.read(spark, odd_source).rows(TRAIN)
    return build_full_sample(
        train_df.selectExpr("*", "explode(sequence(0, pmod(row_id, 40)))")
    )


@pytest.fixture(scope="module")
def blocks(sample):
    cells = ensembles.cell_counts(sample)
    n_cells = cells.count()
    return counted_forest.build_cell_blocks(sample, cells, n_cells), n_cells


def test_dense_cells_are_not_expanded_and_forest_is_independent_of_batch_size(
    sample, monkeypatch
):
    monkeypatch.setattr(
        forest, "training_rows", lambda *_: pytest.fail("rows were expanded")
    )
    baseline_trees = FOREST.fit(sample, FOREST_PARAMS).scorer.trees
    monkeypatch.setattr(counted_forest, "_BINS_AT_ONCE", 25 * sum(sample.grid.shape))
    for left, right in zip(
        baseline_trees, FOREST.fit(sample, FOREST_PARAMS).scorer.trees, strict=True
    ):
        np.testing.assert_array_equal(left, right)
    assert (len(baseline_trees.roots), baseline_trees.depth()) == (6, 6)
    assert baseline_trees.value.sum(axis=1) == pytest.approx(1)


def test_bootstrap_mean_and_variance_match_row_level_sampling(sample, blocks):
    trees, n_rows = counted_forest.grow_counted(sample, *blocks, range(400), 1, 1)
    assert n_rows[trees.roots].mean() == pytest.approx(sample.n_rows, rel=0.005)
    assert n_rows[trees.roots].var() == pytest.approx(sample.n_rows, rel=0.25)


def test_trees_match_row_level_reference_implementation(sample, blocks):
    max_depth, min_leaf = 7, 12
    trees, _ = counted_forest.grow_counted(
        sample, *blocks, range(4), max_depth, min_leaf
    )
    sample_features = counted_forest._Splits.of(
        sample, max_depth, min_leaf
    )._drawn_features

    def weighted_counts(labels):
        return np.bincount(labels, minlength=3) * sample.class_weights

    def weighted_gini(labels):
        counts = weighted_counts(labels)
        return counts.sum() * (1 - ((counts / counts.sum()) ** 2).sum())

    def compute_leaf_values(tree_id, node_id, inputs, labels):
        node_values = np.tile(weighted_counts(labels), (len(labels), 1))
        best_gain = 0
        right_mask = None
        for feature in np.flatnonzero(
            sample_features(np.array([tree_id << 32 | node_id]))
        ):
            for threshold in np.unique(inputs[:, feature]):
                above = inputs[:, feature] > threshold
                if (
                    node_id < 2**max_depth
                    and min(above.sum(), (~above).sum()) >= min_leaf
                ):
                    gain = (
                        weighted_gini(labels)
                        - weighted_gini(labels[above])
                        - weighted_gini(labels[~above])
                    )
                    if gain > best_gain + 1e-9:
                        best_gain, right_mask = gain, above
        if right_mask is None:
            return node_values
        values = np.empty_like(node_values)
        for child_id, mask in enumerate((~right_mask, right_mask), 2 * node_id):
            values[mask] = compute_leaf_values(
                tree_id, child_id, inputs[mask], labels[mask]
            )
        return values if len(set(values.argmax(axis=1))) > 1 else node_values

    block_rows = blocks[0].collect()
    for tree_id in range(4):
        bootstrap_keys = [
            np.repeat(
                keys, np.random.default_rng([42, tree_id, block_id]).poisson(row_counts)
            )
            for block_id, keys, row_counts in block_rows
        ]
        cells, labels = np.divmod(np.concatenate(bootstrap_keys), 3)
        inputs = sample.grid.encode(cells)
        actual = trees.value[trees.descend(inputs)[tree_id]]
        np.testing.assert_allclose(
            actual, compute_leaf_values(tree_id, 1, inputs, labels)
        )


def test_each_node_samples_sqrt_n_features_uniformly(sample):
    feature_masks = counted_forest._Splits.of(sample, 30, 1)._drawn_features(
        np.arange(1, 20_000)
    )
    n_features = len(sample.preparation.encoded_names)
    assert set(feature_masks.sum(axis=1)) == {np.ceil(np.sqrt(n_features))}
    assert feature_masks.mean(axis=0) == pytest.approx(
        [feature_masks.mean()] * n_features, abs=0.02
    )


def test_counted_forest_exceeding_max_nodes_raises(sample, blocks, monkeypatch):
    monkeypatch.setattr(ensembles, "MAX_NODES", 20)
    with pytest.raises(ModelError, match="exceed 20 nodes"):
        counted_forest.grow_counted(sample, *blocks, range(10), 3, 1)
