import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array

from tests import brute_force
from tests.odd_network import training_rows
from tests.support import write_source
from trackside.domain import (
    CLASSES,
    POSSIBLE,
    PROBABILITIES,
    SPLIT,
    TARGET,
    TEST,
    TRAIN,
    VAL,
)
from trackside.errors import ModelError, UnusableDataError
from trackside.learning import ensembles, forest
from trackside.learning.candidates import FOREST, QUICK_SEARCH
from trackside.learning.classifier import Classifier
from trackside.learning.preparation import Preparation, fit_preparation
from trackside.learning.samples import build_full_sample
from trackside.plans import single_models
from trackside.plans.training_data import TrainingData, fit_preprocessor
from trackside.session import map_concurrently
from trackside.sources.literals import literal_table
from trackside.sources.schemas import TRAINING_INPUT_SCHEMA

SMALL_FOREST = {"n_trees": 10, "max_depth": 6, "min_split": 2, "min_leaf": 1}


@pytest.fixture(scope="module")
def data(spark, odd_source):
    return TrainingData.read(spark, odd_source)


@pytest.fixture(scope="module")
def sample(data):
    return build_full_sample(data.rows(TRAIN))


def probabilities(scored_df):
    return scored_df.toPandas().sort_values("row_id")[list(PROBABILITIES)].to_numpy()


def test_logistic_regression_converges_to_exact_optimum(spark, odd_source, data):
    holdout_pdf = data.rows(VAL, TEST).toPandas().sort_values("row_id")
    expected = brute_force.logistic_probabilities(
        data.rows(TRAIN).toPandas(), holdout_pdf
    )
    actual = probabilities(single_models.train_logistic_regression(spark, odd_source))
    assert actual == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    "job",
    [
        single_models.train_logistic_regression,
        single_models.train_random_forest,
        single_models.train_boosted_depthwise,
        single_models.train_boosted_leafwise,
    ],
)
def test_model_predicts_accurately_and_reloads(
    spark, odd_source, data, tmp_path, monkeypatch, job
):
    # The model quality tests run the full 200 rounds on the larger sample tables.
    for params in (single_models.DEPTHWISE_PARAMS, single_models.LEAFWISE_PARAMS):
        monkeypatch.setitem(params, "n_rounds", 10)
    scored_df = job(spark, odd_source, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    probs = scored_pdf[list(PROBABILITIES)].to_numpy()
    assert len(scored_pdf) == data.size(VAL, TEST)
    assert probs.min() >= 0
    assert probs.sum(axis=1) == pytest.approx(1)
    assert scored_pdf.prediction.tolist() == [
        CLASSES[class_index] for class_index in probs.argmax(axis=1)
    ]
    assert brute_force.macro_f1(scored_pdf[TARGET], scored_pdf.prediction) > 0.8

    rescored_df = Classifier.load(spark, f"{tmp_path}/model").predict(
        data.rows(VAL, TEST)
    )
    np.testing.assert_array_equal(probabilities(rescored_df), probabilities(scored_df))


def test_binary_classifier_detects_long_services(spark, odd_source, data):
    scored_pdf = single_models.train_binary_substitution(spark, odd_source).toPandas()
    assert (
        scored_pdf.target.sum()
        == data.rows(VAL, TEST).where(f"{TARGET} = '{POSSIBLE}'").count()
    )
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    assert brute_force.roc_auc(scored_pdf.target, scored_pdf.probability) > 0.9
    assert scored_pdf.prediction[scored_pdf.target == 1].mean() > 0.8


def test_forest_feature_importance_ranks_duration_first(spark, odd_source, sample):
    ranking = single_models.forest_feature_importance(spark, odd_source).toPandas()
    assert ranking.feature[0] == "duree_minutes"
    assert sorted(ranking.feature) == sorted(sample.preparation.encoded_names)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)


def test_flattened_trees_match_spark_ml_probabilities(spark, sample):
    train_df = forest.training_rows(sample)
    model = RandomForestClassifier(numTrees=7, maxDepth=8, weightCol="weight").fit(
        train_df
    )
    columns = (vector_to_array(name) for name in ("features", "probability"))
    inputs, expected = map(
        np.array, zip(*model.transform(train_df).select(*columns).collect())
    )
    trees = forest.voting_trees(spark, model, min_split=2)
    assert trees.total(inputs.astype(np.uint8)) / 7 == pytest.approx(expected)


def test_nodes_smaller_than_min_split_are_not_split(spark, sample):
    train_df = forest.training_rows(sample)
    inputs = np.array(
        [row.features.toArray() for row in train_df.collect()], dtype=np.uint8
    )
    model = RandomForestClassifier(numTrees=1, bootstrap=False, maxDepth=30).fit(
        train_df
    )
    unpruned, pruned = (
        forest.voting_trees(spark, model, min_split) for min_split in (2, 25)
    )

    def get_split_node_sizes(trees):
        sizes = np.bincount(trees.descend(inputs)[0], minlength=len(trees.feature))
        for node in np.flatnonzero(trees.feature >= 0)[::-1]:
            sizes[node] = sizes[trees.children[node]].sum()
        return sorted(sizes[trees.feature >= 0])

    assert min(get_split_node_sizes(unpruned)) < 25
    assert get_split_node_sizes(pruned) == [
        size for size in get_split_node_sizes(unpruned) if size >= 25
    ]


def test_forest_is_independent_of_row_order(data, sample):
    shuffled_sample = build_full_sample(data.rows(TRAIN).repartition(5))
    trees, shuffled_trees = (
        FOREST.fit(s, SMALL_FOREST).scorer.trees for s in (sample, shuffled_sample)
    )
    for left, right in zip(trees, shuffled_trees, strict=True):
        np.testing.assert_array_equal(left, right)


def test_forest_training_rows_fully_expand_large_cells(data):
    duplicated_df = (
        data.rows(TRAIN).limit(5).selectExpr("*", "explode(sequence(1, 2500))")
    )
    train_df = forest.training_rows(build_full_sample(duplicated_df))
    assert train_df.selectExpr("count(*)", "sum(weight)").first() == (
        12_500,
        pytest.approx(12_500),
    )


def test_logs_when_unlimited_depth_tree_hits_depth_cap(sample, monkeypatch, caplog):
    monkeypatch.setattr(forest, "_DEEPEST", 3)
    FOREST.fit(sample, {**SMALL_FOREST, "max_depth": forest.UNLIMITED_DEPTH})
    assert "limit of 3" in caplog.text


def test_forest_exceeding_max_nodes_raises(sample, monkeypatch):
    monkeypatch.setattr(ensembles, "MAX_NODES", 20)
    with pytest.raises(ModelError, match="exceed 20 nodes"):
        FOREST.fit(sample, SMALL_FOREST)


def test_max_bins_is_configurable(data, sample):
    assert (
        sample.grid.most_bins,
        build_full_sample(data.rows(TRAIN), 4).grid.most_bins,
    ) == (32, 4)


def test_all_models_handle_single_class_and_null_features(spark, data):
    rows = [(None, None, 0, 0.0, None, "FR", POSSIBLE, TRAIN)] * 4
    degenerate_sample = build_full_sample(
        literal_table(spark, rows, TRAINING_INPUT_SCHEMA)
    )
    for model in map_concurrently(
        spark, lambda c: c.fit(degenerate_sample, c.settings()[0]), QUICK_SEARCH
    ):
        assert (probabilities(model.predict(data.rows(VAL))) == [0, 0, 1]).all()


def test_preprocessor_save_load_round_trip(spark, odd_source, data, tmp_path):
    fit_preprocessor(spark, odd_source, str(tmp_path))
    assert Preparation.load(spark, str(tmp_path)) == fit_preparation(data.rows(TRAIN))


@pytest.mark.parametrize(
    ("is_dropped", "complaint"),
    [
        (lambda row: row[SPLIT] == VAL, "empty splits: val"),
        (
            lambda row: (row[SPLIT], row[TARGET]) == (TRAIN, POSSIBLE),
            f"unseen.*: {POSSIBLE}",
        ),
    ],
)
def test_training_rejects_unusable_data(spark, tmp_path, is_dropped, complaint):
    rows = [row for row in training_rows(200) if not is_dropped(row)]
    with pytest.raises(UnusableDataError, match=complaint):
        single_models.train_logistic_regression(
            spark, write_source(tmp_path, training_set=rows)
        )
