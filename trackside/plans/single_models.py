"""Train a single classifier with fixed hyperparameters and score the held-out rows.

Each training job uses balanced class weights and saves the model, including its preprocessor and
class labels, as `model` in the output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import SPLIT, TARGET, TEST, TRAIN, VAL
from trackside.functions.geography import replaces_flights
from trackside.learning.candidates import (
    DEPTHWISE,
    FOREST,
    LEAFWISE,
    LOGISTIC,
    Candidate,
    Hyperparameters,
)
from trackside.learning.classifier import PREDICTION_COLUMNS, Classifier
from trackside.learning.samples import build_full_sample
from trackside.plans.training_data import TrainingData
from trackside.sources.scratch import new_run_dir

# Default hyperparameters for each classifier, used when no search is run.
LOGISTIC_PARAMS = {"c": 1.0}
FOREST_PARAMS = {"n_trees": 300, "max_depth": 10, "min_split": 2, "min_leaf": 1}
DEPTHWISE_PARAMS = {"n_rounds": 200, "learning_rate": 0.1, "tree_size": 3}
LEAFWISE_PARAMS = {"n_rounds": 200, "learning_rate": 0.1, "tree_size": 15}


def _fit_and_save(
    data: TrainingData,
    candidate: Candidate,
    params: Hyperparameters,
    output: str | None,
) -> Classifier:
    train_df = data.rows(TRAIN)
    spark = train_df.sparkSession
    model = candidate.fit(build_full_sample(train_df, candidate.n_bins), params)
    model.save(spark, f"{output or new_run_dir(spark, candidate.name)}/model")
    return model


def train_and_score(
    spark: SparkSession,
    source: str,
    candidate: Candidate,
    params: Hyperparameters,
    output: str | None,
) -> DataFrame:
    """Fit and save a model, then return held-out rows with label, prediction and probabilities."""
    data = TrainingData.read(spark, source).require_trainable()
    scored_df = _fit_and_save(data, candidate, params, output).predict(
        data.rows(VAL, TEST)
    )
    return scored_df.select(*data.identifiers, SPLIT, TARGET, *PREDICTION_COLUMNS)


def train_logistic_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a multinomial logistic regression and score the held-out rows."""
    return train_and_score(spark, source, LOGISTIC, LOGISTIC_PARAMS, output)


def train_random_forest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest and score the held-out rows."""
    return train_and_score(spark, source, FOREST, FOREST_PARAMS, output)


def train_boosted_depthwise(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit boosted trees limited by depth and score the held-out rows."""
    return train_and_score(spark, source, DEPTHWISE, DEPTHWISE_PARAMS, output)


def train_boosted_leafwise(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit boosted trees limited by leaf count and score the held-out rows."""
    return train_and_score(spark, source, LEAFWISE, LEAFWISE_PARAMS, output)


def train_binary_substitution(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a binary model of whether a service can replace a flight and score the held-out rows."""
    data = TrainingData.read(
        spark, source, target=replaces_flights(TARGET).cast("string")
    )
    model = _fit_and_save(data, LOGISTIC, LOGISTIC_PARAMS, output)
    return model.with_probabilities(data.rows(VAL, TEST), {"1": "probability"}).select(
        *data.identifiers,
        SPLIT,
        F.col(TARGET).cast("int").alias("target"),
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def forest_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the encoded features by a random forest's normalized impurity-based importance."""
    train_df = TrainingData.read(spark, source).rows(TRAIN)
    return FOREST.fit(build_full_sample(train_df), FOREST_PARAMS).top_features(spark)
