"""Gradient-boosted trees with log loss, limited by depth or leaf count.

Spark ML only supports binary boosting, so classes are trained one-vs-rest and the probabilities are
normalised. Boosting uses no row subsampling, so rows are aggregated by grid cell and class with
their weights summed. This produces the same trees as training on the individual rows.

Spark ML runs one job per level of every tree. When that would launch too many jobs, or the table
is large, all models are trained in shared jobs using the same algorithm instead.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.learning.ensembles import (
    binned_vector,
    cell_counts,
    flatten,
    repartition_deterministically,
)
from trackside.learning.joint_boosting import SeriesKey, boost_jointly
from trackside.learning.preparation import COUNT_COLUMN
from trackside.learning.samples import TrainingSample
from trackside.learning.trees import Trees, TreeScorer
from trackside.session import map_concurrently
from trackside.sources.scratch import checkpoint

# Use joint training when either the total tree levels or the row count reaches its threshold.
_JOINT_MIN_LEVELS = 2_500
_JOINT_MIN_ROWS = 100_000


class BoostingParams(NamedTuple):
    n_rounds: int
    learning_rate: float
    max_leaves: int

    @property
    def series(self) -> SeriesKey:
        """The (learning rate, depth) key. Settings with the same key reuse rounds from one fit."""
        return self.learning_rate, math.ceil(math.log2(self.max_leaves))


def fit_depthwise(
    samples: Sequence[TrainingSample], settings: Sequence[Mapping]
) -> list[TreeScorer]:
    """Call `fit_boosted` with `n_rounds`, `learning_rate` and `tree_size` (maximum depth)."""
    boosting_params = [
        BoostingParams(s["n_rounds"], s["learning_rate"], 2 ** s["tree_size"])
        for s in settings
    ]
    return fit_boosted(samples, boosting_params)


def fit_leafwise(
    samples: Sequence[TrainingSample], settings: Sequence[Mapping]
) -> list[TreeScorer]:
    """Call `fit_boosted` with `n_rounds`, `learning_rate` and `tree_size` (maximum leaf count).

    Spark ML only limits depth. Trees are grown just deep enough to allow that many leaves, and
    those that exceed the limit have their weakest splits pruned after fitting.
    """
    boosting_params = [
        BoostingParams(s["n_rounds"], s["learning_rate"], s["tree_size"])
        for s in settings
    ]
    return fit_boosted(samples, boosting_params)


def fit_boosted(
    samples: Sequence[TrainingSample], settings: Sequence[BoostingParams]
) -> list[TreeScorer]:
    """Fit every setting on every sample and return scorers ordered by setting, then sample."""
    max_rounds = {params.series: params.n_rounds for params in sorted(settings)}
    labels = [range(len(sample.class_names)) for sample in samples]
    n_levels = sum(map(len, labels)) * sum(
        n_rounds * depth for (_, depth), n_rounds in max_rounds.items()
    )
    use_joint_training = (
        n_levels >= _JOINT_MIN_LEVELS or samples[0].n_rows >= _JOINT_MIN_ROWS
    )
    fitted_trees = (boost_jointly if use_joint_training else boost_separately)(
        samples, max_rounds
    )
    scorers = []
    for params, (sample_idx, sample) in product(settings, enumerate(samples)):
        trees_by_class = [
            fitted_trees[params.series, sample_idx, label].first(params.n_rounds)
            for label in labels[sample_idx]
        ]
        trees = Trees.joined(trees_by_class).with_at_most(params.max_leaves)
        scorers.append(TreeScorer(trees, sample.grid, boosted=True))
    return scorers


def boost_separately(
    samples: Sequence[TrainingSample], n_rounds: Mapping[SeriesKey, int]
) -> dict[tuple[SeriesKey, int, int], Trees]:
    """Fit one Spark ML model per series, sample and class. The result matches `boost_jointly`."""
    spark = samples[0].rows.sparkSession
    cell_dfs = map_concurrently(spark, weighted_cells, samples)
    labels = [range(len(sample.class_names)) for sample in samples]
    model_keys = [
        (series, sample_idx, label)
        for series in n_rounds
        for sample_idx, sample_labels in enumerate(labels)
        for label in sample_labels
    ]

    def fit_trees(series: SeriesKey, sample_idx: int, label: int) -> Trees:
        model = fit_one_vs_rest_gbt(
            samples[sample_idx], cell_dfs[sample_idx], label, n_rounds[series], *series
        )
        return log_odds_trees(samples[sample_idx], model, label)

    return dict(
        zip(
            model_keys,
            map_concurrently(spark, lambda key: fit_trees(*key), model_keys),
            strict=True,
        )
    )


def weighted_cells(sample: TrainingSample) -> DataFrame:
    cells_df = cell_counts(sample)
    weight = (F.col(COUNT_COLUMN) * F.col("row_weight")).alias("weight")
    partitioned_df = repartition_deterministically(
        cells_df, cells_df.count(), "cell", "label"
    )
    return checkpoint(partitioned_df.select(binned_vector(sample), "label", weight))


def fit_one_vs_rest_gbt(
    sample: TrainingSample,
    cells_df: DataFrame,
    label: int,
    n_rounds: int,
    learning_rate: float,
    max_depth: int,
) -> GBTClassificationModel:
    return GBTClassifier(
        maxIter=n_rounds,
        stepSize=learning_rate,
        maxDepth=max_depth,
        maxBins=sample.grid.most_bins,
        weightCol="weight",
        seed=SEED,
    ).fit(cells_df.withColumn("label", (F.col("label") == label).cast("double")))


def log_odds_trees(
    sample: TrainingSample, model: GBTClassificationModel, label: int
) -> Trees:
    """Extract the model's trees, scaled so that their outputs sum to the log odds of `label`."""
    n_classes = len(sample.class_names)

    def compute_mean_residuals(node_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, residual_sums, _ = node_stats.T
        return np.outer(residual_sums / weights, np.arange(n_classes) == label), weights

    trees, _ = flatten(
        sample.rows.sparkSession, model, compute_mean_residuals, 1 / n_classes
    )
    # Spark ML's margin is half the log odds.
    scale_factors = 2 * np.array(model.treeWeights)[trees.tree_of_node()]
    return trees._replace(value=trees.value * scale_factors[:, None])
