"""Random forest training, using Spark ML on individual rows or cell counts when cells are dense."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import islice, product

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.learning.counted_forest import build_cell_blocks, grow_counted
from trackside.learning.ensembles import (
    binned_vector,
    cell_counts,
    flatten,
    repartition_deterministically,
)
from trackside.learning.preparation import COUNT_COLUMN
from trackside.learning.samples import TrainingSample
from trackside.learning.trees import Trees, TreeScorer
from trackside.session import map_concurrently
from trackside.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Sentinel `max_depth` value that selects the maximum depth Spark ML supports.
UNLIMITED_DEPTH = 0
_DEEPEST = 30

# Trees are independent, so a forest is trained as concurrent subforests. This overlaps the idle
# time between tree levels and limits the number of bootstrap counts stored per row.
_TREES_PER_SUBFOREST = 100

# Large cells are distributed across tasks in chunks of this many rows.
_ROWS_PER_RUN = 1_000

# Minimum average rows per cell at which bootstrap counts are sampled per cell instead of per row.
_DENSE_CELL_MIN_ROWS = 8


class _SubforestModel(RandomForestClassificationModel):
    """A forest model without per-tree Python wrappers, which take longer to create than the fit."""

    trees = None


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> _SubforestModel:
        return _SubforestModel(java_model)


def fit_forests(
    samples: Sequence[TrainingSample], settings: Sequence[Mapping]
) -> list[TreeScorer]:
    """Fit a forest for each hyperparameter setting and sample, ordered by setting, then sample.

    Each setting contains `n_trees`, `max_depth`, `min_split` (minimum rows to split a node) and
    `min_leaf` (minimum rows per leaf).
    """
    spark = samples[0].rows.sparkSession
    inputs = zip(
        samples, map_concurrently(spark, _make_subforest_trainer, samples), strict=True
    )
    fits = list(product(settings, inputs))
    subforest_args = [
        (trainer, params, first_tree)
        for params, (_, trainer) in fits
        for first_tree in _subforest_offsets(params)
    ]
    fitted = iter(
        map_concurrently(spark, lambda args: _fit_subforest(*args), subforest_args)
    )
    forests = []
    for params, (sample, _) in fits:
        subforests = list(islice(fitted, len(_subforest_offsets(params))))
        forests.append(TreeScorer(Trees.joined(subforests), sample.grid, boosted=False))
    return forests


def _subforest_offsets(params: Mapping) -> range:
    return range(0, params["n_trees"], _TREES_PER_SUBFOREST)


def training_rows(
    sample: TrainingSample, cells_df: DataFrame | None = None
) -> DataFrame:
    """Explode cell counts into rows so that the bootstrap samples duplicates independently."""
    chunks_df = (cell_counts(sample) if cells_df is None else cells_df).selectExpr(
        "*", f"explode(sequence(0, {COUNT_COLUMN} - 1, {_ROWS_PER_RUN})) as skipped"
    )
    chunk_size = F.least(
        F.col(COUNT_COLUMN) - F.col("skipped"), F.lit(_ROWS_PER_RUN)
    ).cast("int")
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(sample.class_names)}
    }
    return checkpoint(
        repartition_deterministically(
            chunks_df, sample.n_rows, "cell", "label", "skipped"
        ).select(
            binned_vector(sample),
            F.col("label").cast("double").alias("label", metadata=label_metadata),
            F.explode(F.array_repeat("row_weight", chunk_size)).alias("weight"),
        )
    )


def _make_subforest_trainer(
    sample: TrainingSample,
) -> Callable[..., tuple[Trees, np.ndarray]]:
    """Return a subforest trainer that uses cell counts if cells are dense, and rows otherwise."""
    cells_df = cell_counts(sample)
    n_cells = cells_df.count()
    if sample.n_rows < _DENSE_CELL_MIN_ROWS * n_cells:
        return partial(_fit_from_rows, sample, training_rows(sample, cells_df))
    return partial(
        grow_counted, sample, build_cell_blocks(sample, cells_df, n_cells), n_cells
    )


def _fit_subforest(trainer: Callable, params: Mapping, first_tree: int) -> Trees:
    tree_ids = range(
        first_tree, min(first_tree + _TREES_PER_SUBFOREST, params["n_trees"])
    )
    depth = params["max_depth"] or _DEEPEST
    share = len(tree_ids) / params["n_trees"]
    trees = _to_voting_trees(
        *trainer(tree_ids, depth, params["min_leaf"], share), params["min_split"]
    )
    if params["max_depth"] == UNLIMITED_DEPTH and trees.depth() == _DEEPEST:
        log.warning(
            "A tree of unlimited depth was stopped at Spark ML's limit of %d", _DEEPEST
        )
    return trees


def _fit_from_rows(
    sample: TrainingSample,
    rows: DataFrame,
    numbers: range,
    max_depth: int,
    min_leaf: int,
    share: float,
) -> tuple[Trees, np.ndarray]:
    model = _SubforestClassifier(
        numTrees=len(numbers),
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        maxBins=sample.grid.most_bins,
        weightCol="weight",
        # Cache each row's node ID to avoid sending the trees to the executors at every level.
        cacheNodeIds=True,
        checkpointInterval=-1,
        seed=SEED + numbers.start,
    ).fit(rows)
    return flatten(rows.sparkSession, model, _with_totals, share)


def voting_trees(
    spark: SparkSession, model: RandomForestClassificationModel, min_split: int
) -> Trees:
    """Extract a Spark ML forest's trees, with class probabilities as node values."""
    return _to_voting_trees(*flatten(spark, model, _with_totals), min_split)


def _with_totals(class_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return class_weights, class_weights.sum(axis=1)


def _to_voting_trees(trees: Trees, n_rows: np.ndarray, min_split: int) -> Trees:
    """Normalise class weights to probabilities and prune splits with fewer than `min_split` rows.

    Spark ML has no minimum size for splitting a node. Pruning after training is equivalent,
    because a split never depends on its descendants.
    """
    # A tree with an empty bootstrap sample predicts a uniform class distribution.
    votes = np.where(trees.value.any(axis=1, keepdims=True), trees.value, 1.0)
    probabilities = votes / votes.sum(axis=1, keepdims=True)
    return trees._replace(value=probabilities).pruned(n_rows >= min_split)
