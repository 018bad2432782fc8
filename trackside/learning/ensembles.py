"""Spark ML input preparation and model extraction shared by forests and boosted trees."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import ModelError
from trackside.functions.literals import doubles
from trackside.learning.grid import BIN_COLUMNS
from trackside.learning.samples import TrainingSample
from trackside.learning.sums import as_matrix
from trackside.learning.trees import MAX_NODES, Trees
from trackside.sources.scratch import temporary_path

_MAX_ROWS_PER_TASK = 1_000_000

# The subset of fields read from the node table of a saved Spark ML ensemble.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


def cell_counts(sample: TrainingSample) -> DataFrame:
    """Return the row count (`COUNT_COLUMN`) and `row_weight` for each cell and class."""
    return sample.cells().withColumn(
        "row_weight", doubles(sample.class_weights)[F.col("label")]
    )


def binned_vector(sample: TrainingSample) -> Column:
    return sample.preparation.vector(list(BIN_COLUMNS.values())).alias("features")


def repartition_deterministically(
    rows: DataFrame, n_rows: int, *keys: str
) -> DataFrame:
    """Repartition and sort by `keys` so that partitioning and order depend only on the data.

    Each tree level runs a Spark job, so small inputs use few partitions, while large inputs fill
    each partition to about `_MAX_ROWS_PER_TASK` rows.
    """
    n_partitions = math.ceil(max(math.sqrt(n_rows) / 100, n_rows / _MAX_ROWS_PER_TASK))
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def get_node_limit(share_of_model: float) -> int:
    return int(share_of_model * MAX_NODES)


def check_node_limit(n_nodes: int, share_of_model: float) -> None:
    if n_nodes > get_node_limit(share_of_model):
        raise ModelError(
            f"the model would exceed {MAX_NODES} nodes; use fewer or shallower trees"
        )


def flatten(
    spark: SparkSession,
    model: GBTClassificationModel | RandomForestClassificationModel,
    read_statistics: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    share_of_model: float = 1.0,
) -> tuple[Trees, np.ndarray]:
    """Convert a Spark ML ensemble to `Trees` and per-node row counts.

    The model is saved and read back because only its saved form exposes the nodes.
    `read_statistics` maps impurity statistics to node values and weights. Raises `ModelError`
    before collecting any nodes if the model exceeds its share of `MAX_NODES`.
    """
    check_node_limit(model.totalNumNodes, share_of_model)
    path = temporary_path(spark)
    model.save(path)
    nodes: pa.Table = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(
            "treeID",
            "nodeData.*",
            "nodeData.split.featureIndex",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) as threshold",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )

    def get_column(name: str) -> np.ndarray:
        return nodes[name].to_numpy()

    root_idx = np.arange(len(nodes)) - get_column("id")
    values, weights = read_statistics(as_matrix(nodes["impurityStats"]))
    trees = Trees(
        roots=np.unique(root_idx),
        feature=get_column("featureIndex"),
        threshold=get_column("threshold").astype(np.uint8),
        children=np.column_stack([get_column("leftChild"), get_column("rightChild")])
        + root_idx[:, None],
        value=values,
        gain=get_column("gain").clip(min=0) * weights,
    )
    return trees, get_column("rawCount")
