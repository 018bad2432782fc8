"""Rows represented as weighted low-dimensional points, the input to all clustering."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.functions.hashes import hash_to_fraction
from trackside.functions.literals import sql_double
from trackside.learning.sums import sum_over_batches
from trackside.sources.scratch import checkpoint

_POINTS_PER_TASK = 50_000

# A `total` pass compares each point with thousands of others, so much smaller partitions pay off.
_MIN_POINTS_PER_TASK = 5_000


class PointCloud:
    """The distinct points of a DataFrame, each weighted by its row count.

    Timetables repeat the same durations and departure times, so there are far fewer points than
    rows, and a value shared by a third of the rows is deduplicated to a single point.
    """

    def __init__(self, rows: DataFrame, coordinates: Sequence[str]):
        self.coordinates = list(coordinates)
        double_columns = (
            F.col(name).cast("double").alias(name) for name in coordinates
        )
        points_df = checkpoint(
            rows.groupBy(*double_columns).agg(F.count("*").alias("weight"))
        )
        weight = F.col("weight")
        self.n_distinct, self.n_rows, sums, sum_of_squares = points_df.agg(
            F.count("*"),
            F.coalesce(F.sum(weight), F.lit(0)),
            F.array(*(F.sum(weight * F.col(name)) for name in coordinates)),
            F.sum(weight * squared_distance(coordinates, [0.0] * len(coordinates))),
        ).first()
        self.mean = np.array(sums, dtype=float) / max(1, self.n_rows)
        # Total variance: the mean squared distance of the rows from their mean.
        self.spread = (
            max(0.0, sum_of_squares / self.n_rows - self.mean @ self.mean)
            if sum_of_squares
            else 0.0
        )

        # Single precision keeps partitioning stable when a z-score differs in its last bits.
        partition_keys = [F.col(name).cast("float") for name in coordinates]
        n_partitions = max(1, math.ceil(self.n_distinct / _POINTS_PER_TASK))
        sorted_df = points_df.repartition(
            n_partitions, *partition_keys
        ).sortWithinPartitions(*coordinates)
        vector = array_to_vector(F.array(*coordinates))
        self.points = checkpoint(sorted_df.withColumn("features", vector))

    def total(
        self,
        statistic: Callable[[np.ndarray, np.ndarray], np.ndarray],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Sum `statistic(points, weights)` over the whole cloud in one pass."""
        points_df = self.points.drop("features")
        n_cores = points_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(n_cores, self.n_distinct // _MIN_POINTS_PER_TASK)
        if n_partitions * _POINTS_PER_TASK > self.n_distinct:
            points_df = points_df.repartition(n_partitions, *self.coordinates)
        return sum_over_batches(
            points_df, lambda batch: statistic(*_unpack(batch)), shape
        )

    def sample(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample up to roughly `size` points, reweighted so that weighted sums are unbiased.

        The inclusion probability grows with a point's row count and distance from the mean, as in
        the lightweight coresets of Bachem, Lucic and Krause (2018), so that neither high-weight
        points nor rare outliers are missed. A cloud of at most `size` points is returned in full.
        """
        probability = F.lit(1.0)
        if self.n_distinct > size:
            row_fraction = F.col("weight") / self.n_rows
            relative_sq_distance = squared_distance(self.coordinates, self.mean) / (
                self.spread or 1.0
            )
            importance = (
                0.6 * row_fraction
                + 0.3 * row_fraction * relative_sq_distance
                + 0.1 / self.n_distinct
            )
            probability = F.least(probability, size * importance)
        # Single precision keeps the sample stable when a z-score differs in its last bits.
        hash_keys = (F.col(name).cast("float") for name in self.coordinates)
        hash_fraction = hash_to_fraction(F.xxhash64(F.lit(SEED), *hash_keys))
        sampled_df = self.points.filter(hash_fraction <= probability).withColumn(
            "weight", F.col("weight") / probability
        )
        points, weights = _unpack(sampled_df.drop("features").toArrow())
        order = np.lexsort(points.T)
        return np.asfortranarray(points[order]), weights[order]


def _unpack(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    *coordinates, weights = (column.to_numpy() for column in batch.columns)
    return np.transpose(coordinates), weights.astype(float)


def squared_distance(coordinates: Sequence[str], centre: Sequence[float]) -> Column:
    """Build a column expression for the squared Euclidean distance from a fixed point."""
    diffs = [
        f"({name} - {sql_double(value)})"
        for name, value in zip(coordinates, centre, strict=True)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances with one row per centroid and one column per point."""
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T, strict=True)
    )


def nearest_centroid(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance to it."""
    point_coords = np.ascontiguousarray(points.T)
    nearest = np.zeros(len(points), int)
    min_sq_distances = np.full(len(points), np.inf)
    for index, centre in enumerate(centres):
        sq_distances = np.square(point_coords - centre[:, None]).sum(axis=0)
        nearest = np.maximum(nearest, index * (sq_distances < min_sq_distances))
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    return nearest, min_sq_distances


def assign_clusters(
    rows: DataFrame, coordinates: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `family`, the index of the nearest centroid (lowest on ties), and `centre_distance`."""
    sq_distances = F.array(
        *(squared_distance(coordinates, centre) for centre in centres)
    )
    min_sq_distance = F.array_min("_squared")
    cluster_columns = {
        "family": (F.array_position("_squared", min_sq_distance) - 1).cast("int"),
        "centre_distance": F.sqrt(min_sq_distance),
    }
    distances_df = rows.withColumn("_squared", sq_distances.cast("array<double>"))
    return distances_df.withColumns(cluster_columns).drop("_squared")
