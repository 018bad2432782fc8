"""Two-stage hierarchical clustering: k-means micro-clusters merged by Ward linkage.

Agglomerative clustering of individual points would require all pairwise distances. Instead,
micro-clusters summarise the points, and merging uses only their centroids and sizes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.learning.kmeans import fit_kmeans
from trackside.learning.points import PointCloud, nearest_centroid, squared_distances
from trackside.learning.sums import as_matrix

LEAVES_PER_CLUSTER = 12


class ClusterHierarchy(NamedTuple):
    """Micro-cluster centroids and their cluster labels at each cut, keyed by cluster count."""

    leaves: np.ndarray
    cuts: dict[int, list[int]]

    def with_families(self, df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
        """Add a `family_<count>` label column per cut, using each row's nearest micro-cluster."""
        centroids = self.leaves

        # Use a UDF: this many distance expressions generate a method too large for the JVM to
        # compile.
        @F.arrow_udf("bigint")
        def nearest_leaf(points: pa.Array) -> pa.Array:
            return pa.array(nearest_centroid(as_matrix(points), centroids)[0])

        label_columns = {
            f"family_{count}": F.lit(labels).cast("array<int>")[
                F.col("_leaf").cast("int")
            ]
            for count, labels in self.cuts.items()
        }
        assigned_df = df.withColumn("_leaf", nearest_leaf(F.array(*coordinates)))
        return assigned_df.withColumns(label_columns).drop("_leaf")


def fit_hierarchy(cloud: PointCloud, cluster_counts: Sequence[int]) -> ClusterHierarchy:
    """Fit nested clusters for each count, capped at one cluster per distinct point."""
    n_leaves = min(LEAVES_PER_CLUSTER * max(cluster_counts), cloud.n_distinct)
    if n_leaves == 0:
        return ClusterHierarchy(
            np.empty((0, len(cloud.coordinates))), {n: [] for n in cluster_counts}
        )
    centroids, sizes, _ = fit_kmeans(cloud, [n_leaves])[n_leaves]
    labels = np.arange(n_leaves)
    cuts = {}
    for n_clusters in sorted(cluster_counts, reverse=True):
        while labels.max() >= n_clusters:
            labels = _merge_closest(centroids, sizes, labels)
        cuts[n_clusters] = labels.tolist()
    return ClusterHierarchy(centroids, dict(sorted(cuts.items())))


def _merge_closest(
    centroids: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Merge the two clusters whose union least increases the within-cluster sum of squares."""
    weight = np.bincount(labels, sizes)
    means = np.column_stack(
        [np.bincount(labels, sizes * axis) / weight for axis in centroids.T]
    )
    merge_costs = squared_distances(means, means) / np.add.outer(1 / weight, 1 / weight)
    np.fill_diagonal(merge_costs, np.inf)
    target, source = sorted(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
    return np.where(labels == source, target, labels - (labels > source))
