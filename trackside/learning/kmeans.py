"""K-means with multiple initialisations, fitted concurrently by Spark ML on weighted points.

Each run is initialised from all distinct points and iterates until convergence.
"""

from collections.abc import Iterable, Sequence
from itertools import batched, product
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.errors import UnusableDataError
from trackside.functions.literals import doubles
from trackside.learning.points import PointCloud
from trackside.session import map_concurrently

N_INIT = 10

# A run has converged when no centroid moves by more than this fraction of the cloud's RMS radius.
TOLERANCE = 2e-3
_NO_LIMIT = 2**31 - 1

# The first k-means|| initialisation steps may select only a few outliers.
_INIT_STEPS = 3


class Clustering(NamedTuple):
    """Centroids, row count per cluster, and total within-cluster sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float


def fit_centroids(cloud: PointCloud, k: int) -> np.ndarray:
    """Return the best `k` centroids found, or fewer if the cloud has fewer distinct points."""
    k = min(k, cloud.n_distinct)
    return (
        fit_kmeans(cloud, [k])[k].centres
        if k
        else np.empty((0, len(cloud.coordinates)))
    )


def fit_kmeans(
    cloud: PointCloud, k_values: Iterable[int], n_init: int = N_INIT
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering of `n_init` runs for each k up to the distinct point count.

    No cluster is empty, and centroids are sorted ascending so cluster IDs are stable across reruns.
    """
    spark, k_values = cloud.points.sparkSession, sorted(
        k for k in k_values if k <= cloud.n_distinct
    )
    runs = product((k for k in k_values if k > 1), range(n_init))
    models = map_concurrently(spark, lambda run: run_start(cloud, *run), runs)
    clusterings = map_concurrently(
        spark,
        lambda k_models: _select_best_clustering(cloud, k_models),
        batched(models, n_init),
    )
    if 1 in k_values:
        single_cluster = Clustering(
            cloud.mean[None], np.array([cloud.n_rows]), cloud.n_rows * cloud.spread
        )
        clusterings.insert(0, single_cluster)
    return dict(zip(k_values, clusterings, strict=True))


def run_start(cloud: PointCloud, k: int, start: int) -> KMeansModel:
    kmeans = KMeans(
        k=k,
        weightCol="weight",
        initSteps=_INIT_STEPS,
        tol=TOLERANCE * cloud.spread**0.5,
        maxIter=_NO_LIMIT,
        seed=SEED + start,
    )
    model = kmeans.fit(cloud.points)
    if len(model.clusterCenters()) < k:
        # k-means|| can select fewer than k centroids; random sampling of distinct points cannot.
        model = kmeans.setInitMode("random").fit(cloud.points)
    return model


def _select_best_clustering(
    cloud: PointCloud, models: Sequence[KMeansModel]
) -> Clustering:
    # Compare costs in single precision so that summation order does not decide which run is best.
    for model in sorted(
        models, key=lambda model: np.float32(model.summary.trainingCost)
    ):
        centres, cluster_id = np.array(model.clusterCenters()), F.col("prediction")
        diffs = [
            F.col(name) - doubles(values)[cluster_id]
            for name, values in zip(cloud.coordinates, centres.T)
        ]
        cost_expr = F.sum(F.col("weight") * sum(diff * diff for diff in diffs))
        cluster_stats_df = (
            model.transform(cloud.points)
            .groupBy(cluster_id)
            .agg(F.sum("weight"), cost_expr)
        )
        _, sizes, cluster_costs = np.transpose(sorted(cluster_stats_df.collect()))
        if len(sizes) == len(centres):
            order = np.lexsort(centres.T[::-1].astype(np.float32))
            return Clustering(centres[order], sizes[order], float(cluster_costs.sum()))
    raise UnusableDataError("every start of k-means left a cluster empty")
