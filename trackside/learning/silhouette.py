"""Mean silhouette scores of clusterings, using Euclidean distance.

Spark ML's evaluator uses squared distances, which is a different metric. The exact score needs all
pairwise distances, so it is estimated: a bounded sample of probe points is scored exactly against
all points, in one pass that is linear in the number of points.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trackside.learning.points import PointCloud, nearest_centroid

# Silhouette scores vary by about 0.2, so this sample size gives a standard error of about 0.003.
N_PROBES = 5_000
_POINTS_PER_BATCH = 128


class SilhouetteResult(NamedTuple):
    """The number of non-empty clusters, and the mean silhouette score if there are at least two."""

    n_families: int
    silhouette: float | None


def silhouettes(
    cloud: PointCloud, clusterings: Sequence[np.ndarray]
) -> list[SilhouetteResult]:
    """Estimate the mean silhouette score for each set of centroids in one shared pass."""
    if cloud.n_rows == 0 or not clusterings:
        return [SilhouetteResult(0, None) for _ in clusterings]
    probes, probe_weights = cloud.sample(N_PROBES)
    end_offsets = np.cumsum([len(centres) for centres in clusterings])

    def sum_distances(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each cluster's size, then its summed distance to each probe, for all clusterings."""
        weighted_membership = (
            np.hstack([_membership_matrix(points, c) for c in clusterings])
            * weights[:, None]
        )
        sums = np.zeros((len(probes), end_offsets[-1]))
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch_slice = slice(start, start + _POINTS_PER_BATCH)
            sums += (
                _pairwise_distances(probes, points[batch_slice])
                @ weighted_membership[batch_slice]
            )
        return np.vstack([weighted_membership.sum(axis=0), sums])

    totals = np.hsplit(
        cloud.total(sum_distances, (1 + len(probes), end_offsets[-1])), end_offsets[:-1]
    )
    return [
        _compute_silhouette(
            total[0], total[1:], _membership_matrix(probes, centres), probe_weights
        )
        for total, centres in zip(totals, clusterings, strict=True)
    ]


def _membership_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return nearest_centroid(points, centres)[0][:, None] == np.arange(len(centres))


def _pairwise_distances(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute |p - x| for all pairs, using |p|^2 - 2 dot(p, x) + |x|^2 as one matrix product."""
    left = np.column_stack([-2 * probes, (probes**2).sum(axis=1), np.ones(len(probes))])
    right = np.column_stack([points, np.ones(len(points)), (points**2).sum(axis=1)])
    sq_distances = left @ right.T
    return np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)


def _compute_silhouette(
    sizes: np.ndarray,
    distance_sums: np.ndarray,
    is_member: np.ndarray,
    weights: np.ndarray,
) -> SilhouetteResult:
    n_clusters = int(np.count_nonzero(sizes))
    if n_clusters < 2:
        return SilhouetteResult(n_clusters, None)
    n_other_members = is_member @ sizes - 1
    intra_distances = distance_sums[is_member] / np.maximum(n_other_members, 1)
    inter_distances = np.where(
        is_member | (sizes == 0), np.inf, distance_sums / np.maximum(sizes, 1)
    ).min(1)
    scores = np.where(
        n_other_members > 0,
        (inter_distances - intra_distances)
        / np.maximum(intra_distances, inter_distances),
        0.0,
    )
    return SilhouetteResult(n_clusters, float(np.average(scores, weights=weights)))
