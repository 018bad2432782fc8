"""Brute-force, in-memory reference implementations used to verify the distributed ones."""

import numpy as np
import pandas as pd

from trackside.domain import CATEGORICAL_FEATURES, CLASSES, NUMERIC_FEATURES, TARGET


def encode(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Impute, scale and one-hot encode `df` using statistics from the training set."""
    columns = []
    for name in NUMERIC_FEATURES:
        median = train[name].median()
        imputed = train[name].fillna(median)
        columns.append(
            (df[name].fillna(median) - imputed.mean()) / (imputed.std(ddof=0) or 1)
        )
    for name in CATEGORICAL_FEATURES:
        imputed = df[name].fillna(train[name].mode()[0])
        columns += [imputed == level for level in sorted(train[name].dropna().unique())]
    return np.column_stack(columns).astype(float)


def balanced_weights(labels: pd.Series) -> pd.Series:
    return len(labels) / labels.nunique() / labels.map(labels.value_counts())


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_probabilities(
    train: pd.DataFrame,
    test: pd.DataFrame,
    c: float = 1.0,
    weights: pd.Series | None = None,
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method and return test probabilities."""
    x, x_test = (
        np.column_stack([encode(train, df), np.ones(len(df))]) for df in (train, test)
    )
    y = np.column_stack([train[TARGET] == name for name in CLASSES])
    w = c * (balanced_weights(train[TARGET]) if weights is None else weights).to_numpy()
    penalty = np.tile([*[1.0] * (x.shape[1] - 1), 1e-9], 3)
    beta = np.zeros((3, x.shape[1]))
    for _ in range(30):
        p = softmax(x @ beta.T)
        gradient = (((p - y) * w[:, None]).T @ x).ravel() + penalty * beta.ravel()
        hessian = np.block(
            [
                [x.T * (w * p[:, i] * ((i == j) - p[:, j])) @ x for j in range(3)]
                for i in range(3)
            ]
        )
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        beta -= step.reshape(beta.shape) / max(1.0, np.abs(step).max() / 2)
    assert np.abs(gradient).max() < 1e-4
    return softmax(x_test @ beta.T)


def macro_f1(actual: pd.Series, predicted: pd.Series) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    class_masks = [
        (actual == label, predicted == label) for label in {*actual, *predicted}
    ]
    return float(
        np.mean([2 * (a & p).sum() / (a.sum() + p.sum()) for a, p in class_masks])
    )


def roc_auc(is_positive: pd.Series, scores: pd.Series) -> float | None:
    is_positive = np.asarray(is_positive, dtype=bool)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
    return float(pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_cost(points: np.ndarray, k: int, starts: int = 40) -> float:
    """Return the lowest k-means cost over `starts` independent runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(starts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(25):
            centroids = cluster_centroids(points, nearest_centroid(points, centroids))
        costs.append(kmeans_cost(points, nearest_centroid(points, centroids)))
    return min(costs)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels, strict=True):
        dist_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        within = dist_sums[label] / max(1, sizes[label] - 1)
        between = min(
            dist_sums[c] / sizes[c] for c in np.flatnonzero(sizes) if c != label
        )
        scores.append(
            (between - within) / max(within, between) if sizes[label] > 1 else 0.0
        )
    return float(np.mean(scores))
