"""Brute-force reference implementations of the clustering operators, for in-memory data."""

import numpy as np
import pandas as pd
import pytest

from pinwatch.operators.features import Z_SCORES

FEATURES = list(Z_SCORES.values())


def squared_distances(points, other_points):
    return ((np.asarray(points)[:, None] - np.asarray(other_points)) ** 2).sum(axis=2)


def z_scores(
    features: pd.DataFrame, train_features: pd.DataFrame | None = None
) -> pd.DataFrame:
    train_df = (features if train_features is None else train_features)[FEATURES]
    stddevs = train_df.std(ddof=0).where(train_df.nunique() > 1)
    return ((features[FEATURES] - train_df.mean()) / stddevs).fillna(0)


def compute_inertia(points, labels) -> float:
    points = pd.DataFrame(np.asarray(points))
    return (
        ((points - points.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def find_best_inertia(points, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia Lloyd's algorithm reaches over `n_init` random initializations."""
    points, rng, inertias = np.asarray(points), np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def assign_nearest_centroid(
    points: pd.DataFrame, train_points: pd.DataFrame, labels: pd.Series
):
    """Return the label of each point's nearest centroid, with centroids from `train_points`."""
    centroids = train_points.groupby(labels).mean()
    return centroids.index[squared_distances(points, centroids).argmin(axis=1)]


def assert_categories_match_scores(assignments: pd.DataFrame) -> None:
    means = assignments.groupby("category")[
        ["total_txn", "identity_churn", "bio_distress"]
    ].mean()
    for score, category in (
        ("total_txn", "STABLE: Mega-Hub"),
        ("identity_churn", "PRIORITY: Migration Hotspot"),
        ("bio_distress", "HIGH-RISK: Desynchronized Hub"),
    ):
        assert means.loc[category, score] == pytest.approx(means[score].max())
        means = means.drop(category)
    assert list(means.index) == ["Review: Silent Node"]
