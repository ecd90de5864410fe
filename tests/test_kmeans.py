"""Tests for k-means on synthetic clusters and edge cases."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from pinwatch.errors import TooFewPointsError
from pinwatch.operators import kmeans, side_table
from tests.builders import frame, tuples
from tests.clustering import assign_nearest_centroid, compute_inertia

FEATURE_COLUMNS = ["x", "y"]
CORNERS = np.array([[-2.0, -2.0], [-2.0, 2.0], [2.0, -2.0], [2.0, 2.0]])


def make_points_df(spark, **groups):
    area_points = [(area, point) for area, points in groups.items() for point in points]
    rows = [
        (area, key, *map(float, point)) for key, (area, point) in enumerate(area_points)
    ]
    return frame(spark, "area string, pincode bigint, x double, y double", rows)


def fitted(points_df, k=4, by=()):
    models = kmeans.fit_kmeans(
        points_df, FEATURE_COLUMNS, [k], seed=42, starts=10, by=by
    )
    assigned_df = kmeans.assign_nearest_centre(
        models.onto(points_df, by), FEATURE_COLUMNS, k
    )
    return (
        assigned_df.select(*points_df.columns, "cluster").orderBy("pincode").toPandas()
    )


def test_recovers_true_clusters_regardless_of_row_order(spark):
    true_labels = np.repeat(range(4), [2000, 300, 300, 15])
    noise = np.random.default_rng(5).normal(0, 0.1, (len(true_labels), 2))
    points_df = make_points_df(spark, all=CORNERS[true_labels] + noise)
    clusters = fitted(points_df).cluster
    assert len(set(zip(true_labels, clusters))) == clusters.nunique() == 4
    assert fitted(points_df.repartition(3)).cluster.equals(clusters)


def test_large_fit_converges_reproducibly_with_cost_close_to_mllib(spark):
    points_df = make_points_df(
        spark, all=np.random.default_rng(6).exponential(size=(25_000, 2)) - 1
    )
    result = fitted(points_df)
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(points_df)
    mllib_cost = KMeans(k=4, seed=1).fit(features_df).summary.trainingCost
    assert compute_inertia(result[FEATURE_COLUMNS], result.cluster) <= 1.05 * mllib_cost
    assert (
        assign_nearest_centroid(
            result[FEATURE_COLUMNS], result[FEATURE_COLUMNS], result.cluster
        )
        == result.cluster
    ).mean() >= 0.99
    repartitioned_result = fitted(points_df.repartition(5))
    assert len(set(zip(result.cluster, repartitioned_result.cluster))) == 4


def test_logs_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    result = fitted(
        make_points_df(spark, all=np.random.default_rng(6).normal(size=(200, 2)))
    )
    assert result.cluster.nunique() == 4 and "still moving" in caplog.text


def test_rare_points_get_own_clusters_among_many_duplicates(spark):
    points_df = make_points_df(
        spark, all=[(1, 1)] * 5000 + [(0, 0), (0, 0.1), (0.1, 0)]
    )
    assert sorted(fitted(points_df).cluster.value_counts()) == [1, 1, 1, 5000]


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_fits_per_group_and_skips_groups_with_too_few_distinct_points(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(side_table, "BROADCAST_ROWS", broadcast_rows)
    large_group = np.repeat(CORNERS, 200, axis=0) + np.random.default_rng(7).normal(
        0, 0.3, (800, 2)
    )
    points_df = make_points_df(
        spark, large=large_group, just_enough=CORNERS, too_alike=[*CORNERS[:3]] * 5
    )
    sizes = fitted(points_df, by=["area"]).groupby(["area", "cluster"]).size()
    assert sizes.groupby("area").agg(list).to_dict() == {
        "just_enough": [1] * 4,
        "large": [200] * 4,
    }


def test_farthest_first_breaks_ties_by_key_and_by_cluster_number(spark):
    points_df = make_points_df(spark, all=[(0, 0), (4, 0), (-4, 0), (2, 0)])
    clustered_df = kmeans.farthest_first_kmeans(
        points_df, FEATURE_COLUMNS, k=3, passes=0
    )
    assert tuples(clustered_df, "pincode", "cluster") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_farthest_first_requires_k_distinct_points(spark):
    with pytest.raises(TooFewPointsError):
        kmeans.farthest_first_kmeans(
            make_points_df(spark, all=[*CORNERS[:3]] * 2), FEATURE_COLUMNS, 4, 20
        )
