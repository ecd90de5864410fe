"""Compare segmentation queries with brute-force results computed on the same features."""

import numpy as np
import pandas as pd
import pytest

from pinwatch.errors import TooFewPointsError
from pinwatch.operators import features, segment_checks, segments
from pinwatch.operators.features import SCALED_FEATURE_COLUMNS, SCORE_COLUMNS
from pinwatch.queries import detection, regions, segmentation, segmentation_sql
from pinwatch.queries.inputs_sql import WITH_PANEL
from tests import clustering
from tests.builders import frame, month, make_scored_panel, tuples
from tests.clustering import (
    find_best_inertia,
    assign_nearest_centroid,
    compute_inertia,
    z_scores,
)
from tests.compare import run_sql

ARCHETYPES = {
    "Review: Silent Node": {"bio_child": 100, "demo_child": 100, "enrol_infant": 150},
    "STABLE: Mega-Hub": {"bio_child": 4000, "demo_child": 4000},
    "PRIORITY: Migration Hotspot": {"bio_adult": 400, "demo_adult": 400},
    "HIGH-RISK: Desynchronized Hub": {"bio_child": 900, "bio_adult": 900},
}


def make_archetype_pincodes(spark, cluster_size=10):
    """Build features for `cluster_size` similar pincodes per archetype, in `ARCHETYPES` order."""
    base_counts = [
        counts for counts in ARCHETYPES.values() for _ in range(cluster_size)
    ]
    months = [
        month(n, enrol_adult=n % cluster_size, **counts)
        for n, counts in enumerate(base_counts)
    ]
    return features.pin_features(make_scored_panel(spark, months))


def collect_by_pincode(df):
    return df.toPandas().set_index("pincode").sort_index()


@pytest.fixture(scope="module")
def months(sample_dir):
    return run_sql(f"{WITH_PANEL} SELECT * FROM scored", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def in_scope(sample_dir):
    table = run_sql(segmentation_sql.PIN_FEATURES, sample_dir)
    return table.to_pandas().set_index("pincode").sort_index()


@pytest.fixture(scope="module")
def members(spark, sample_dir, in_scope):
    assignments = collect_by_pincode(segmentation.pin_segments(spark, sample_dir))
    assert assignments.index.equals(in_scope.index)
    return in_scope.join(assignments)


@pytest.fixture(scope="module")
def labelled(months, members):
    categories = months.pincode.map(members.category)
    return months.assign(category=categories.fillna(segments.LOW_ACTIVITY))


@pytest.fixture(scope="module")
def targets(months, members):
    counts = months[months.tier == "critical"].groupby("pincode").size()
    return counts[counts >= 2].to_frame("ghost_months").join(members.category)


def test_archetypes_get_expected_categories_and_cluster_ids(spark):
    assignments = collect_by_pincode(
        segments.fit_segments(make_archetype_pincodes(spark)).members
    )
    assert list(assignments.category) == list(np.repeat(list(ARCHETYPES), 10))
    assert list(assignments.cluster) == list(np.repeat(range(4), 10))


def test_custom_labels_determine_segment_count(spark):
    assignments_df = segments.fit_segments(
        make_archetype_pincodes(spark), labels=["a", "b"]
    ).members
    assert set(tuples(assignments_df, "cluster", "category")) == {(0, "a"), (1, "b")}


def test_segment_count_cannot_exceed_distinct_points(spark):
    panel_df = make_scored_panel(
        spark, [month(n, bio_adult=300 + n % 3) for n in range(9)]
    )
    with pytest.raises(TooFewPointsError):
        segments.segment_pincodes(panel_df)
    scaled_df = features.scaled_features(features.pin_features(panel_df))
    sweep_df = segment_checks.sweep_segment_counts(scaled_df)
    assert tuples(sweep_df, "k", "smallest_cluster") == [(2, 3), (3, 3)]


def test_constant_feature_scales_to_zero(spark):
    panel_df = make_scored_panel(
        spark, [month(n, bio_adult=300, enrol_adult=n) for n in range(7)]
    )
    points = collect_by_pincode(
        features.scaled_features(features.pin_features(panel_df))
    )
    assert (points[["z_sgi", "z_distress"]] == 0).all(axis=None)
    assert points.z_volume.std(ddof=0) == pytest.approx(1)


def test_low_volume_target_has_null_category_and_low_activity_months(spark):
    volumes = [501, 501] + [1] * 9
    panel_df = make_scored_panel(
        spark, [month(1, f"2025-{n:02}", bio_adult=v) for n, v in enumerate(volumes, 1)]
    )
    assert features.pin_features(panel_df).isEmpty()
    assignments_df = frame(
        spark, "pincode bigint, cluster bigint, category string", [(2, 0, "any")]
    )
    assert tuples(segments.audit_targets(panel_df, assignments_df)) == [(1, 2, None)]
    labels = tuples(
        segments.attach_segments(panel_df, assignments_df), "cluster", "category"
    )
    assert set(labels) == {(None, "Tier 3: Low Activity")}


def test_segments_converge_with_low_inertia_and_categories_match_scores(members):
    points = z_scores(members)
    assert compute_inertia(points, members.cluster) <= 1.02 * find_best_inertia(
        points, 4
    )
    assert (
        assign_nearest_centroid(points, points, members.cluster) == members.cluster
    ).all()
    offsets = points - points.groupby(members.cluster).transform("mean")
    np.testing.assert_allclose(members.distance, np.linalg.norm(offsets, axis=1))
    clustering.assert_categories_match_scores(members)


def test_cluster_summary_matches_segment_assignments(spark, sample_dir, members):
    summary = (
        segmentation.cluster_summary(spark, sample_dir)
        .toPandas()
        .sort_values("category")
    )
    groups = members.groupby("category")
    assert list(summary.pincodes) == list(groups.size())
    np.testing.assert_allclose(
        summary[list(SCORE_COLUMNS)], groups[list(SCORE_COLUMNS)].mean().round(3)
    )


def test_category_counts_cover_all_months(spark, sample_dir, labelled):
    counts = labelled.groupby("category").pincode.agg(["size", "nunique"])
    expected = counts.sort_values("size", ascending=False, kind="stable").itertuples()
    actual = (
        segmentation.category_counts(spark, sample_dir).orderBy("rank_no").collect()
    )
    assert [tuple(row) for row in actual] == [
        (*row, rank) for rank, row in enumerate(expected, 1)
    ]


def test_months_are_labelled_with_pincode_category(spark, sample_dir, labelled):
    columns = ["pincode", "month", "total_txn", "category"]
    actual = tuples(segmentation.labelled_months(spark, sample_dir), *columns)
    assert actual == sorted(labelled[columns].itertuples(index=False))


def test_segment_points_exclude_only_low_activity(spark, sample_dir, labelled):
    points_df = segmentation.segment_points(spark, sample_dir)
    expected = labelled.loc[
        labelled.category != segments.LOW_ACTIVITY, points_df.columns
    ]
    assert tuples(points_df) == sorted(expected.itertuples(index=False))


def test_published_targets_include_segment_category(spark, sample_dir, targets):
    published = collect_by_pincode(detection.detect_ghost_centers(spark, sample_dir))
    pd.testing.assert_frame_equal(published.fillna("none"), targets.fillna("none"))


def test_audit_breakdown_reports_most_frequent_category(spark, sample_dir, targets):
    expected = []
    for ghost_months, group in targets.groupby("ghost_months"):
        counts = group.category.value_counts().items()
        most_frequent = min(
            counts, key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        expected.append(
            (ghost_months, len(group), group.category.isna().sum(), *most_frequent)
        )
    assert tuples(segmentation.audit_breakdown(spark, sample_dir)) == expected


def brute_force_silhouettes(clustered: pd.DataFrame) -> list[tuple]:
    points = clustered[list(SCALED_FEATURE_COLUMNS)].to_numpy()
    labels = clustered.cluster.to_numpy()
    sq_dists = clustering.squared_distances(points, points)
    rows = []
    for label in np.unique(labels):
        in_cluster = labels == label
        inter_dists = [
            sq_dists[in_cluster][:, labels == other].mean(axis=1)
            for other in set(labels) - {label}
        ]
        scores = np.zeros(1)
        if in_cluster.sum() > 1 and inter_dists:
            intra_dist = sq_dists[in_cluster][:, in_cluster].sum(axis=1) / (
                in_cluster.sum() - 1
            )
            nearest_dist = np.min(inter_dists, axis=0)
            scores = (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist)
        inertia = compute_inertia(points[in_cluster], labels[in_cluster])
        rows.append(
            (label, in_cluster.sum(), inertia, scores.mean(), (scores < 0).sum())
        )
    return rows


def test_silhouettes_match_brute_force(spark, sample_dir):
    statements = (
        segmentation_sql.SCALED_FEATURES,
        segmentation_sql.REPRODUCIBLE_SEGMENTS,
    )
    clustered = pd.merge(*(run_sql(sql, sample_dir).to_pandas() for sql in statements))
    actual = tuples(segmentation.segment_quality(spark, sample_dir))
    np.testing.assert_allclose(actual, brute_force_silhouettes(clustered))


@pytest.mark.parametrize(
    "labels", [[0, 0, 0, 3, 3, 1], [2] * 6], ids=["uneven", "alone"]
)
def test_silhouettes_handle_singleton_and_missing_clusters(spark, labels):
    points = np.random.default_rng(8).normal(size=(6, 5)).tolist()
    schema = ", ".join(
        ["cluster bigint", *(f"{name} double" for name in SCALED_FEATURE_COLUMNS)]
    )
    clustered_df = frame(
        spark, schema, [(label, *point) for label, point in zip(labels, points)]
    )
    actual = tuples(segment_checks.compute_segment_quality(clustered_df))
    np.testing.assert_allclose(actual, brute_force_silhouettes(clustered_df.toPandas()))


def test_sweep_inertia_is_near_best_known_for_each_k(spark, sample_dir, in_scope):
    points = z_scores(in_scope)
    sweep = tuples(segmentation.segment_count_sweep(spark, sample_dir))
    assert [row[0] for row in sweep] == list(range(2, 9))
    for (
        k,
        num_pincodes,
        total_ss,
        within_ss,
        explained_ratio,
        min_cluster_size,
    ) in sweep:
        assert (num_pincodes, total_ss) == (len(points), pytest.approx(5 * len(points)))
        assert within_ss == pytest.approx(find_best_inertia(points, k), rel=0.1)
        assert explained_ratio == pytest.approx(1 - within_ss / total_ss)
        assert 1 <= min_cluster_size <= num_pincodes / k


def test_segment_drift_assigns_late_period_using_early_model(spark, sample_dir, months):
    def compute_period_features(rows):
        means = (
            rows.groupby("pincode")[list(SCORE_COLUMNS)].mean().query("total_txn > 200")
        )
        log_inputs = {
            "bio_distress_log": means.bio_distress,
            "volume_log": means.total_txn,
        }
        return means.assign(
            **{name: np.log1p(values) for name, values in log_inputs.items()}
        )

    early_features = compute_period_features(months[months.month < "2025-09"])
    late_features = compute_period_features(months[months.month >= "2025-09"])
    drift = collect_by_pincode(segmentation.segment_drift(spark, sample_dir))
    assert drift.index.equals(early_features.index.union(late_features.index))
    np.testing.assert_allclose(
        drift.early_txn, early_features.total_txn.reindex(drift.index)
    )
    np.testing.assert_allclose(
        drift.late_txn, late_features.total_txn.reindex(drift.index)
    )

    early_labels = drift.early_category.dropna()
    clustering.assert_categories_match_scores(
        early_features.assign(category=early_labels)
    )
    expected = assign_nearest_centroid(
        z_scores(late_features, early_features), z_scores(early_features), early_labels
    )
    assert list(drift.late_category.dropna()) == list(expected)
    matched = drift.dropna(subset=["early_category", "late_category"])
    assert (
        drift.moved.dropna().to_dict()
        == (matched.early_category != matched.late_category).to_dict()
    )


def test_well_separated_archetypes_are_stable_across_refits(spark):
    stability_df = segment_checks.compute_segment_stability(
        make_archetype_pincodes(spark), refits=5
    )
    actual = tuples(stability_df, "refits", "kept", "stability", "rival_category")
    assert actual == [(5, 5, 1.0, None)] * 40


def test_unstable_pincodes_are_near_cluster_boundaries(spark, sample_dir, members):
    stability = collect_by_pincode(segmentation.segment_stability(spark, sample_dir))
    assert stability.category.equals(members.category)
    is_unstable = stability.stability < 1
    assert is_unstable.equals(stability.rival_category.notna())
    points = z_scores(members)
    centroid_dists = np.sort(
        clustering.squared_distances(points, points.groupby(members.category).mean())
    )
    margins = centroid_dists[:, 1] - centroid_dists[:, 0]
    assert margins[is_unstable].mean() < margins[~is_unstable].mean() / 2


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_districts_are_segmented_independently(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""SELECT * FROM ({segmentation_sql.PIN_FEATURES})
        JOIN pincode_directory USING (pincode) WHERE district_id IS NOT NULL"""
    expected = run_sql(statement, data_dir).to_pandas()
    actual = regions.district_segments(spark, data_dir).toPandas()
    merged = actual.merge(expected)
    assert len(merged) == len(actual) == len(expected)

    inertias = []
    for _, district in merged.groupby("district_id"):
        points = z_scores(district)
        has_enough_points = len(points.round(9).drop_duplicates()) >= 4
        assert (district.district_pincodes == len(district)).all()
        assert (district.fitted == has_enough_points).all() and (
            district.category.notna() == has_enough_points
        ).all()
        if has_enough_points:
            clustering.assert_categories_match_scores(district)
            assert (
                assign_nearest_centroid(points, points, district.category)
                == district.category
            ).all()
            inertias.append(
                (
                    compute_inertia(points, district.category),
                    find_best_inertia(points, 4),
                )
            )
    actual_inertia, best_inertia = np.sum(inertias, axis=0)
    assert actual_inertia <= 1.05 * best_inertia
