"""Tests for behavioural profiles and their metric distributions."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from pinwatch.operators import distributions, profiles, side_table, trends, zones
from pinwatch.operators.districts import DISTRICT_KEY, inner_join_district
from pinwatch.queries.inputs import load_panel
from pinwatch.sources.tables import read_table
from tests.builders import frame, month, make_scored_panel, tuples
from tests.compare import assert_same_table


def make_distress_ratio_df(spark, ratios):
    """Build a scored panel with one pincode per distress ratio (None means biometric-only)."""
    months = [
        month(
            pincode, bio_adult=round((ratio or 1) * 10), demo_adult=10 if ratio else 0
        )
        for pincode, ratio in enumerate(ratios)
    ]
    return make_scored_panel(spark, months)


def test_cap_clips_outliers_and_preserves_nulls(spark):
    monthly_df = profiles.build_monthly_report(
        make_distress_ratio_df(spark, [None, 1, 2, 3, 100]), profiles.distress()
    )
    capped = [value for _, value in tuples(monthly_df, "pincode", "bdr_capped")]
    assert capped == [None, 1, 2, 3, pytest.approx(85.45)]


def test_flags_ties_at_threshold_but_not_null_medians(spark):
    pincode_df = profiles.build_pincode_report(
        make_distress_ratio_df(spark, [None, 1, 2, 2, 2]), profiles.distress()
    )
    flags = [flag for _, flag in tuples(pincode_df, "pincode", "high_bdr")]
    assert flags == [False, False, True, True, True]


def test_relative_and_absolute_danger_rules_select_different_pincodes(spark):
    pincode_df = profiles.build_pincode_report(
        make_distress_ratio_df(spark, [0.5, 1.2, 1.4, 3.0]), profiles.distress()
    )
    danger_zones = tuples(
        zones.find_danger_zones(pincode_df),
        "pincode",
        "relative_danger",
        "absolute_danger",
    )
    assert danger_zones == [(1, False, True), (2, False, True), (3, True, True)]


def test_district_summary_is_independent_of_other_districts(
    spark, awkward_dir, monkeypatch
):
    directory_df = read_table(spark, awkward_dir, "pincode_directory")
    panel_df = inner_join_district(load_panel(spark, awkward_dir), directory_df)
    expected_df = profiles.pin_summary(panel_df.where("district_id = 1"))
    monkeypatch.setattr(side_table, "BROADCAST_ROWS", 2)
    actual_df = profiles.pin_summary(panel_df, by=DISTRICT_KEY).where("district_id = 1")
    assert_same_table(actual_df.drop("district_id"), expected_df)


def test_trend_extremes_break_ties_by_earliest_month(spark):
    updates = {"2025-01": 9000, "2025-02": 1, "2025-03": 9000, "2025-04": 1}
    panel_df = make_scored_panel(
        spark,
        [
            month(1, year_month, bio_child=count)
            for year_month, count in updates.items()
        ],
    )
    assert tuples(
        trends.find_trend_extremes(trends.compute_monthly_trend(panel_df))
    ) == [
        ("low", "2025-02", "Feb 2025", 1, "1"),
        ("peak", "2025-01", "Jan 2025", 9000, "9,000"),
    ]


def test_churn_distribution_rounds_half_to_even(spark):
    pincode_df = frame(spark, "top10_frac double", [(0.125,), (0.12,), (0.375,)])
    assert tuples(distributions.churn_distribution(pincode_df)) == [
        (12, 0.12, 2),
        (38, 0.38, 1),
    ]


@pytest.mark.parametrize(
    "values",
    [np.linspace(0.1, 0.9, 16), np.full(3, 0.25), np.array([0.0, 0.0, 1.0])],
    ids=["on_the_edges", "constant", "mostly_empty"],
)
def test_histograms_match_numpy(spark, values):
    df = frame(spark, "x double", [(None,), *((float(value),) for value in values)])
    bins = tuples(
        distributions.histograms(df, ["x"], 15), "bin_low", "bin_high", "num_pins"
    )
    counts, edges = np.histogram(values, 15)
    assert bins == list(zip(edges, edges[1:], counts))


def test_densities_match_brute_force_kde(spark):
    values = np.append(np.random.default_rng(4).normal(size=3000), 60.0)
    df = frame(
        spark, "x double, flat double", [(float(value), 1.0) for value in values]
    )
    curve = np.array(
        tuples(distributions.densities(df, ["x", "flat"], 200, 15), "x", "density")
    )

    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = np.where(kernels.mean(axis=1) < 1e-12, 0, kernels.mean(axis=1))
    assert (expected == 0).any()
    np.testing.assert_allclose(curve, np.column_stack([grid, expected]), rtol=1e-9)


def test_volume_curve_splits_skewed_value_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(distributions, "CURVE_PIECE", 7)
    volumes = [5] * 100 + [3] * 14 + [9, 0]
    curve_df = distributions.volume_curve(
        frame(spark, "total_txn bigint", [(v,) for v in volumes])
    )
    assert tuples(curve_df, "sort_index", "total_txn") == list(
        enumerate(sorted(volumes))
    )
    assert (
        curve_df.where("total_txn = 5").select(spark_partition_id()).distinct().count()
        > 1
    )
