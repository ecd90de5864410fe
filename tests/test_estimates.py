"""Test that estimates and samples stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from pinwatch.operators.quality import estimate_active_pincodes
from pinwatch.queries import behaviour, behaviour_sql, checks, detection, detection_sql
from pinwatch.queries.inputs_sql import WITH_ROWS, WITH_SUMMARY
from tests.compare import run_sql


@pytest.fixture(scope="module")
def months(sample_dir):
    query = f"""{WITH_SUMMARY}
        SELECT pincode, total_txn, identity_churn, bdr_valid AS bdr FROM judged_months"""
    return run_sql(query, sample_dir).to_pandas()


def assert_rank_close(values, estimate, quantile):
    values = values.dropna()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_cutoffs_are_within_rank_tolerance(spark, sample_dir, months):
    estimates = behaviour.approx_metric_cutoffs(spark, sample_dir).collect()
    assert len(estimates) == 8
    for metric, pct, value_count, estimate in estimates:
        assert value_count == months[metric].count()
        assert_rank_close(months[metric], estimate, pct / 100)


def test_empty_input_returns_null_or_empty_estimates(spark, empty_dir):
    estimates = behaviour.approx_metric_cutoffs(spark, empty_dir).collect()
    assert [row[2:] for row in estimates] == [(0, None)] * 8
    assert behaviour.approx_profile_flags(spark, empty_dir).isEmpty()
    assert checks.approx_active_pincodes(spark, empty_dir).isEmpty()
    assert detection.alert_points_sample(spark, empty_dir).isEmpty()


def test_flags_are_exact_given_approx_cutoffs(spark, sample_dir, months):
    flags = (
        behaviour.approx_profile_flags(spark, sample_dir)
        .toPandas()
        .set_index("pincode")
    )
    exact = (
        run_sql(behaviour_sql.PIN_SUMMARY, sample_dir).to_pandas().set_index("pincode")
    )
    shared_columns = ["months_total", "mean_cbcr", "median_enrol_sat"]
    pd.testing.assert_frame_equal(
        flags[shared_columns].sort_index(), exact[shared_columns].sort_index()
    )

    cutoffs = flags[
        ["churn_cutoff", "cbcr_cutoff", "saturation_cutoff"]
    ].drop_duplicates()
    [(churn_cutoff, cbcr_cutoff, saturation_cutoff)] = cutoffs.to_numpy()
    assert_rank_close(months.identity_churn, churn_cutoff, 0.9)
    assert_rank_close(flags.mean_cbcr, cbcr_cutoff, 0.25)
    assert_rank_close(flags.median_enrol_sat, saturation_cutoff, 0.25)
    high_churn_counts = (
        (months.identity_churn >= churn_cutoff).groupby(months.pincode).sum()
    )
    assert flags.top10_count.to_dict() == high_churn_counts.to_dict()
    assert (flags.low_cbcr == (flags.mean_cbcr <= cbcr_cutoff)).all()
    assert (flags.is_saturated == (flags.median_enrol_sat <= saturation_cutoff)).all()


def test_active_pincode_estimates_are_within_tolerance_for_all_grouping_sets(
    spark, sample_dir
):
    query = f"""{WITH_ROWS}
        SELECT coalesce(u.feed, 'all') AS feed, coalesce(u.month, 'all') AS month,
               count(*) AS exact_rows, count(DISTINCT pincode) AS pincodes
        FROM usable u GROUP BY CUBE (u.feed, u.month)"""
    estimates = checks.approx_active_pincodes(spark, sample_dir).toPandas()
    merged = estimates.merge(run_sql(query, sample_dir).to_pandas(), how="outer")
    assert (merged.row_count == merged.exact_rows).all()
    np.testing.assert_allclose(merged.pincodes_estimate, merged.pincodes, rtol=0.05)


def test_active_pincode_estimates_are_within_tolerance_at_high_cardinality(spark):
    feed_df = spark.range(600_000).selectExpr(
        "'biometric' as feed", "id div 2 as pincode", "date'2025-03-01' as activity_day"
    )
    estimates = [
        row.pincodes_estimate for row in estimate_active_pincodes(feed_df).collect()
    ]
    assert estimates == [pytest.approx(300_000, rel=0.03)] * 4


def test_sample_is_subset_of_points_and_weights_sum_to_tier_size(spark, sample_dir):
    points = run_sql(detection_sql.ALERT_POINTS, sample_dir).to_pandas()
    sample = detection.alert_points_sample(spark, sample_dir).toPandas()
    assert len(sample.drop_duplicates(["pincode", "month"]).merge(points)) == len(
        sample
    )
    tier_sizes = points.groupby("tier").size()
    assert (
        sample.groupby("tier").size().to_dict() == tier_sizes.clip(upper=1000).to_dict()
    )
    np.testing.assert_allclose(sample.groupby("tier").weight.sum(), tier_sizes)
