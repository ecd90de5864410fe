"""Compare every query that has a SQL equivalent with its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pinwatch.errors import TooFewPointsError
from pinwatch.queries import (
    behaviour,
    behaviour_sql,
    charts,
    charts_sql,
    checks,
    checks_sql,
    consolidation,
    consolidation_sql,
    detection,
    detection_sql,
    maintenance,
    maintenance_sql,
    regions,
    regions_sql,
    segmentation,
    segmentation_sql,
)
from tests.compare import assert_same_table, run_sql

SQL_BY_QUERY = {
    consolidation.build_master_panel: consolidation_sql.MASTER_PANEL,
    consolidation.build_master_from_csv: consolidation_sql.DELIVERED_PANEL,
    consolidation.standardize_feeds: consolidation_sql.STANDARDIZED_ROWS,
    consolidation.ingest_csv_lines: consolidation_sql.DELIVERED_LINES,
    consolidation.monthly_feed_sums: consolidation_sql.MONTHLY_FEED_SUMS,
    consolidation.aligned_feeds: consolidation_sql.ALIGNED_FEEDS,
    consolidation.panel_preview: consolidation_sql.PANEL_PREVIEW,
    consolidation.scored_panel: consolidation_sql.SCORED_PANEL,
    checks.quarantine_feed_rows: checks_sql.QUARANTINED_ROWS,
    checks.strict_date_gate: checks_sql.DATE_GATE,
    checks.csv_file_checks: checks_sql.FILE_CHECKS,
    checks.duplicate_key_counts: checks_sql.DUPLICATE_KEY_COUNTS,
    checks.null_cell_counts: checks_sql.NULL_CELL_COUNTS,
    checks.dataset_overview: checks_sql.DATASET_OVERVIEW,
    checks.reconcile_feed_totals: checks_sql.RECONCILED_TOTALS,
    checks.missing_months: checks_sql.MISSING_MONTHS,
    checks.repeat_row_impact: checks_sql.REPEAT_ROW_IMPACT,
    maintenance.incremental_master_upsert: maintenance_sql.LOADED_PANEL,
    maintenance.backfill_master_months: maintenance_sql.BACKFILLED_PANEL,
    maintenance.apply_feed_corrections: maintenance_sql.CORRECTED_PANEL,
    maintenance.correction_alert_changes: maintenance_sql.CORRECTION_ALERT_CHANGES,
    maintenance.audit_target_history: maintenance_sql.TARGET_HISTORY,
    detection.run_full_audit: detection_sql.KEY_RESULTS,
    detection.detection_summary: detection_sql.DETECTION_SUMMARY,
    detection.volume_baselines: detection_sql.VOLUME_BASELINES,
    detection.volume_curve: detection_sql.VOLUME_CURVE,
    detection.critical_months: detection_sql.CRITICAL_MONTHS,
    detection.watchlist_months: detection_sql.WATCHLIST_MONTHS,
    detection.healthy_months: detection_sql.HEALTHY_MONTHS,
    detection.top_critical_months: detection_sql.TOP_CRITICAL_MONTHS,
    detection.ranked_watchlist: detection_sql.RANKED_WATCHLIST,
    detection.alert_points: detection_sql.ALERT_POINTS,
    detection.repeat_offenders: detection_sql.REPEAT_OFFENDERS,
    detection.silent_feed_months: detection_sql.SILENT_FEED_MONTHS,
    detection.ghost_streaks: detection_sql.GHOST_STREAKS,
    detection.threshold_sensitivity: detection_sql.THRESHOLD_SENSITIVITY,
    behaviour.build_pin_summary: behaviour_sql.PIN_SUMMARY,
    behaviour.build_profile_report: behaviour_sql.PROFILE_REPORT,
    behaviour.churn_months: behaviour_sql.CHURN_MONTHS,
    behaviour.capped_distress: behaviour_sql.CAPPED_DISTRESS,
    behaviour.churn_profile: behaviour_sql.CHURN_PROFILE,
    behaviour.distress_profile: behaviour_sql.DISTRESS_PROFILE,
    behaviour.compliance_profile: behaviour_sql.COMPLIANCE_PROFILE,
    behaviour.saturation_profile: behaviour_sql.SATURATION_PROFILE,
    behaviour.profile_baselines: behaviour_sql.PROFILE_BASELINES,
    behaviour.metric_describe: behaviour_sql.METRIC_DESCRIBE,
    behaviour.danger_zones: behaviour_sql.DANGER_ZONES,
    behaviour.churn_distress_zones: behaviour_sql.CHURN_DISTRESS_ZONES,
    behaviour.profile_census: behaviour_sql.PROFILE_CENSUS,
    behaviour.top_churn: behaviour_sql.TOP_CHURN,
    behaviour.top_distress: behaviour_sql.TOP_DISTRESS,
    behaviour.lowest_compliance: behaviour_sql.LOWEST_COMPLIANCE,
    behaviour.top_enrolling: behaviour_sql.TOP_ENROLLING,
    charts.build_chart_tables: charts_sql.CHART_POINTS,
    charts.monthly_trend: charts_sql.MONTHLY_TREND,
    charts.trend_extremes: charts_sql.TREND_EXTREMES,
    charts.school_season_load: charts_sql.SCHOOL_SEASON_LOAD,
    charts.churn_distribution: charts_sql.CHURN_DISTRIBUTION,
    charts.distress_points: charts_sql.DISTRESS_POINTS,
    charts.metric_histograms: charts_sql.METRIC_HISTOGRAMS,
    charts.metric_densities: charts_sql.METRIC_DENSITIES,
    segmentation.pin_features: segmentation_sql.PIN_FEATURES,
    segmentation.scaled_features: segmentation_sql.SCALED_FEATURES,
    segmentation.reproducible_segments: segmentation_sql.REPRODUCIBLE_SEGMENTS,
    regions.district_pin_summary: regions_sql.DISTRICT_PIN_SUMMARY,
    regions.district_key_results: regions_sql.DISTRICT_KEY_RESULTS,
    regions.district_audit_worklist: regions_sql.DISTRICT_AUDIT_WORKLIST,
    regions.regional_monthly_trend: regions_sql.REGIONAL_MONTHLY_TREND,
    regions.directory_mismatches: regions_sql.DIRECTORY_MISMATCHES,
    regions.outage_screened_targets: regions_sql.OUTAGE_SCREENED_TARGETS,
    regions.audit_dossier: regions_sql.AUDIT_DOSSIER,
}

QUERIES_REQUIRING_FOUR_PINCODES = (
    detection.run_full_audit,
    segmentation.reproducible_segments,
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, as one query on small data leaves most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, empty_dir, query):
    if data_dir == empty_dir and query in QUERIES_REQUIRING_FOUR_PINCODES:
        with pytest.raises(TooFewPointsError):
            results[query].result()
    else:
        assert_same_table(
            results[query].result(), run_sql(SQL_BY_QUERY[query], data_dir)
        )
