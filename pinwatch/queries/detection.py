"""Queries that detect monthly imbalances between update feeds and identify pincodes to audit."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import alerts, distributions, timelines
from pinwatch.operators.ranking import sample_per_group
from pinwatch.plans.audit import run_audit
from pinwatch.plans.detect import detect_ghosts
from pinwatch.queries.inputs import (
    Source,
    get_feed_locations,
    load_scored,
    resolve_output_folder,
    ensure_saved_panel,
    get_audit_config,
)
from pinwatch.schemas import PANEL_KEY
from pinwatch.sources.reports import AUDIT_TARGETS, CRITICAL_MONTHS


def run_full_audit(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the panel, reports and charts, and return the audit's key results."""
    output_folder = resolve_output_folder(spark, out_dir)
    return run_audit(
        spark, get_feed_locations(source), output_folder.root, get_audit_config(source)
    )


def detect_ghost_centers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the panel if needed, run detection on it and return the saved audit targets."""
    output_folder = resolve_output_folder(spark, out_dir)
    config = get_audit_config(source)
    detect_ghosts(
        spark,
        ensure_saved_panel(spark, source, output_folder),
        output_folder.reports,
        output_folder.charts,
        config,
    )
    return AUDIT_TARGETS.read(spark, AUDIT_TARGETS.path_in(output_folder.reports))


def detection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return imbalance statistics, volume tier coverage, and alert and target counts."""
    return alerts.detection_summary(
        load_scored(spark, source), get_audit_config(source)
    )


def volume_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact monthly volume percentiles used as baselines for the alert tiers."""
    return distributions.volume_baselines(load_scored(spark, source))


def volume_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all monthly volumes in ascending order, with the alert thresholds for plotting."""
    return distributions.volume_curve(
        load_scored(spark, source), get_audit_config(source)
    )


def critical_months(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write and return the high-volume, imbalanced months that require a physical audit."""
    path = CRITICAL_MONTHS.path_in(resolve_output_folder(spark, out_dir).reports)
    critical_df = alerts.critical_months(
        load_scored(spark, source), get_audit_config(source)
    )
    CRITICAL_MONTHS.write(critical_df, path)
    return CRITICAL_MONTHS.read(spark, path)


def watchlist_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the medium-volume, imbalanced months that trigger an automatic alert."""
    return alerts.watchlist_months(load_scored(spark, source), get_audit_config(source))


def healthy_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return months with balanced update feeds, the control group for the two alert tiers."""
    return alerts.healthy_months(load_scored(spark, source), get_audit_config(source))


def top_critical_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten critical months by volume."""
    critical_df = alerts.critical_months(
        load_scored(spark, source), get_audit_config(source)
    )
    return alerts.top_alerts_by_volume(critical_df)


def ranked_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the full watchlist by descending volume to prioritize the largest alerts."""
    return alerts.rank_alerts(watchlist_months(spark, source))


def alert_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly biometric and demographic volumes as plot points labelled by tier."""
    return alerts.alert_points(load_scored(spark, source), get_audit_config(source))


def alert_points_sample(
    spark: SparkSession, source: Source, per_tier: int = 1000
) -> DataFrame:
    """Return a weighted, reproducible sample of alert points for plotting, stratified by tier."""
    points_df = alert_points(spark, source)
    sample_df = sample_per_group(
        points_df, "tier", PANEL_KEY, per_tier, get_audit_config(source).seed
    )
    return sample_df.select(
        "tier", "draw_no", *PANEL_KEY, "bio_total", "demo_total", "weight"
    )


def repeat_offenders(spark: SparkSession, source: Source) -> DataFrame:
    """Rank pincodes with repeated critical months (at least two by default) by that count."""
    targets_df = alerts.repeat_offenders(
        load_scored(spark, source), get_audit_config(source)
    )
    return alerts.rank_targets(targets_df.select("pincode", "ghost_months"))


def silent_feed_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return active months where any feed has zero volume, including months with no alert."""
    return alerts.silent_feed_months(
        load_scored(spark, source), get_audit_config(source)
    )


def ghost_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pincode's runs of consecutive critical months and the status after each run."""
    return timelines.find_ghost_streaks(
        load_scored(spark, source), get_audit_config(source)
    )


def threshold_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Count alerts and targets across a grid of imbalance, volume and recurrence thresholds."""
    return alerts.threshold_sensitivity(
        load_scored(spark, source), config=get_audit_config(source)
    )
