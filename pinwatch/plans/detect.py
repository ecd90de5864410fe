"""Detect ghost months, segment pincodes and select audit targets from the published panel."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators import alerts, distributions, segments
from pinwatch.operators.panel import score_panel
from pinwatch.plans.common import (
    Metrics,
    collect_rows,
    collect_single_row,
    log_metrics,
    run_concurrently,
)
from pinwatch.sources.reports import AUDIT_TARGETS, CRITICAL_MONTHS, PANEL
from pinwatch.sources.tables import write_table
from pinwatch.workspace import checkpoint

DETECTION_CHARTS = ("volume_curve", "alert_points", "segment_points")


def detect_ghosts(
    spark: SparkSession,
    panel_path: str,
    reports_dir: str,
    charts_dir: str,
    config: AuditConfig = DEFAULTS,
) -> Metrics:
    """Publish the `critical_months` and `audit_targets` reports and the three detection charts.

    Raises `TooFewPointsError` before anything is written if the pincodes cannot be segmented.
    """
    scored_df = score_panel(checkpoint(PANEL.read(spark, panel_path)))
    critical_df = alerts.critical_months(scored_df, config)
    metrics = run_concurrently(
        spark,
        members=lambda: segments.segment_pincodes(scored_df, config).members,
        summary=lambda: collect_single_row(alerts.detection_summary(scored_df, config)),
        volume_baselines=lambda: collect_rows(
            distributions.volume_baselines(scored_df)
        ),
        top_critical=lambda: collect_rows(alerts.top_alerts_by_volume(critical_df)),
    )
    members = metrics.pop("members")
    targets = segments.audit_targets(scored_df, members, config)

    def write_chart(name: str, df: DataFrame) -> None:
        write_table(df, f"{charts_dir}/{name}")

    results = run_concurrently(
        spark,
        segments=lambda: collect_rows(segments.summarize_clusters(members)),
        critical=lambda: CRITICAL_MONTHS.write(
            critical_df, CRITICAL_MONTHS.path_in(reports_dir)
        ),
        targets=lambda: AUDIT_TARGETS.write(
            targets, AUDIT_TARGETS.path_in(reports_dir)
        ),
        curve=lambda: write_chart(
            "volume_curve", distributions.volume_curve(scored_df, config)
        ),
        alerts=lambda: write_chart(
            "alert_points", alerts.alert_points(scored_df, config)
        ),
        points=lambda: write_chart(
            "segment_points", segments.get_segment_points(scored_df, members)
        ),
    )
    return log_metrics("detect_ghosts", **metrics, segments=results["segments"])
