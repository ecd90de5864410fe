"""Build, validate and publish the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pinwatch.errors import DataQualityError
from pinwatch.operators import deliveries, quality
from pinwatch.operators.feed_rows import MISSING_PINCODE, union_feeds, unusable_reason
from pinwatch.operators.panel import build_panel_with_reject_counts
from pinwatch.operators.ranking import preview
from pinwatch.plans.common import (
    Metrics,
    collect_rows,
    collect_single_row,
    log_metrics,
    run_concurrently,
)
from pinwatch.schemas import FEEDS, PANEL_KEY
from pinwatch.session import unless_set
from pinwatch.sources.deliveries import SMALL_FILE_SETTINGS, read_deliveries
from pinwatch.sources.feeds import FeedLocations, check_feeds, read_feeds
from pinwatch.sources.reports import PANEL


def read_checked_rows(spark: SparkSession, feeds: FeedLocations) -> DataFrame:
    """Validate that no feed or column is missing, then read and union the feeds."""
    check_feeds(spark, feeds)
    return union_feeds(read_feeds(spark, feeds))


def build_panel(
    spark: SparkSession, feeds: FeedLocations, panel_path: str, strict: bool = False
) -> Metrics:
    """Consolidate the three raw feeds into a validated, sorted CSV panel.

    Malformed CSV lines and rows without a pincode or a valid date are rejected and counted. In
    `strict` mode, any malformed line or invalid date raises `DataQualityError` before
    anything is written. The feeds are scanned once in either mode.
    """
    feed_df = read_checked_rows(spark, feeds).withColumn("reason", unusable_reason())
    panel, reject_counts_df = build_panel_with_reject_counts(
        feed_df, ["feed", "reason"]
    )
    reasons: dict[str, dict[str, int]] = {name: {} for name in FEEDS}
    for feed, reason, count in reject_counts_df.collect():
        reasons[feed][reason] = count
    failures = {
        feed: counts
        for feed, counts in reasons.items()
        if set(counts) - {MISSING_PINCODE}
    }
    if strict and failures:
        raise DataQualityError(
            f"unreadable lines or rows without a valid date: {failures}"
        )
    rejects_by_feed = {feed: sum(counts.values()) for feed, counts in reasons.items()}
    metrics = _validate_and_write_panel(panel, panel_path)
    return log_metrics(
        "build_panel", rows_set_aside=rejects_by_feed, reasons=reasons, **metrics
    )


def gate_panel(spark: SparkSession, feeds: FeedLocations, panel_path: str) -> DataFrame:
    """Publish the panel only if every date is valid. Always return per-feed validation results."""
    check_results = quality.date_failures(read_checked_rows(spark, feeds)).toArrow()
    all_passed = all(check_results["passed"].to_pylist())
    if all_passed:
        build_panel(spark, feeds, panel_path)
    log_metrics("gate_panel", feeds=check_results.to_pylist(), panel_written=all_passed)
    return spark.createDataFrame(check_results).withColumn(
        "panel_written", lit(all_passed)
    )


def build_panel_from_deliveries(
    spark: SparkSession, folder: str, panel_path: str
) -> Metrics:
    """Publish the panel from a delivery folder, rejecting unreadable files and invalid lines."""
    parsed_df = deliveries.parse_files(
        read_deliveries(spark, folder).select("feed", "csv_text")
    )
    with unless_set(spark, SMALL_FILE_SETTINGS):
        panel, reject_counts_df = build_panel_with_reject_counts(
            parsed_df, ["file_problem", "status"]
        )
    reasons = reject_counts_df.collect()
    return log_metrics(
        "build_panel_from_deliveries",
        files_set_aside={
            row.file_problem: row.set_aside for row in reasons if row.file_problem
        },
        lines_set_aside={row.status: row.set_aside for row in reasons if row.status},
        **_validate_and_write_panel(panel, panel_path),
    )


def reconcile_panel(
    spark: SparkSession, feeds: FeedLocations, panel_path: str
) -> DataFrame:
    """Reconcile the raw feed totals against the published panel and the rejected rows."""
    feed_df = union_feeds(read_feeds(spark, feeds))
    return quality.reconcile_totals(feed_df, PANEL.read(spark, panel_path))


def _validate_and_write_panel(panel: DataFrame, path: str) -> Metrics:
    """Validate a checkpointed panel, write it if it passes, and return a summary and preview."""
    results = run_concurrently(
        panel.sparkSession,
        check=lambda: quality.validate_unique_and_not_null(panel, PANEL_KEY),
        overview=lambda: collect_single_row(quality.summarize_panel(panel)),
        first_rows=lambda: collect_rows(preview(panel, PANEL_KEY)),
    )
    PANEL.write(panel, path)
    return {"panel": results["overview"], "first_rows": results["first_rows"]}
