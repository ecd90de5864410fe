"""Data quality queries: validation gates, quarantine, profiling and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import deliveries, quality, revisions, timelines
from pinwatch.plans.consolidate import gate_panel, reconcile_panel
from pinwatch.plans.intake import write_quarantine
from pinwatch.queries.inputs import (
    Source,
    get_feed_locations,
    load_feeds,
    load_rows,
    load_scored,
    load_table,
    resolve_output_folder,
    ensure_saved_panel,
    get_audit_config,
)


def quarantine_feed_rows(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write invalid raw rows to quarantine and return them with their rejection reasons."""
    path = f"{resolve_output_folder(spark, out_dir).root}/quarantine"
    quarantined_df = write_quarantine(load_rows(spark, source), path)
    return quarantined_df.select(
        "feed", "date_text", "pincode", "total_count", "remark", "reason"
    )


def strict_date_gate(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the panel only if all feeds pass date validation, and return per-feed results."""
    return gate_panel(
        spark, get_feed_locations(source), resolve_output_folder(spark, out_dir).panel
    )


def csv_file_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the header and lines of each archived CSV file, and flag duplicate files."""
    return deliveries.validate_files(load_table(spark, source, "feed_files"))


def duplicate_key_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys in each feed at three grains, and in the panel."""
    return quality.count_duplicate_keys_by_grain(load_rows(spark, source))


def null_cell_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each column of the raw feeds and the panel."""
    return quality.count_null_cells(load_feeds(spark, source))


def dataset_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the size, pincode coverage and month range of each feed and the panel."""
    return quality.summarize_datasets(load_feeds(spark, source))


def reconcile_feed_totals(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the panel if needed and reconcile raw totals against panel plus rejected totals."""
    panel_path = ensure_saved_panel(
        spark, source, resolve_output_folder(spark, out_dir)
    )
    return reconcile_panel(spark, get_feed_locations(source), panel_path)


def missing_months(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps where a pincode is absent from all feeds, which imbalance scores cannot detect."""
    return timelines.find_missing_months(load_scored(spark, source))


def repeat_row_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare volume and alerts before and after deduplication for affected pincode-months."""
    return revisions.compute_duplicate_row_impact(
        load_rows(spark, source), get_audit_config(source)
    )


def approx_active_pincodes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct pincodes per feed and month to monitor coverage without the panel."""
    return quality.estimate_active_pincodes(load_rows(spark, source))
