"""Queries that consolidate raw feeds and delivered files into the monthly panel."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import deliveries, panel
from pinwatch.operators.ranking import preview
from pinwatch.plans import intake
from pinwatch.plans.consolidate import build_panel_from_deliveries
from pinwatch.queries.inputs import (
    Source,
    load_panel,
    load_rows,
    load_scored,
    load_table,
    resolve_output_folder,
    ensure_saved_panel,
)
from pinwatch.schemas import PANEL_COUNT_COLUMNS, PANEL_KEY
from pinwatch.sources.deliveries import unpack_deliveries
from pinwatch.sources.reports import PANEL
from pinwatch.workspace import new_scratch_folder


def build_master_panel(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the validated panel from the three feeds if needed, and read it back."""
    return PANEL.read(
        spark, ensure_saved_panel(spark, source, resolve_output_folder(spark, out_dir))
    )


def build_master_from_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Unpack the archived CSV files into one folder per feed, then build and write the panel."""
    deliveries_dir = f"{new_scratch_folder(spark)}/deliveries"
    output_folder = resolve_output_folder(spark, out_dir)
    unpack_deliveries(load_table(spark, source, "feed_files"), deliveries_dir)
    build_panel_from_deliveries(spark, deliveries_dir, output_folder.panel)
    return PANEL.read(spark, output_folder.panel)


def standardize_feeds(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write valid rows from all feeds to one typed table, including each row's delivery lag."""
    path = f"{resolve_output_folder(spark, out_dir).root}/feed_rows"
    return intake.write_standardized(load_rows(spark, source), path)


def ingest_csv_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest or quarantine each line of the archived CSV files and return it with its status."""
    files_df = load_table(spark, source, "feed_files").select(
        "file_id", "feed", "csv_text"
    )
    lines_df = intake.ingest_files(
        files_df, f"{resolve_output_folder(spark, out_dir).root}/deliveries"
    )
    return lines_df.select("file_id", "feed", "status", *deliveries.LINE_VALUES)


def monthly_feed_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each feed by pincode and month, with counts of source rows and reported days."""
    return panel.monthly_sums(load_rows(spark, source))


def aligned_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Align the feeds by pincode and month, keeping missing data (null) distinct from zeros."""
    return panel.align_feeds(load_rows(spark, source))


def panel_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five panel rows without writing any output."""
    return preview(load_panel(spark, source), PANEL_KEY)


def scored_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volume, feed imbalance and four behavioural ratios for each pincode-month."""
    return load_scored(spark, source).drop(*PANEL_COUNT_COLUMNS)
