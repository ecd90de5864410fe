"""Queries for incremental panel loads, backfills, corrections and audit target history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import revisions
from pinwatch.plans import maintain
from pinwatch.queries.inputs import (
    Source,
    load_rows,
    load_table,
    resolve_output_folder,
    get_audit_config,
)


def incremental_master_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert monthly batches in order, merging late-arriving rows into earlier panel months."""
    store = maintain.open_incremental_store(
        spark, f"{resolve_output_folder(spark, out_dir).root}/loaded_panel"
    )
    maintain.apply_monthly_loads(store, load_rows(spark, source))
    return store.read().drop("load_names")


def backfill_master_months(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    published_on: date = date(2025, 12, 1),
    first_month: str = "2025-09",
    last_month: str = "2025-11",
) -> DataFrame:
    """Write a panel snapshot as of `published_on`, then backfill a month range from all rows."""
    rows_df = load_rows(spark, source)
    store = maintain.open_panel_store(
        spark, f"{resolve_output_folder(spark, out_dir).root}/stored_panel"
    )
    maintain.refresh_panel(store, rows_df, received_before=published_on)
    maintain.backfill_months(store, rows_df, first_month, last_month)
    return store.read()


def apply_feed_corrections(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the panel, then apply corrections that replace or withdraw daily records."""
    rows_df = load_rows(spark, source)
    store = maintain.open_panel_store(
        spark, f"{resolve_output_folder(spark, out_dir).root}/stored_panel"
    )
    maintain.refresh_panel(store, rows_df)
    maintain.apply_corrections(
        store, rows_df, load_table(spark, source, "feed_corrections")
    )
    return store.read()


def correction_alert_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return alerts that are raised, cleared or moved to another tier by corrections."""
    rows_df = load_rows(spark, source)
    corrections_df = load_table(spark, source, "feed_corrections")
    return revisions.compute_correction_alert_changes(
        rows_df, corrections_df, get_audit_config(source)
    )


def audit_target_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of audit targets using the data known at each month end."""
    rows_df = load_rows(spark, source)
    corrections_df = load_table(spark, source, "feed_corrections")
    history_store = maintain.open_target_register(
        spark, f"{resolve_output_folder(spark, out_dir).root}/register"
    )
    maintain.extend_register(
        history_store, rows_df, corrections_df, config=get_audit_config(source)
    )
    return history_store.read()
