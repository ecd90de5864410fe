"""Build the behavioural summary of each pincode from the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators.districts import DISTRICT_KEY, with_district
from pinwatch.operators.profiles import pin_summary
from pinwatch.operators.zones import count_flags
from pinwatch.plans.common import Metrics, collect_single_row, log_metrics
from pinwatch.sources.reports import PANEL, PIN_SUMMARY
from pinwatch.sources.tables import save_table
from pinwatch.workspace import checkpoint


def summarize_pincodes(
    spark: SparkSession,
    panel_path: str,
    summary_path: str,
    config: AuditConfig = DEFAULTS,
) -> Metrics:
    """Write the pincode summary from the published panel, and count the pincodes with each flag."""
    summary = pin_summary(PANEL.read(spark, panel_path), config)
    PIN_SUMMARY.write(summary, summary_path)
    return log_metrics("summarize_pincodes", **collect_single_row(count_flags(summary)))


def summarize_districts(
    panel: DataFrame, directory_df: DataFrame, path: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Write and return a pincode summary using per-district cut-offs, partitioned by district.

    Pincodes without a district are excluded, and their count is logged.
    """
    enriched_df = checkpoint(with_district(panel.drop("month"), directory_df))
    unmatched_count = (
        enriched_df.where("district_id is null")
        .agg(count_distinct("pincode"))
        .first()[0]
    )
    log_metrics("summarize_districts", pincodes_without_district=unmatched_count)
    summary = pin_summary(
        enriched_df.where("district_id is not null"), config, DISTRICT_KEY
    )
    # Range partitioning writes a small district as one file but splits a large one across tasks.
    num_partitions = panel.sparkSession.sparkContext.defaultParallelism
    return save_table(
        summary.repartitionByRange(num_partitions, *DISTRICT_KEY, "pincode"),
        path,
        DISTRICT_KEY,
    )
