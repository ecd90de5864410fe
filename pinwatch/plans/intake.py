"""Ingest rows into typed tables and quarantine invalid records for the senders to fix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pinwatch.operators import deliveries
from pinwatch.operators.feed_rows import quarantined_rows, standardized_rows
from pinwatch.plans.common import run_concurrently
from pinwatch.sources.tables import save_table
from pinwatch.workspace import checkpoint


def write_standardized(feed_df: DataFrame, path: str) -> DataFrame:
    """Write the valid feed rows partitioned by month, and return the saved table."""
    return save_table(standardized_rows(feed_df), path, partition_by=["month"])


def write_quarantine(feed_df: DataFrame, path: str) -> DataFrame:
    """Write the invalid feed rows with all their raw values, and return the saved table."""
    return save_table(quarantined_rows(feed_df), path)


def ingest_files(files_df: DataFrame, out_dir: str) -> DataFrame:
    """Parse delivered files into a typed `lines` table and a `quarantine` table of raw rejects.

    Returns every data line with its `status`, read back from the two tables.
    """
    parsed_df = checkpoint(deliveries.parse_files(files_df))
    tables = run_concurrently(
        files_df.sparkSession,
        accepted=lambda: save_table(
            deliveries.accepted_lines(parsed_df), f"{out_dir}/lines"
        ),
        rejected=lambda: save_table(
            deliveries.rejected_records(parsed_df), f"{out_dir}/quarantine"
        ),
    )
    accepted_df = tables["accepted"].withColumn("status", lit("ok"))
    rejected_df = (
        tables["rejected"]
        .where("line is not null")
        .withColumnRenamed("reason", "status")
    )
    return accepted_df.unionByName(rejected_df.drop("line"), allowMissingColumns=True)
