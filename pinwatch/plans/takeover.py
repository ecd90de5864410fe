"""Import a panel and a pincode summary written by another tool."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators.quality import validate_unique_and_not_null
from pinwatch.plans.audit import AuditFolder
from pinwatch.plans.common import run_concurrently
from pinwatch.sources.reports import PANEL, PIN_SUMMARY
from pinwatch.workspace import checkpoint


def import_tables(
    spark: SparkSession, panel_path: str, summary_path: str, out_dir: str | None = None
) -> DataFrame:
    """Return a saved panel left-joined to a saved summary on `pincode`.

    Both CSV tables are fully read and validated first. A missing column, malformed value, duplicate
    key or null in the panel fails the job with an error identifying the problem. If `out_dir` is
    given, both tables are also published there in this library's format for downstream jobs.
    """
    tables = run_concurrently(
        spark,
        panel=lambda: checkpoint(PANEL.read(spark, panel_path)),
        summary=lambda: checkpoint(PIN_SUMMARY.read(spark, summary_path)),
    )
    panel = tables["panel"]
    summary = tables["summary"]
    run_concurrently(
        spark,
        panel=lambda: validate_unique_and_not_null(panel, PANEL.key),
        summary=lambda: validate_unique_and_not_null(
            summary.select(*PIN_SUMMARY.key), PIN_SUMMARY.key
        ),
    )
    if out_dir:
        out = AuditFolder(out_dir)
        PANEL.write(panel, out.panel)
        PIN_SUMMARY.write(summary, out.summary)
    return panel.join(summary, "pincode", "left")
