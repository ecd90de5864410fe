"""Build Parquet tables for the five operational charts from the published panel and summary."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.filesystem import is_complete
from pinwatch.operators import charts, trends, zones
from pinwatch.operators.panel import add_imbalance_score
from pinwatch.operators.profiles import restore_cutoffs
from pinwatch.plans.common import (
    Metrics,
    collect_rows,
    collect_single_row,
    log_metrics,
    run_concurrently,
)
from pinwatch.sources.reports import PANEL, PIN_SUMMARY
from pinwatch.sources.tables import write_table
from pinwatch.workspace import checkpoint

OPERATIONAL_CHARTS = (
    "identity_churn",
    "biometric_distress",
    "child_compliance",
    "enrol_saturation",
    "child_bio_trend",
)

# Maps each histogram chart to its summary column and the cut-off drawn on it.
_HISTOGRAMS = {
    "child_compliance": ("mean_cbcr", "cbcr_cutoff"),
    "enrol_saturation": ("median_enrol_sat", "saturation_cutoff"),
}
DENSITY_CURVES = tuple(f"{name}_density" for name in _HISTOGRAMS)


def build_charts(
    spark: SparkSession,
    panel_path: str,
    summary_path: str,
    charts_dir: str,
    config: AuditConfig = DEFAULTS,
) -> Metrics:
    """Write one table per chart, plus a `<chart>_density` table for each of the two histograms."""
    panel = PANEL.read(spark, panel_path)
    summary = PIN_SUMMARY.read(spark, summary_path)
    inputs = run_concurrently(
        spark,
        profiles=lambda: restore_cutoffs(summary, config),
        trend=lambda: checkpoint(
            trends.compute_monthly_trend(add_imbalance_score(panel), config)
        ),
    )
    profiles = inputs["profiles"]
    trend = inputs["trend"]
    class_counts = collect_single_row(zones.count_profile_classes(profiles, config))

    builders = {
        "identity_churn": partial(charts.churn_bars, profiles),
        "biometric_distress": partial(charts.distress_scatter, profiles, config),
        "child_bio_trend": partial(charts.trend_line, trend),
    }
    for name, (column, cutoff) in _HISTOGRAMS.items():
        builders[name] = partial(
            charts.histogram, profiles, column, class_counts[cutoff], config
        )
        builders[f"{name}_density"] = partial(
            charts.density_curve, profiles, column, config
        )

    def write_chart(name: str, builder: Callable[[], DataFrame]) -> None:
        write_table(builder(), f"{charts_dir}/{name}")

    results = run_concurrently(
        spark,
        extremes=lambda: collect_rows(trends.find_trend_extremes(trend)),
        **{
            name: partial(write_chart, name, builder)
            for name, builder in builders.items()
        },
    )
    written = {
        name: is_complete(spark, f"{charts_dir}/{name}") for name in OPERATIONAL_CHARTS
    }
    return log_metrics(
        "build_charts",
        census=class_counts,
        extremes=results["extremes"],
        written=written,
    )


def read_chart_points(spark: SparkSession, charts_dir: str) -> DataFrame:
    """Read and union the five published chart tables as `chart`, `point`, `x` and `y`."""
    reader = spark.read.schema("point bigint, x double, y double")
    tables = [
        reader.parquet(f"{charts_dir}/{name}").select(lit(name).alias("chart"), "*")
        for name in OPERATIONAL_CHARTS
    ]
    return reduce(DataFrame.unionByName, tables)
