"""Queries that return trends and distributions for plotting."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import distributions, profiles, trends, zones
from pinwatch.plans.charts import build_charts, read_chart_points
from pinwatch.plans.profile import summarize_pincodes
from pinwatch.queries.inputs import (
    Source,
    load_panel,
    load_profiles,
    load_volumes,
    resolve_output_folder,
    ensure_saved_panel,
    get_audit_config,
)
from pinwatch.workspace import checkpoint

_PLOTTED_METRICS = ("mean_cbcr", "median_enrol_sat")


def build_chart_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the panel, summary and five operational charts, and return the chart points."""
    out = resolve_output_folder(spark, out_dir)
    config = get_audit_config(source)
    panel_path = ensure_saved_panel(spark, source, out)
    summarize_pincodes(spark, panel_path, out.summary, config)
    build_charts(spark, panel_path, out.summary, out.charts, config)
    return read_chart_points(spark, out.charts)


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly child biometric updates and total volume, with peak and school season flags."""
    return trends.compute_monthly_trend(
        load_volumes(spark, source), get_audit_config(source)
    ).drop("place")


def trend_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months with the most and fewest child biometric updates, formatted for reports."""
    return trends.find_trend_extremes(monthly_trend(spark, source))


def school_season_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pincode's increase in child biometric updates during the school season."""
    return trends.compute_school_season_load(
        load_panel(spark, source), get_audit_config(source)
    )


def churn_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of pincodes by share of months in the top identity churn decile."""
    churn_profiles = load_profiles(
        spark, source, profiles.churn(get_audit_config(source))
    )
    return distributions.churn_distribution(churn_profiles)


def distress_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the points and threshold lines for the biometric distress plot."""
    config = get_audit_config(source)
    return zones.get_distress_points(
        load_profiles(spark, source, profiles.distress(config)), config
    )


def metric_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Return histograms of pincode-level child compliance and enrolment share."""
    metrics_df = _load_plotted_metrics(spark, source)
    return distributions.histograms(
        metrics_df, _PLOTTED_METRICS, get_audit_config(source).histogram_bins
    )


def metric_densities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the density curves overlaid on the compliance and enrolment histograms."""
    num_points = get_audit_config(source).density_points
    num_bins = get_audit_config(source).histogram_bins
    return distributions.densities(
        _load_plotted_metrics(spark, source), _PLOTTED_METRICS, num_points, num_bins
    )


def _load_plotted_metrics(spark: SparkSession, source: Source) -> DataFrame:
    facets = profiles.combine(profiles.compliance(), profiles.saturation())
    metrics_df = profiles.compute_pincode_metrics(load_panel(spark, source), facets)
    return checkpoint(metrics_df.select(*_PLOTTED_METRICS))
