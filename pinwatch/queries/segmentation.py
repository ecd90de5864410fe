"""Queries that cluster high-volume pincodes into four segments and evaluate the clustering."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import features, segment_checks, segments
from pinwatch.plans.drift import track_drift
from pinwatch.queries.inputs import (
    Source,
    load_scored,
    resolve_output_folder,
    get_audit_config,
)
from pinwatch.schemas import PANEL_KEY
from pinwatch.workspace import checkpoint


def pin_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean monthly scores of pincodes with enough volume to be segmented."""
    return features.pin_features(load_scored(spark, source), get_audit_config(source))


def scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five segmentation features as z-scores across eligible pincodes."""
    return features.scaled_features(pin_features(spark, source))


def pin_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each eligible pincode's segment and its distance from the segment centroid."""
    members = _fit_segment_members(load_scored(spark, source), source)
    return members.select("pincode", "cluster", "category", "distance")


def cluster_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size and mean scores of each segment."""
    return segments.summarize_clusters(
        _fit_segment_members(load_scored(spark, source), source)
    )


def category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count pincode-months for each segment and the low-activity tier, in descending order."""
    means = checkpoint(features.pin_means(load_scored(spark, source)))
    config = get_audit_config(source)
    members = segments.fit_segments(
        features.select_eligible_features(means, config), config
    ).members
    return segments.count_by_category(means, members)


def labelled_months(spark: SparkSession, source: Source) -> DataFrame:
    """Label monthly scores with each pincode's cluster and category, including low activity."""
    scored = checkpoint(
        load_scored(spark, source).select(*PANEL_KEY, *features.SCORE_COLUMNS)
    )
    return segments.attach_segments(scored, _fit_segment_members(scored, source))


def segment_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segmented pincode's monthly biometric and demographic volume with its segment."""
    columns = (*PANEL_KEY, "bio_total", "demo_total", *features.SCORE_COLUMNS)
    scored = checkpoint(load_scored(spark, source).select(*columns))
    return segments.get_segment_points(scored, _fit_segment_members(scored, source))


def audit_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Group audit targets by `ghost_months`, with the most common segment in each group."""
    scored = checkpoint(
        load_scored(spark, source).select("pincode", *features.SCORE_COLUMNS)
    )
    members = _fit_segment_members(scored, source)
    return segments.summarize_audit_targets(
        segments.audit_targets(scored, members, get_audit_config(source))
    )


def reproducible_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Fit four clusters deterministically, so that an auditor can reproduce every assignment."""
    clustered = segment_checks.fit_deterministic_segments(
        scaled_features(spark, source)
    )
    return clustered.select("pincode", "cluster", "distance")


def segment_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the cohesion and separation of the deterministic segments."""
    clustered = segment_checks.fit_deterministic_segments(
        scaled_features(spark, source)
    )
    return segment_checks.compute_segment_quality(clustered)


def segment_count_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the clustering cost for k = 2 to 8, to check whether k = 4 suits the data."""
    points = scaled_features(spark, source)
    return segment_checks.sweep_segment_counts(points, config=get_audit_config(source))


def segment_drift(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    split_month: str = "2025-09",
) -> DataFrame:
    """Detect segment changes from `split_month` on, using a saved model fitted on earlier data."""
    model_path = f"{resolve_output_folder(spark, out_dir).root}/segment_model"
    return track_drift(
        load_scored(spark, source), split_month, model_path, get_audit_config(source)
    )


def segment_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often each pincode keeps its segment across reseeded and resampled fits."""
    return segment_checks.compute_segment_stability(
        pin_features(spark, source), config=get_audit_config(source)
    )


def _fit_segment_members(scored: DataFrame, source: Source) -> DataFrame:
    return segments.segment_pincodes(scored, get_audit_config(source)).members
