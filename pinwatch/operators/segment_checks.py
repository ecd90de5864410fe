"""Segmentation diagnostics: reproducibility, cluster quality, choice of k and stability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.operators.features import SCALED_FEATURE_COLUMNS
from pinwatch.operators.kmeans import (
    assign_nearest_centre,
    farthest_first_kmeans,
    fit_kmeans,
    centroid_aggregate,
    scatter,
    squared_distance,
)
from pinwatch.operators.segments import CATEGORIES, fit_segments
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import checkpoint


def fit_deterministic_segments(
    points: DataFrame, k: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Add `cluster` and `distance` using deterministic k-means. Distances below 1e-6 are set to 0."""
    distance = sqrt("sq_distance")
    clustered = farthest_first_kmeans(points, SCALED_FEATURE_COLUMNS, k, max_iterations)
    thresholded_distance = when(distance < 1e-6, 0.0).otherwise(distance)
    return clustered.withColumn("distance", thresholded_distance).drop("sq_distance")


def compute_segment_quality(clustered: DataFrame, k: int = 4) -> DataFrame:
    """Compute size, within-cluster sum of squares and silhouette scores for clusters 0 to `k - 1`.

    Silhouettes are exact and use squared distance. A point's mean squared distance to a cluster's
    members equals its squared distance to the centroid plus the cluster's variance, so this takes
    two scans and no pairwise distances.
    """
    aggregates = {
        "sizes": count("*"),
        "centres": centroid_aggregate(SCALED_FEATURE_COLUMNS),
        "variances": scatter(SCALED_FEATURE_COLUMNS) / count("*"),
    }
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(struct(*alias_columns(**aggregates)).alias("shape"))
        .agg(expr("map_from_entries(collect_list(struct(cluster, shape))) as known"))
        .selectExpr(
            f"transform(sequence(0, {k - 1}), cluster -> known[cluster]) as shapes"
        )
        .select(*[f"shapes.{name}" for name in aggregates])
    )

    def mean_sq_distance(cluster: int | str) -> Column:
        return squared_distance(SCALED_FEATURE_COLUMNS, f"centres[{cluster}]") + expr(
            f"variances[{cluster}]"
        )

    size = expr("sizes[cluster]")
    intra_distance = try_divide(mean_sq_distance("cluster") * size, size - 1)
    inter_distances = [
        when(col("cluster") != other, mean_sq_distance(other)) for other in range(k)
    ]
    silhouette = expr("coalesce(try_divide(other - own, greatest(own, other)), 0D)")
    return (
        LookupTable(cluster_stats)
        .onto(clustered)
        .withColumns(
            {"own": intra_distance, "other": array_min(array(*inter_distances))}
        )
        .groupBy("cluster")
        .agg(
            *alias_columns(
                pincodes=count("*"),
                within_ss=scatter(SCALED_FEATURE_COLUMNS),
                mean_silhouette=avg(silhouette),
                misplaced=count_if(silhouette < 0),
            )
        )
    )


def sweep_segment_counts(
    points: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Compute the explained variance ratio for each number of segments, sharing scans across fits."""
    models = fit_kmeans(
        points, SCALED_FEATURE_COLUMNS, k_values, config.seed, config.starts
    )
    clusters = (
        assign_nearest_centre(
            models.onto(points), SCALED_FEATURE_COLUMNS, max(k_values)
        )
        .groupBy("k", "cluster")
        .agg(*alias_columns(size=count("*"), scatter=scatter(SCALED_FEATURE_COLUMNS)))
    )
    totals = clusters.groupBy("k").agg(
        *alias_columns(
            pincodes=F.sum("size"),
            within_ss=F.sum("scatter"),
            smallest_cluster=F.min("size"),
        )
    )
    return totals.withColumn(
        "total_ss", points.agg(scatter(SCALED_FEATURE_COLUMNS)).scalar()
    ).selectExpr(
        "k",
        "pincodes",
        "total_ss",
        "within_ss",
        "1 - within_ss / total_ss as explained",
        "smallest_cluster",
    )


def compute_segment_stability(
    features: DataFrame,
    refits: int = 20,
    sample_fraction: float = 0.8,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Measure how often each pincode keeps its category when the segments are refitted.

    Each refit uses its own seed and a random `sample_fraction` of the pincodes to scale, cluster
    and label from scratch, then assigns all pincodes. Scans are shared across refits. In the
    output, `refits` counts those that had enough points, `stability` is the fraction that agreed
    with the baseline fit, and `rival_category` is the most frequent alternative category.
    """
    checkpointed = checkpoint(features)
    members = fit_segments(checkpointed, config).members
    refit_ids = explode(sequence(lit(1), lit(refits))).alias("refit")
    resamples = checkpointed.select("*", refit_ids).where(
        deterministic_uniform(["refit", "pincode"], config.seed) < sample_fraction
    )
    models = fit_segments(
        resamples, config, ["refit"], seed=col("refit") + config.seed
    ).model

    trials = members.select(
        *checkpointed.columns, col("category").alias("usual"), refit_ids
    )
    return _count_agreement(models.assign(trials))


def _count_agreement(assignments: DataFrame) -> DataFrame:
    """Compare each pincode's baseline category (`usual`) with its `category` in every refit."""
    matches_baseline = col("category") == col("usual")
    alternatives = []
    for name in CATEGORIES:
        frequency = count_if(~matches_baseline & (col("category") == name))
        alternatives.append(
            when(
                frequency > 0, struct(*alias_columns(order=-frequency, name=lit(name)))
            )
        )
    return assignments.groupBy("pincode", col("usual").alias("category")).agg(
        *alias_columns(
            refits=count("*"),
            kept=count_if(matches_baseline),
            stability=count_if(matches_baseline) / count("*"),
            rival_category=least(*alternatives)["name"],
        )
    )


def compare_periods(early: DataFrame, late: DataFrame) -> DataFrame:
    """Compare each pincode's volume and category in two periods; `moved` flags a category change."""

    def prefix_columns(members: DataFrame, period: str) -> DataFrame:
        return members.selectExpr(
            "pincode", f"total_txn as {period}_txn", f"category as {period}_category"
        )

    return (
        prefix_columns(early, "early")
        .join(prefix_columns(late, "late"), "pincode", "full")
        .select("pincode", "early_txn", "late_txn", "early_category", "late_category")
        .withColumn("moved", expr("early_category != late_category"))
    )
