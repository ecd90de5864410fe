"""Cluster high-volume pincodes into segments, used to label audit targets but never to select them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.errors import TooFewPointsError
from pinwatch.functions.aggregates import sum_if
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.numbers import round_even
from pinwatch.operators.alerts import repeat_offenders
from pinwatch.operators.features import (
    SCALED_FEATURE_COLUMNS,
    SCORE_COLUMNS,
    apply_scaling,
    fit_scaling,
    pin_features,
)
from pinwatch.operators.kmeans import (
    assign_nearest_centre,
    fit_kmeans,
    centroid_aggregate,
    squared_distance,
)
from pinwatch.operators.ranking import number_rows
from pinwatch.operators.side_table import LookupTable
from pinwatch.schemas import AUDIT_TARGETS, PANEL_KEY
from pinwatch.workspace import checkpoint

# Category labels indexed by cluster ID, and the default for pincodes with too little volume to segment.
CATEGORIES = (
    "Review: Silent Node",
    "STABLE: Mega-Hub",
    "PRIORITY: Migration Hotspot",
    "HIGH-RISK: Desynchronized Hub",
)
LOW_ACTIVITY = "Tier 3: Low Activity"

# IDs 1, 2 and 3 go, in turn, to the unassigned cluster with the highest mean of each score.
# The remaining cluster gets ID 0.
NAMING_SCORES = ("total_txn", "identity_churn", "bio_distress")


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters (`means`, `deviations`), `centres` and `categories`, one row per group."""

    table: LookupTable
    k: int
    by: Sequence[str] = ()

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the `cluster` and `category` of the nearest centroid, using the fitted scaling."""
        points = apply_scaling(self.table.onto(features, self.by))
        assigned = assign_nearest_centre(points, SCALED_FEATURE_COLUMNS, self.k)
        return assigned.selectExpr(
            *features.columns, "cluster", "categories[cluster] as category"
        )


@dataclass(frozen=True)
class Segmentation:
    """A fitted model, and its feature rows with `cluster`, `category` and `distance` added."""

    model: SegmentModel
    members: DataFrame


def fit_segments(
    features: DataFrame,
    config: AuditConfig = DEFAULTS,
    by: Sequence[str] = (),
    labels: Sequence[str] | None = None,
    seed: Column | None = None,
) -> Segmentation:
    """Standardize, cluster and label the feature rows, separately within each `by` group.

    By default there are four clusters, numbered and labelled by their mean scores so that labels
    are consistent across fits. With `labels` there is one cluster per label, in centroid order. A
    group with too few distinct points gets nulls; without `by`, this raises `TooFewPointsError`.
    `seed` can give each group its own seed. `features` should be materialized or checkpointed.
    """
    categories = list(labels or CATEGORIES)
    k = len(categories)
    scaling = fit_scaling(features, by)
    points = apply_scaling(scaling.onto(features, by))
    models = fit_kmeans(
        points,
        SCALED_FEATURE_COLUMNS,
        [k],
        config.seed if seed is None else seed,
        config.starts,
        by,
    )
    if not by and models.is_empty():
        raise TooFewPointsError(
            f"{k} segments need at least {k} pincodes with distinct features"
        )

    nearest = assign_nearest_centre(
        models.onto(points, by, "left"), SCALED_FEATURE_COLUMNS, k
    )
    assigned = nearest.select(*points.columns, "cluster")
    cluster_stats = _compute_cluster_stats(nearest.where("centres is not null"), by)
    ordered = cluster_stats if labels else _order_clusters_by_category(cluster_stats)
    labelled_centroids = ordered.select(
        *by,
        col("clusters.cluster").alias("fitted_as"),
        col("clusters.centre").alias("centres"),
        lit(categories).alias("categories"),
    )
    model_table = LookupTable(
        scaling.onto(labelled_centroids, by), may_be_large=not scaling.is_small
    )
    members = (
        model_table.onto(assigned, by, "left")
        .withColumn("cluster", expr("int(array_position(fitted_as, cluster)) - 1"))
        .select(
            *features.columns,
            "cluster",
            expr("categories[cluster] as category"),
            sqrt(squared_distance(SCALED_FEATURE_COLUMNS, "centres[cluster]")).alias(
                "distance"
            ),
        )
    )
    return Segmentation(SegmentModel(model_table, k, by), members)


def _compute_cluster_stats(assigned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group, with an array of per-cluster statistics in `clusters`."""
    aggregates = {
        "first_pincode": F.min("pincode"),
        "centre": centroid_aggregate(SCALED_FEATURE_COLUMNS),
        **{score: avg(score) for score in NAMING_SCORES},
    }
    clusters = assigned.groupBy(*by, "cluster").agg(*alias_columns(**aggregates))
    stats_array = sort_array(collect_list(struct("cluster", *aggregates)))
    return clusters.groupBy(*by).agg(stats_array.alias("clusters"))


def _order_clusters_by_category(groups: DataFrame) -> DataFrame:
    """Reorder `clusters` to match `CATEGORIES`, breaking ties by the smallest pincode."""
    for score in NAMING_SCORES:
        ranking_expr = f"transform(clusters, c -> struct(-c.{score}, c.first_pincode, c as picked))"
        groups = groups.withColumn(
            score, expr(f"array_min({ranking_expr}).picked")
        ).withColumn(
            "clusters", expr(f"filter(clusters, c -> c.cluster != {score}.cluster)")
        )
    return groups.withColumn("clusters", array(get("clusters", 0), *NAMING_SCORES))


def segment_pincodes(scored: DataFrame, config: AuditConfig = DEFAULTS) -> Segmentation:
    """Fit the four default segments on all high-volume pincodes of a scored panel."""
    return fit_segments(checkpoint(pin_features(scored, config)), config)


def summarize_clusters(members: DataFrame, decimals: int = 3) -> DataFrame:
    """Return each segment's size and mean scores, unscaled and rounded."""
    means = {score: round_even(avg(score), decimals) for score in SCORE_COLUMNS}
    return members.groupBy("category").agg(*alias_columns(pincodes=count("*"), **means))


def attach_segments(df: DataFrame, members: DataFrame) -> DataFrame:
    """Left join segments on pincode. Unmatched rows get `LOW_ACTIVITY` and a null cluster."""
    labelled = df.join(
        members.select("pincode", "cluster", "category"), "pincode", "left"
    )
    return labelled.fillna({"category": LOW_ACTIVITY})


def count_by_category(means: DataFrame, members: DataFrame) -> DataFrame:
    """Count pincode-months and pincodes per category, largest first. `means` comes from `pin_means`."""
    counts = (
        attach_segments(means.select("pincode", "months_total"), members)
        .groupBy("category")
        .agg(*alias_columns(pincode_months=F.sum("months_total"), pincodes=count("*")))
    )
    ranked = number_rows(counts, [-col("pincode_months"), "category"])
    return ranked.select(*counts.columns, "rank_no")


def get_segment_points(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Return both update totals and the category for every month of each segmented pincode."""
    volumes = panel.select(*PANEL_KEY, "bio_total", "demo_total")
    return volumes.join(members.select("pincode", "category"), "pincode")


def audit_targets(
    scored: DataFrame, members: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the repeat offenders with their category, which is null for unsegmented pincodes."""
    targets = repeat_offenders(scored, config)
    categories = members.select("pincode", "category")
    return targets.join(categories, "pincode", "left").select(*AUDIT_TARGETS)


def summarize_audit_targets(targets: DataFrame) -> DataFrame:
    """Count targets by number of ghost months, with the most frequent category of each group."""
    target_count = col("count")
    is_segmented = col("category").isNotNull()
    top_category = F.min(when(is_segmented, struct(-target_count, "category", "count")))
    return (
        targets.groupBy("ghost_months", "category")
        .count()
        .groupBy("ghost_months")
        .agg(
            *alias_columns(
                pincodes=F.sum(target_count),
                unsegmented=sum_if(~is_segmented, target_count),
                top_category=top_category["category"],
                top_category_pincodes=zeroifnull(top_category["count"]),
            )
        )
    )
