"""Feature engineering for pincode segmentation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, log1p, stddev_pop, when

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import checkpoint

SCORE_COLUMNS = (
    "sgi_score",
    "identity_churn",
    "bio_distress",
    "enrol_saturation",
    "total_txn",
)

# Maps each z-score column to its source feature. The two unbounded scores are log-transformed.
Z_SCORES = {
    "z_sgi": "sgi_score",
    "z_churn": "identity_churn",
    "z_distress": "bio_distress_log",
    "z_saturation": "enrol_saturation",
    "z_volume": "volume_log",
}
SCALED_FEATURE_COLUMNS = tuple(Z_SCORES)


def pin_means(scored: DataFrame) -> DataFrame:
    """Compute each pincode's `months_total` and the unweighted means of its monthly scores.

    Months are summed in a fixed order, so identical scores give bit-identical means in every run.
    """
    months = scored.select("pincode", *SCORE_COLUMNS).repartition("pincode")
    return (
        months.sortWithinPartitions("pincode", *SCORE_COLUMNS)
        .groupBy("pincode")
        .agg(
            count("*").alias("months_total"),
            *[avg(name).alias(name) for name in SCORE_COLUMNS],
        )
    )


def select_eligible_features(
    means: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Keep pincodes with mean volume above the watchlist threshold and add the log features."""
    return means.where(col("total_txn") > config.watchlist_volume).select(
        "pincode",
        *SCORE_COLUMNS,
        log1p("bio_distress").alias("bio_distress_log"),
        log1p("total_txn").alias("volume_log"),
    )


def pin_features(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return the mean scores of pincodes with enough volume to be segmented."""
    return select_eligible_features(pin_means(scored), config)


def fit_scaling(features: DataFrame, group_cols: Sequence[str] = ()) -> LookupTable:
    """Compute each group's `means` and `deviations` as arrays in `SCALED_FEATURE_COLUMNS` order.

    `deviations` holds population stddevs. Constant features get null instead of rounding noise.
    """
    feature_cols = Z_SCORES.values()
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in feature_cols
    ]
    scaling_stats = features.groupBy(*group_cols).agg(
        array(*map(avg, feature_cols)).alias("means"),
        array(*stddevs).alias("deviations"),
    )
    return LookupTable(scaling_stats, may_be_large=bool(group_cols))


def apply_scaling(df: DataFrame) -> DataFrame:
    """Replace `means` and `deviations` on feature rows with z-scores. Constant features get 0."""
    z_scores = {
        z_col: expr(
            f"coalesce(try_divide({name} - means[{index}], deviations[{index}]), 0D)"
        )
        for index, (z_col, name) in enumerate(Z_SCORES.items())
    }
    return df.withColumns(z_scores).drop("means", "deviations")


def scaled_features(features: DataFrame) -> DataFrame:
    """Standardize features across all given pincodes. Checkpointing keeps rereads cheap."""
    checkpointed = checkpoint(features)
    return apply_scaling(fit_scaling(checkpointed).onto(checkpointed)).select(
        "pincode", *SCALED_FEATURE_COLUMNS
    )
