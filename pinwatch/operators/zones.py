"""Classify pincodes by their profile metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, first, lit, when

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.columns import null_as_false, alias_columns


def has_persistent_churn() -> Column:
    """Flag pincodes with at least one month in the top decile of identity churn."""
    return col("top10_frac") > 0


def in_relative_danger() -> Column:
    """Flag pincodes in the top quartile of both distress intensity and distress frequency."""
    return col("high_bdr") & col("high_bio_only")


def in_absolute_danger(config: AuditConfig = DEFAULTS) -> Column:
    """Flag pincodes in the top quartile of distress frequency with intensity above a fixed threshold."""
    return null_as_false(col("median_bdr") > config.distress_boundary) & col(
        "high_bio_only"
    )


def find_danger_zones(profiles: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return pincodes that meet the relative biometric danger rule, the absolute rule or both."""
    flagged = profiles.select(
        "pincode",
        "median_bdr",
        "biometric_only_frac",
        *alias_columns(
            relative_danger=in_relative_danger(),
            absolute_danger=in_absolute_danger(config),
        ),
    )
    return flagged.where("relative_danger or absolute_danger")


def assign_churn_distress_zones(profiles: DataFrame) -> DataFrame:
    """Assign each pincode a churn/distress quadrant to distinguish migration from biometric issues."""
    high_churn = has_persistent_churn()
    high_bdr = col("high_bdr")
    zone = (
        when(high_churn & high_bdr, "Biometric Distress Zone")
        .when(high_churn, "Migration / Address Churn")
        .when(high_bdr, "Isolated Biometric Problem")
        .otherwise("Normal")
    )
    return profiles.select(
        "pincode", *alias_columns(high_churn=high_churn, high_bdr=high_bdr, zone=zone)
    )


def get_distress_points(
    profiles: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return each pincode's distress plot coordinates, with the two danger zone thresholds."""
    return profiles.select(
        "pincode",
        "biometric_only_frac",
        "median_bdr",
        "high_bdr",
        "high_bio_only",
        lit(float(config.distress_boundary)).alias("bdr_boundary"),
        "bio_only_cutoff",
        in_absolute_danger(config).alias("in_danger_zone"),
    )


def count_flags(summary: DataFrame) -> DataFrame:
    """Return one row with the pincode count for each flag in the summary."""
    flags = ("high_bdr", "high_bio_only", "low_cbcr", "is_saturated")
    return summary.agg(
        *alias_columns(
            pincodes=count("*"),
            persistent_churn=count_if(has_persistent_churn()),
            **{flag: count_if(flag) for flag in flags},
            relative_danger=count_if(in_relative_danger()),
        )
    )


def count_profile_classes(
    profiles: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return one row with the pincode count for each class and the thresholds that define them."""
    class_conditions = {
        "never_churn": ~has_persistent_churn(),
        "persistent_churn": has_persistent_churn(),
        "chronic_churn": col("top10_frac") >= config.chronic_churn,
        "high_distress": col("high_bdr"),
        "relative_danger": in_relative_danger(),
        "absolute_danger": in_absolute_danger(config),
        "zero_compliance": col("mean_cbcr") == 0,
        "low_compliance": col("low_cbcr"),
        "saturated": col("is_saturated"),
        "still_enrolling": col("median_enrol_sat") > config.still_enrolling,
    }
    cutoff_columns = ("bio_only_cutoff", "cbcr_cutoff", "saturation_cutoff")
    return profiles.agg(
        count("*").alias("pincodes"),
        *[
            count_if(condition).alias(name)
            for name, condition in class_conditions.items()
        ],
        *[first(name, ignorenulls=True).alias(name) for name in cutoff_columns],
    )
