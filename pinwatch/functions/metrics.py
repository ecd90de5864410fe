"""Metrics for each pincode-month, computed from the panel's counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pinwatch.functions.numbers import safe_divide, smoothed_ratio


def total_txn() -> Column:
    """Total transaction count across the three feeds."""
    return expr("bio_total + demo_total + enrol_total")


def sync_gap() -> Column:
    """Sync gap index (SGI): 0 when the update feed totals match, near 1 when one is inactive."""
    bio = col("bio_total")
    demo = col("demo_total")
    return smoothed_ratio(F.abs(bio - demo), bio + demo)


def identity_churn() -> Column:
    """Identity churn index (ICI): adult updates as a share of all transactions."""
    return smoothed_ratio(expr("demo_adult + bio_adult"), total_txn())


def bio_distress() -> Column:
    """Smoothed, unbounded ratio of adult biometric updates to adult demographic updates."""
    return smoothed_ratio(col("bio_adult"), col("demo_adult"))


def distress_ratio() -> Column:
    """Biometric distress ratio (BDR): unsmoothed, and null in a biometric-only month."""
    return safe_divide(col("bio_adult"), col("demo_adult"))


def biometric_only() -> Column:
    """Flag months with no adult demographic updates, regardless of biometric activity."""
    return col("demo_adult") == 0


def enrol_saturation() -> Column:
    """New enrolments as a share of all transactions. A low share indicates a saturated area."""
    return smoothed_ratio(col("enrol_total"), total_txn())


def child_compliance() -> Column:
    """Child biometric compliance ratio (CBCR): the biometric share of child updates."""
    return smoothed_ratio(col("bio_child"), expr("bio_child + demo_child"))
