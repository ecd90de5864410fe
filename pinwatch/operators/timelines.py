"""Gaps-and-islands analysis of consecutive months per pincode.

Windows here are partitioned by pincode over the panel, so partition size is bounded by the number
of months, regardless of how many raw rows a pincode has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, max_by, row_number, when

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.dates import month_number, numbered_month
from pinwatch.functions.tiers import tier
from pinwatch.workspace import checkpoint


def _pincode_month_window() -> WindowSpec:
    return Window.partitionBy("pincode").orderBy("month_no")


def find_missing_months(scored: DataFrame) -> DataFrame:
    """Return the ranges of months in which a pincode has no row, up to the panel's latest month."""
    months = scored.select(
        "pincode", month_number("month").alias("month_no"), "total_txn"
    )
    island_ends = checkpoint(
        months.withColumn(
            "next_no", lead("month_no").over(_pincode_month_window())
        ).where("next_no is null or next_no > month_no + 1")
    )
    latest_month_no = island_ends.agg(F.max("month_no")).scalar()
    gaps = island_ends.withColumn(
        "end_no", coalesce(col("next_no") - 1, latest_month_no)
    )
    return gaps.where("end_no > month_no").select(
        "pincode",
        *alias_columns(
            gap_start=numbered_month(col("month_no") + 1),
            gap_end=numbered_month(col("end_no")),
            months_missing=expr("end_no - month_no"),
            resumed=col("next_no").isNotNull(),
            txn_before=col("total_txn"),
        ),
    )


def find_ghost_streaks(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return each pincode's streaks of consecutive critical months.

    `followed_by` is the tier of the next calendar month, `absent` if the pincode has no row for
    that month, or `ongoing` if the streak reaches the panel's latest month.
    """
    months = scored.select(
        "pincode",
        month_number("month").alias("month_no"),
        "total_txn",
        tier(config).alias("tier"),
    )
    is_adjacent = lead("month_no").over(_pincode_month_window()) == col("month_no") + 1
    # Also keep months without a successor, which are needed to find the panel's latest month.
    candidates = checkpoint(
        months.withColumn(
            "next_tier", when(is_adjacent, lead("tier").over(_pincode_month_window()))
        ).where("tier = 'critical' or next_tier is null")
    )
    streaks = (
        candidates.where("tier = 'critical'")
        .withColumn(
            "streak", col("month_no") - row_number().over(_pincode_month_window())
        )
        .groupBy("pincode", "streak")
        .agg(
            *alias_columns(
                first_no=F.min("month_no"),
                last_no=F.max("month_no"),
                streak_txn=F.sum("total_txn"),
                next_tier=max_by("next_tier", "month_no"),
            )
        )
    )
    is_ongoing = col("last_no") == candidates.agg(F.max("month_no")).scalar()
    return streaks.select(
        "pincode",
        *alias_columns(
            first_month=numbered_month(col("first_no")),
            last_month=numbered_month(col("last_no")),
            streak_months=expr("last_no - first_no + 1"),
            streak_txn=col("streak_txn"),
            followed_by=coalesce(
                "next_tier", when(is_ongoing, "ongoing").otherwise("absent")
            ),
        ),
    )
