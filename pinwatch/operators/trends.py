"""Monthly trends in child biometric updates, which peak in the school season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.aggregates import arg_max, arg_min
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.dates import format_month, parse_month
from pinwatch.functions.numbers import format_thousands, safe_divide


def _in_school_season(config: AuditConfig) -> Column:
    return col("month").between(config.season_start, config.season_end)


def compute_monthly_trend(
    scored: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return monthly totals with a 0-based index (`place`), flagging the single peak and school season."""
    monthly_totals = scored.groupBy("month").agg(
        *alias_columns(
            child_bio_updates=F.sum("bio_child"), total_txn=F.sum("total_txn")
        )
    )
    # The collected list stays small because it has one element per month.
    series = monthly_totals.agg(
        sort_array(collect_list(struct(*monthly_totals.columns))).alias("months"),
        arg_max("month", "child_bio_updates").alias("peak"),
    )
    return (
        series.select("peak", posexplode("months"))
        .selectExpr("pos as place", "col.*", "col.month = peak as is_peak")
        .withColumn("school_season", _in_school_season(config))
    )


def find_trend_extremes(trend: DataFrame) -> DataFrame:
    """Return a trend's highest and lowest months with report labels. Ties go to the earliest month."""
    updates_column = "child_bio_updates"
    min_max = trend.agg(
        *alias_columns(
            peak_month=arg_max("month", updates_column),
            peak=F.max(updates_column),
            low_month=arg_min("month", updates_column),
            low=F.min(updates_column),
        )
    )
    extremes = min_max.where("peak is not null").selectExpr(
        f"stack(2, 'peak', peak_month, peak, 'low', low_month, low) as (extreme, month, {updates_column})"
    )
    return extremes.select(
        "extreme",
        "month",
        format_month(parse_month("month"), "MMM yyyy").alias("month_label"),
        updates_column,
        format_thousands(updates_column).alias("updates_label"),
    )


def compute_school_season_load(
    panel: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return each pincode's mean child biometric updates in and out of season, and its peak month."""
    in_season = _in_school_season(config)
    updates = col("bio_child")
    season_mean = avg(when(in_season, updates))
    off_season_mean = avg(when(~in_season, updates))
    return panel.groupBy("pincode").agg(
        *alias_columns(
            season_mean=season_mean,
            other_mean=off_season_mean,
            uplift=safe_divide(season_mean, off_season_mean),
            peak_month=arg_max("month", "bio_child"),
            peak_child_bio=F.max(updates),
        )
    )
