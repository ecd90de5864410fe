"""Data for the five operational charts, as tables that any plotting tool can use.

Every table starts with `point`, `x` and `y`, followed by chart-specific columns such as
cut-offs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators import distributions, zones


def churn_bars(profiles: DataFrame) -> DataFrame:
    """Return pincode counts by fraction of months in the top decile of identity churn."""
    bars = distributions.churn_distribution(profiles)
    return _with_axes(bars, point="hundredths", x="frac_round", y="num_pins")


def distress_scatter(profiles: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return each pincode's biometric distress frequency (x) and intensity (y)."""
    points = zones.get_distress_points(profiles, config)
    return _with_axes(points, point="pincode", x="biometric_only_frac", y="median_bdr")


def histogram(
    profiles: DataFrame,
    column: str,
    cutoff: float | None,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Return pincode counts per bin of a profile column, with the cut-off for its flag."""
    bins = distributions.histograms(profiles, [column], config.histogram_bins)
    with_cutoff = bins.withColumn("cutoff", lit(cutoff).cast("double"))
    return _with_axes(with_cutoff, point="bin_no", x="bin_low", y="num_pins")


def density_curve(
    profiles: DataFrame, column: str, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return the kernel density curve to overlay on the `histogram` of the same column."""
    num_points = config.density_points
    num_bins = config.histogram_bins
    curve = distributions.densities(profiles, [column], num_points, num_bins)
    return _with_axes(curve, point="point_no", x="x", y="scaled_count")


def trend_line(trend: DataFrame) -> DataFrame:
    """Return child biometric updates by month, with the month as `yyyyMM` in `point`."""
    return _with_axes(
        trend, point="replace(month, '-')", x="place", y="child_bio_updates"
    )


def _with_axes(df: DataFrame, point: str, x: str, y: str) -> DataFrame:
    axis_exprs = (f"bigint({point}) as point", f"double({x}) as x", f"double({y}) as y")
    return df.selectExpr(
        *axis_exprs, *[name for name in df.columns if name not in ("x", "y")]
    )
