"""Distributions as tables: percentiles, sorted curves, histograms and densities."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    size,
    stddev_samp,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.columns import explode_records, alias_columns
from pinwatch.functions.numbers import round_even, whole_number
from pinwatch.operators.quantiles import (
    Quantile,
    exact_quantiles,
    build_approx_quantile_aggs,
    with_quantiles,
)
from pinwatch.operators.ranking import with_running_total
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import checkpoint

VOLUME_PERCENTS = (25, 50, 75, 90, 95)
DESCRIBE_PERCENTS = (10, 25, 50, 75, 90)

# Runs of equal volumes are indexed in chunks of this many rows, distributed across tasks.
CURVE_PIECE = 10_000

# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
KERNEL_REACH = 12


def volume_baselines(
    scored: DataFrame, percentiles: Sequence[int] = VOLUME_PERCENTS
) -> DataFrame:
    """Compute exact percentiles of monthly volume, each also truncated to an integer `baseline`."""
    quantiles = {f"p{pct}": Quantile("total_txn", pct / 100) for pct in percentiles}
    volumes = exact_quantiles(checkpoint(scored.select("total_txn")), quantiles).select(
        explode_records(
            {"pct": lit(pct), "volume": col(f"p{pct}")} for pct in percentiles
        )
    )
    return volumes.dropna().withColumn("baseline", whole_number(col("volume")))


def estimate_percentiles(
    df: DataFrame, percentiles: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute approximate percentiles and the exact non-null count of each column in one pass."""
    specs = {
        f"{metric}_p{pct}": (metric, pct)
        for metric in percentiles
        for pct in percentiles[metric]
    }
    quantiles = {
        name: Quantile(metric, pct / 100) for name, (metric, pct) in specs.items()
    }
    counts = {metric: count(metric) for metric in percentiles}
    return df.agg(
        *alias_columns(**counts, **build_approx_quantile_aggs(quantiles))
    ).select(
        explode_records(
            {
                "metric": lit(metric),
                "pct": lit(pct),
                "value_count": col(metric),
                "estimate": col(name),
            }
            for name, (metric, pct) in specs.items()
        )
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = DESCRIBE_PERCENTS,
    decimals: int = 4,
) -> DataFrame:
    """Return one row per column: count and rounded mean, sample stddev, range, exact percentiles."""
    quantiles = {
        f"{name}_p{pct}": Quantile(name, pct / 100)
        for name in columns
        for pct in percentiles
    }

    def summarize_column(name: str) -> dict[str, Column]:
        statistics = {
            "mean_value": avg(name),
            "std_value": stddev_samp(name),
            "min_value": F.min(name),
            **{
                f"p{pct}": first(f"{name}_p{pct}", ignorenulls=True)
                for pct in percentiles
            },
            "max_value": F.max(name),
        }
        rounded = {
            label: round_even(value, decimals) for label, value in statistics.items()
        }
        return {"metric": lit(name), "value_count": count(name), **rounded}

    return with_quantiles(df.select(*columns), quantiles).agg(
        explode_records(map(summarize_column, columns))
    )


def describe_ratios(scored: DataFrame) -> DataFrame:
    """Run `describe` on monthly child compliance (`cbcr`) and enrolment share (`enrol_sat`)."""
    months = scored.withColumnRenamed("enrol_saturation", "enrol_sat")
    return describe(months, ["cbcr", "enrol_sat"])


def volume_curve(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return each month's volume with its 0-based ascending sort index and both alert thresholds.

    Only the distinct volumes are sorted. Each is then exploded into its range of indices.
    """
    volume_counts = scored.groupBy("total_txn").agg(count("*").alias("months"))
    runs = with_running_total(volume_counts, ["total_txn"], col("months"), "stop")
    chunks = runs.select(
        "total_txn",
        "stop",
        expr(f"explode(sequence(stop - months, stop - 1, {CURVE_PIECE}L)) as start"),
    )
    # Fix the partition count: the chunks are tiny until exploded and would otherwise be coalesced.
    num_partitions = scored.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "start").select(
        expr(
            f"explode(sequence(start, least(start + {CURVE_PIECE}, stop) - 1)) as sort_index"
        ),
        "total_txn",
        lit(config.watchlist_volume).alias("watchlist_level"),
        lit(config.critical_volume).alias("critical_level"),
    )


def churn_distribution(profiles: DataFrame) -> DataFrame:
    """Count pincodes by fraction of months in the top churn decile, rounded to two decimals."""
    hundredths = rint(col("top10_frac") * 100).cast("int").alias("hundredths")
    counts = profiles.groupBy(hundredths).count()
    return counts.selectExpr(
        "hundredths", "hundredths / 100 as frac_round", "count as num_pins"
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The last bin includes its upper edge, and the range of a constant column is padded by 0.5 on
    each side. `df` is scanned twice.
    """
    values = _unpivot_metrics(df, columns)
    padding = expr("if(min(value) = max(value), 0.5D, 0D)")
    ranges = LookupTable(
        values.groupBy("metric").agg(
            *alias_columns(lo=F.min("value") - padding, hi=F.max("value") + padding)
        )
    )

    def bin_edge(index: Column) -> Column:
        lo, hi = col("lo"), col("hi")
        return when(index == num_bins, hi).otherwise(
            lo + index * ((hi - lo) / num_bins)
        )

    # Compare with the edges: dividing by the bin width puts some boundary values in the wrong bin.
    bin_indices = sequence(lit(0), lit(num_bins - 1))
    bin_no = (
        size(F.filter(bin_indices, lambda index: bin_edge(index) <= col("value"))) - 1
    )
    binned = ranges.onto(values, ["metric"]).select(
        "metric", "lo", "hi", bin_no.alias("bin_no"), lit(1).alias("pins")
    )
    empty_bins = ranges.frame.select(
        "*", explode(bin_indices).alias("bin_no"), lit(0).alias("pins")
    )
    grouped = binned.unionByName(empty_bins).groupBy("metric", "lo", "hi", "bin_no")
    return grouped.agg(F.sum("pins").alias("num_pins")).select(
        "metric",
        "bin_no",
        *alias_columns(
            bin_low=bin_edge(col("bin_no")), bin_high=bin_edge(col("bin_no") + 1)
        ),
        "num_pins",
    )


def densities(
    df: DataFrame, columns: Sequence[str], points: int, num_bins: int
) -> DataFrame:
    """Estimate Gaussian kernel densities (Scott's rule) on a uniform grid over each column's range.

    `scaled_count` matches the heights of a histogram with `num_bins` bins. A column with fewer than
    two distinct values yields no rows. Each value contributes only to grid points within
    `KERNEL_REACH` bandwidths, so the work per value falls as the data grows. `df` is scanned twice.
    """
    values = _unpivot_metrics(df, columns)
    kde_params = LookupTable(
        values.groupBy("metric")
        .agg(
            *alias_columns(n=count("*"), lo=F.min("value"), hi=F.max("value")),
            expr("stddev_samp(value) * pow(count(*), -0.2D) as bandwidth"),
        )
        .where("lo < hi")
    )
    last_index = points - 1
    x = expr(f"lo + point_no * (hi - lo) / {last_index}")
    grid_position = expr(f"(value - lo) / (hi - lo) * {last_index}")
    radius = expr(f"{KERNEL_REACH} * bandwidth / (hi - lo) * {last_index}")
    nearby_indices = sequence(
        greatest(floor(grid_position - radius), lit(0)).cast("int"),
        least(ceil(grid_position + radius), lit(last_index)).cast("int"),
    )
    z = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        kde_params.onto(values, ["metric"])
        .withColumn("point_no", explode(nearby_indices))
        .groupBy("metric", "point_no")
        .agg(F.sum(exp(-z * z / 2)).alias("mass"))
    )
    grid = kde_params.frame.withColumn(
        "point_no", explode(sequence(lit(0), lit(last_index)))
    )
    estimate = expr("mass / (n * bandwidth)") / math.sqrt(2 * math.pi)
    density = when(estimate >= 1e-12, estimate).otherwise(0.0)
    return grid.join(kernel_sums, ["metric", "point_no"], "left").select(
        "metric",
        "point_no",
        *alias_columns(
            x=x,
            density=density,
            scaled_count=density * expr("n * (hi - lo)") / num_bins,
        ),
    )


def _unpivot_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    doubles = df.select(*[col(name).cast("double") for name in columns])
    return doubles.unpivot([], list(columns), "metric", "value").dropna()
