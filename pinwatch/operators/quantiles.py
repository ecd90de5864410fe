"""Exact and approximate quantiles, over a whole table or per group.

Spark's built-in `percentile` collects every distinct value of a group in one task.
`exact_quantiles` never sorts or shuffles the full data. It builds a histogram, keeps only the
bucket containing each quantile's rank (its "bracket"), and subdivides that bucket until it is small
enough to sort. Millions of values take two passes, billions three and trillions four. All
quantiles, columns and groups share these passes, and counts are aggregated map-side, so neither a
large group nor a heavily repeated value causes task skew.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lead,
    percentile_approx,
    posexplode,
    when,
)

from pinwatch.functions.columns import typed_literal, alias_columns
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import checkpoint

# Maximum number of values sorted together, and the number of buckets a bracket is split into.
BRACKET_VALUES = 50_000
FAN_OUT = 4096

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class Quantile(NamedTuple):
    """A quantile specification: a numeric `column` and a probability `level` between 0 and 1."""

    column: str
    level: float


Quantiles = Mapping[str, Quantile]
QuantileMethod = Callable[[DataFrame, Quantiles, Sequence[str]], DataFrame]


def exact_quantiles(
    frame: DataFrame, wanted: Quantiles, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles, returning one row per group and one column per name in `wanted`.

    Quantiles interpolate linearly at the 0-based position `level * (n - 1)`. Nulls and non-finite
    values are skipped, and a quantile of no values is null. Groups with a null key or no values
    are omitted. `frame` is scanned several times, so it should be materialized or checkpointed.
    """
    if not all(0 <= quantile.level <= 1 for quantile in wanted.values()):
        raise ValueError("quantile levels must lie between 0 and 1")
    columns = list(dict.fromkeys(quantile.column for quantile in wanted.values()))
    targets = [
        {"name": name, "of_series": columns.index(column), "level": level}
        for name, (column, level) in wanted.items()
    ]
    values = array(*[col(column).cast("double") for column in columns])
    series_df = frame.select(*by, values.alias("values"))

    brackets = LookupTable(
        _initialize_brackets(series_df, targets, by), may_be_large=bool(by)
    )
    while brackets.any("too_wide"):
        refined_df = _refine_brackets(_filter_to_brackets(series_df, brackets, by), by)
        brackets = LookupTable(refined_df, may_be_large=not brackets.is_small)

    quantiles_df = _interpolate_quantiles(
        _filter_to_brackets(series_df, brackets, by), by
    )
    return quantiles_df.groupBy(*by).agg(
        *[
            F.max(when(col("name") == name, col("answer"))).alias(name)
            for name in wanted
        ]
    )


def approx_quantiles(
    frame: DataFrame, wanted: Quantiles, by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate quantiles in one pass, with the same schema as `exact_quantiles`."""
    return frame.groupBy(*by).agg(*alias_columns(**build_approx_quantile_aggs(wanted)))


def build_approx_quantile_aggs(wanted: Quantiles) -> dict[str, Column]:
    """Build approximate quantile aggregates. Quantiles of the same column share a sketch."""
    estimates = {}
    for name, (column, level) in wanted.items():
        levels = [other.level for other in wanted.values() if other.column == column]
        sketch = percentile_approx(column, levels, SKETCH_ACCURACY)
        estimates[name] = sketch[levels.index(level)].cast("double")
    return estimates


def with_quantiles(
    frame: DataFrame,
    wanted: Quantiles,
    by: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Join per-group quantiles onto every row, or global quantiles if `by` is empty.

    `frame` is checkpointed first, so select only the columns needed downstream.
    """
    if not wanted:
        return frame
    checkpointed_df = checkpoint(frame)
    return LookupTable(method(checkpointed_df, wanted, by), may_be_large=bool(by)).onto(
        checkpointed_df, by, "left"
    )


def _initialize_brackets(
    series_df: DataFrame, targets: list[dict], by: Sequence[str]
) -> DataFrame:
    """Find initial brackets using log-scale buckets under 1% wide, which need no known range."""
    keys = [*by, "series"]
    values_df = series_df.select(*by, posexplode("values").alias("series", "value"))
    finite_df = values_df.where("abs(value) < double('inf')")
    bucket = expr("signum(value) * floor(128 * log1p(abs(value) * 1e6))")
    targets_col = typed_literal(
        targets, "array<struct<name: string, of_series: int, level: double>>"
    )
    total = F.sum("size").over(Window.partitionBy(*keys))
    position = expr("level * (total - 1)")
    return _select_bucket_containing_rank(
        _count_buckets(finite_df, keys, bucket)
        .withColumn("total", total)
        .select("*", inline(targets_col))
        .where("series = of_series")
        .withColumns({"rank": floor(position), "weight": position - floor(position)})
        .withColumnRenamed("next_low", "above"),
        by,
    )


def _refine_brackets(bracketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Narrow each bracket by splitting it into equal-width buckets.

    Its minimum and maximum always fall in different buckets, so every pass makes progress.
    """
    keys = [*by, "series", "name", "rank", "weight", "above"]
    bucket = floor(expr("try_divide(value - low, high - low)") * FAN_OUT)
    buckets_df = _count_buckets(bracketed_df, keys, bucket)
    return _select_bucket_containing_rank(
        buckets_df.withColumn("above", coalesce("next_low", "above")), by
    )


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's size, bounds, preceding value count and the next bucket's minimum."""
    bucket_window = Window.partitionBy(*keys).orderBy("low")
    return (
        values_df.groupBy(*keys, bucket.alias("bucket"))
        .agg(*alias_columns(size=count("*"), low=F.min("value"), high=F.max("value")))
        .withColumns(
            {
                "before": F.sum("size").over(bucket_window) - col("size"),
                "next_low": lead("low").over(bucket_window),
            }
        )
    )


def _select_bucket_containing_rank(
    buckets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Select new brackets. `rank` is relative to `low`; `above` is the next value after `high`."""
    passthrough_cols = ("series", "name", "weight", "size", "low", "high", "above")
    return buckets_df.where("before <= rank and rank < before + size").select(
        *by,
        *passthrough_cols,
        expr("rank - before as rank"),
        expr(f"size > {BRACKET_VALUES} and low < high as too_wide"),
    )


def _filter_to_brackets(
    series_df: DataFrame, brackets: LookupTable, by: Sequence[str]
) -> DataFrame:
    """Join values to their brackets and keep those within the bracket bounds."""
    joined_df = brackets.onto(series_df, by).withColumn("value", expr("values[series]"))
    return joined_df.where("value between low and high")


def _interpolate_quantiles(bracketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Interpolate within each bracket. Constant brackets can be huge, so they are not collected."""
    collected_df = bracketed_df.groupBy(
        *by, "name", "rank", "weight", "size", "low", "high", "above"
    ).agg(expr("sort_array(collect_list(if(low < high, value, null))) as ordered"))

    def get_value_at_rank(rank: str) -> Column:
        return expr(f"""case when {rank} >= size then coalesce(above, high)
                     when low = high then low
                     else ordered[{rank}] end""")

    lower = get_value_at_rank("rank")
    upper = get_value_at_rank("rank + 1")
    return collected_df.withColumn("answer", lower + (upper - lower) * col("weight"))
