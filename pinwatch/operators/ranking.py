"""Ranking, top-n and sampling operators that never move a whole table into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from pinwatch.functions.columns import typed_literal
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.operators.side_table import LookupTable
from pinwatch.workspace import checkpoint


def preview(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in key order."""
    return df.orderBy(*key).limit(n)


def top_n(
    df: DataFrame,
    score_col: str,
    n: int = 10,
    ties: Sequence[str] = ("pincode",),
    lowest: bool = False,
) -> DataFrame:
    """Return the `n` rows with the highest (or lowest) score, numbered from 1 in `rank_no`.

    Null scores sort last. Ties are broken by the `ties` columns in ascending order.
    """
    score = col(score_col)
    order_by = [score.isNull(), score if lowest else -score, *ties]
    return number_rows(df.orderBy(*order_by).limit(n), order_by)


def number_rows(small_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add an ascending, 1-based `rank_no` to a small DataFrame. Use `with_rank` for large ones."""
    entry = struct(
        struct(*order_by).alias("order"), struct(*small_df.columns).alias("row")
    )
    collected_df = small_df.agg(sort_array(collect_list(entry)).alias("entries"))
    return collected_df.select(posexplode("entries")).selectExpr(
        "pos + 1 as rank_no", "col.row.*"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the running total of an integer `weight`. `order_by` must have no ties.

    Rows are range-partitioned, then each partition is summed independently and offset by the
    totals of the preceding partitions. Only one total per partition is collected to the driver.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    partition_totals = dict(partitioned_df.groupBy("part").agg(F.sum(weight)).collect())
    ordered_totals = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0))
    )
    offset = typed_literal(
        list(accumulate(ordered_totals, initial=0)), "array<bigint>"
    )[col("part")]
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(weight).over(running_window)
    ).drop("part")


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number as `rank_no`. `order_by` must have no ties."""
    return with_running_total(df, order_by, lit(1), "rank_no")


def sample_per_group(
    df: DataFrame, group_col: str, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group uniformly without replacement; keep smaller groups whole.

    Adds `draw_no`, the row number within each group in key order, and `weight`, the number of rows
    each sampled row represents. Rows with the smallest hash of their unique key are selected, so
    row order, partitioning and task retries do not change the sample.
    """
    checkpointed_df = checkpoint(df)
    group_sizes = LookupTable(
        checkpointed_df.groupBy(group_col).agg(count("*").alias("group_rows"))
    )
    # Pre-filter to about this many rows per group before the shuffle. The probability of keeping
    # too few is below 1e-40.
    expected_candidates = 2 * sample_size + 100
    group_window = Window.partitionBy(group_col)
    return (
        group_sizes.onto(checkpointed_df, [group_col])
        .withColumn("draw", deterministic_uniform(key, seed))
        .where(col("draw") * col("group_rows") < expected_candidates)
        .withColumn("place", row_number().over(group_window.orderBy("draw", *key)))
        .where(col("place") <= sample_size)
        .select(
            *df.columns,
            row_number().over(group_window.orderBy(*key)).alias("draw_no"),
            (col("group_rows") / least("group_rows", lit(sample_size))).alias("weight"),
        )
    )
