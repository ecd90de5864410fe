"""Data quality checks and profiling for the raw feeds and the panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from pinwatch.errors import DataQualityError
from pinwatch.functions.aggregates import sum_if, sum_or_zero, sum_columns
from pinwatch.functions.columns import row_sum, explode_records, alias_columns
from pinwatch.functions.dates import format_month, month_start
from pinwatch.operators.feed_rows import is_usable, union_feeds
from pinwatch.operators.panel import (
    with_feed_totals,
    per_month,
    with_measures,
    with_feed_indicators,
)
from pinwatch.schemas import COUNT_COLUMNS, FEEDS, MEASURES, PANEL, PANEL_KEY
from pinwatch.workspace import checkpoint

MASTER_DATASET = "master"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate maximum number of rows per deduplication task.
TASK_ROWS = 500_000


def date_failures(rows: DataFrame) -> DataFrame:
    """Return the row count, invalid date count and pass status per feed, including empty feeds."""
    records = []
    for name in FEEDS:
        in_feed = col("feed") == name
        failures = count_if(in_feed & col("activity_day").isNull())
        records.append(
            {
                "feed": lit(name),
                "row_count": count_if(in_feed),
                "date_failures": failures,
            }
        )
    return rows.agg(explode_records(records)).withColumn(
        "passed", col("date_failures") == 0
    )


def validate_unique_and_not_null(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `DataQualityError` if there are duplicate keys or null cells."""
    nulls = expr(" + ".join(f"int(`{name}` is null)" for name in df.columns))
    key_stats_df = df.groupBy(*key).agg(
        *alias_columns(extra=F.count("*") - 1, nulls=F.sum(nulls))
    )
    duplicate_count, null_count = key_stats_df.agg(
        sum_or_zero("extra"), sum_or_zero("nulls")
    ).first()
    if duplicate_count or null_count:
        raise DataQualityError(
            f"{duplicate_count} rows repeat a key and {null_count} cells are null"
        )


def count_duplicate_keys_by_grain(rows: DataFrame) -> DataFrame:
    """Summarize duplicate keys in each feed's usable rows at three grains, and in the panel.

    The statistics match `summarize_duplicate_keys`. Each grain is rolled up from the next finer
    one, so rows are shuffled once. A group tracks its row count (`size`) and the number and
    maximum size of its subgroups.
    """
    grains = ["pincode_day_counts", "pincode_day", "pincode_month"]

    def roll_up(df: DataFrame, level: int, *key: Column | str) -> DataFrame:
        aggregates = {"size": F.sum("size")}
        for grain in grains[:level]:
            aggregates[f"{grain}_keys"] = F.sum(f"{grain}_keys")
            aggregates[f"{grain}_largest"] = F.max(f"{grain}_largest")
        aggregates[f"{grains[level]}_keys"] = F.count("*")
        aggregates[f"{grains[level]}_largest"] = F.max("size")
        return df.groupBy(*key).agg(*alias_columns(**aggregates))

    def build_grain_record(grain: str) -> dict[str, Column]:
        stats = _duplicate_stats_columns(
            col("size"), col(f"{grain}_keys"), col(f"{grain}_largest")
        )
        return {"dataset": col("feed"), "grain": lit(grain), **stats}

    period_keys = ["feed", "pincode", "stretch"]
    period_df = roll_up(
        roll_up(_deduplicate_reports(rows), 0, *period_keys, "activity_day"),
        1,
        *period_keys,
    )
    monthly_aggs = {
        name: F.sum(name)
        for name in ("size", *(f"{grain}_keys" for grain in grains[:2]))
    }
    monthly_aggs |= {
        f"{grain}_largest": F.max(f"{grain}_largest") for grain in grains[:2]
    }
    month_keys = ["feed", "pincode", month_start("stretch").alias("month")]
    monthly_df = checkpoint(
        period_df.groupBy(*month_keys).agg(*alias_columns(**monthly_aggs))
    )
    all_feeds_df = rows.sparkSession.tvf.explode(lit(list(FEEDS))).toDF("feed")
    feed_stats_df = all_feeds_df.join(
        roll_up(monthly_df, 2, "feed"), "feed", "left"
    ).fillna(0)
    panel_stats_df = summarize_duplicate_keys(
        monthly_df.select(*PANEL_KEY).distinct(), PANEL_KEY
    )
    labels = alias_columns(dataset=lit(MASTER_DATASET), grain=lit(grains[-1]))
    return feed_stats_df.select(
        explode_records(map(build_grain_record, grains))
    ).unionByName(panel_stats_df.select(*labels, "*"))


def _deduplicate_reports(rows: DataFrame) -> DataFrame:
    """Deduplicate usable rows, counting occurrences in `size`; partition by pincode and `stretch`.

    Most rows are distinct, so the partition count scales with the row count. `stretch` is the
    month, or the day for a skewed pincode with too many rows for one task.
    """
    pincode_counts_df = (
        rows.where("pincode is not null")
        .groupBy("pincode")
        .agg(F.count("*").alias("size"))
    )
    exceeds_task_limit = col("size") > TASK_ROWS
    stats_df = pincode_counts_df.agg(
        sum_or_zero("size"), collect_list(when(exceeds_task_limit, col("pincode")))
    )
    total_rows, skewed_pincodes = stats_df.first()
    num_partitions = max(
        total_rows // TASK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )

    dedup_keys = ["feed", "pincode", "activity_day", *COUNT_COLUMNS]
    usable_df = rows.where(is_usable())
    is_skewed = col("pincode").isin(skewed_pincodes)
    default_cols = alias_columns(size=lit(1), stretch=month_start("activity_day"))
    # A heavily duplicated report skews its pincode, so pre-aggregate before repartitioning.
    preaggregated_df = (
        usable_df.where(is_skewed).groupBy(*dedup_keys).agg(F.count("*").alias("size"))
    )
    return (
        usable_df.where(~is_skewed)
        .select(*dedup_keys, *default_cols)
        .union(preaggregated_df.withColumn("stretch", col("activity_day")))
        .repartition(num_partitions, "pincode", "stretch")
        .groupBy(*dedup_keys, "stretch")
        .agg(F.sum("size").alias("size"))
    )


def summarize_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the row, distinct key and duplicate counts and the largest group size."""
    key_counts_df = df.groupBy(*key).agg(F.count("*").alias("size"))
    stats = _duplicate_stats_columns(
        sum_or_zero("size"), F.count("*"), zeroifnull(F.max("size"))
    )
    return key_counts_df.agg(*alias_columns(**stats))


def _duplicate_stats_columns(
    rows: Column, keys: Column, max_group_size: Column
) -> dict[str, Column]:
    return {
        "row_count": rows,
        "distinct_keys": keys,
        "extra_rows": rows - keys,
        "largest_group": max_group_size,
    }


def count_null_cells(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and null cells per column for each raw feed and the panel.

    Dataset-wide totals use the column name `*`. Feed nulls are counted in the aggregation that
    builds the panel, so the feeds are scanned once.
    """
    null_indicators = {}
    for name in feeds:
        column_mapping = {
            column: f"{band}_count" for band, column in FEEDS[name].bands.items()
        }
        for column in FEEDS[name].layout:
            union_col = column_mapping.get(column, column)
            null_indicators[f"{name}_{column}"] = expr(
                f"if({union_col} is null, {name}, 0)"
            )
    rows = with_feed_indicators(with_measures(union_feeds(feeds))).withColumns(
        null_indicators
    )
    monthly_df = with_feed_totals(
        per_month(rows, sum_columns([*MEASURES, *feeds, *null_indicators]))
    )

    has_panel_key = expr("pincode is not null and month is not null")
    panel_null_counts = {
        column: count_if(has_panel_key & col(column).isNull()) for column in PANEL
    }
    records = _build_null_count_records(
        MASTER_DATASET, count_if(has_panel_key), panel_null_counts
    )
    for name in feeds:
        feed_null_counts = {
            column: sum_or_zero(f"{name}_{column}") for column in FEEDS[name].layout
        }
        records += _build_null_count_records(name, sum_or_zero(name), feed_null_counts)
    return monthly_df.agg(explode_records(records))


def _build_null_count_records(
    dataset: str, rows: Column, nulls: Mapping[str, Column]
) -> list[dict[str, Column]]:
    stats = {name: (rows, count) for name, count in nulls.items()}
    stats["*"] = (rows * len(nulls), row_sum(nulls.values()))
    return [
        {
            "dataset": lit(dataset),
            "column_name": lit(name),
            "cells": cells,
            "null_cells": count,
        }
        for name, (cells, count) in stats.items()
    ]


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return one row with a panel's `row_count`, `column_count`, `pincodes` and sorted `months`."""
    counts_df = panel.select(*PANEL_KEY, lit(1).alias(MASTER_DATASET))
    return _summarize_dataset_counts(
        counts_df, {MASTER_DATASET: len(panel.columns)}
    ).drop("dataset")


def summarize_datasets(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize shape, pincodes and months for each feed (including unusable rows) and the panel."""
    counts_df = per_month(
        with_feed_indicators(union_feeds(feeds)), sum_columns(feeds)
    ).withColumn(MASTER_DATASET, expr("int(pincode is not null and month is not null)"))
    column_counts = {name: len(FEEDS[name].layout) for name in feeds}
    return _summarize_dataset_counts(
        counts_df, {**column_counts, MASTER_DATASET: len(PANEL)}
    ).selectExpr(
        "dataset",
        "row_count",
        "column_count",
        "pincodes",
        "array_min(months) as first_month",
        "array_max(months) as last_month",
        "nullif(array_join(months, ','), '') as months",
    )


def _summarize_dataset_counts(
    counts_df: DataFrame, column_counts: Mapping[str, int]
) -> DataFrame:
    """Summarize each dataset from its row counts by pincode and month in `counts_df`."""
    subtotals_df = counts_df.groupingSets([["pincode"], ["month"]], *PANEL_KEY).agg(
        (grouping("pincode") == 1).alias("is_month"), *sum_columns(column_counts)
    )

    def build_dataset_record(dataset: str) -> dict[str, Column]:
        has_rows = col(dataset) > 0
        return {
            "dataset": lit(dataset),
            "row_count": sum_if(col("is_month"), col(dataset)),
            "column_count": lit(column_counts[dataset]),
            "pincodes": F.count(when(has_rows, col("pincode"))),
            "months": sort_array(collect_list(when(has_rows, col("month")))),
        }

    return subtotals_df.agg(explode_records(map(build_dataset_record, column_counts)))


def reconcile_totals(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Report whether each measure's raw sum equals the panel sum plus the rejected rows' sum."""
    row_status = (
        when(col("activity_day").isNull(), "bad_date")
        .when(col("pincode").isNull(), "no_pincode")
        .otherwise("usable")
    )
    raw_sums_df = (
        with_measures(rows)
        .groupBy(row_status.alias("fate"))
        .agg(*sum_columns(MEASURES))
    )
    panel_sums_df = panel.agg(lit("panel").alias("fate"), *sum_columns(MEASURES))
    unpivoted_df = raw_sums_df.unionByName(panel_sums_df).unpivot(
        "fate", list(MEASURES), "measure", "amount"
    )

    def sum_for_statuses(*statuses: str) -> Column:
        return sum_if(col("fate").isin(*statuses), col("amount"))

    totals_df = unpivoted_df.groupBy("measure").agg(
        *alias_columns(
            raw_sum=sum_for_statuses("bad_date", "no_pincode", "usable"),
            bad_date_sum=sum_for_statuses("bad_date"),
            no_pincode_sum=sum_for_statuses("no_pincode"),
            panel_sum=sum_for_statuses("panel"),
        )
    )
    return totals_df.selectExpr(
        "*", "raw_sum = bad_date_sum + no_pincode_sum + panel_sum as balanced"
    )


def estimate_active_pincodes(rows: DataFrame) -> DataFrame:
    """Count usable rows and estimate distinct pincodes per feed and month.

    Each task shuffles only one small HyperLogLog sketch per feed and month. Totals merge those
    sketches and are labelled `all`.
    """
    sketches_df = (
        rows.where(is_usable())
        .groupBy("feed", month_start("activity_day").alias("month"))
        .agg(
            *alias_columns(
                size=F.count("*"), sketch=hll_sketch_agg("pincode", SKETCH_BITS)
            )
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    totals_df = sketches_df.cube("feed", "month").agg(
        *alias_columns(row_count=F.sum("size"), pincodes_estimate=estimate)
    )
    return totals_df.withColumn("month", format_month("month")).fillna(
        "all", ["feed", "month"]
    )
