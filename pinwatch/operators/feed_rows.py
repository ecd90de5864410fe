"""Standardize the three raw feeds into a common schema with parsed dates.

A row is usable if it has a pincode and a valid date. These transformations also support streaming.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    trim,
    when,
    zeroifnull,
)

from pinwatch.functions.columns import row_sum, evaluate_once
from pinwatch.functions.dates import arrival_day, format_month, parse_day
from pinwatch.schemas import AGE_BANDS, COUNT_COLUMNS, FEEDS, Feed

MISSING_PINCODE = "missing_pincode"


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw feeds, keyed by feed name. Unusable rows are kept.

    Columns: `feed`, `date_text`, `pincode`, `infant_count`, `child_count`, `adult_count`, `remark`,
    `received_at`, `line_problem` (flags unparseable lines of a CSV export) and `activity_day` (null
    if the date is invalid).
    """
    parsed_date = evaluate_once(activity_day=parse_day(col("date_text")))
    feed_dfs = [
        _standardize_columns(raw, FEEDS[name]).select("*", parsed_date)
        for name, raw in feeds.items()
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def _standardize_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    count_exprs = [
        f"bigint({feed.bands.get(band, 'null')}) as {band}_count" for band in AGE_BANDS
    ]
    problem_expr = (
        "line_problem"
        if "line_problem" in raw.columns
        else "string(null) as line_problem"
    )
    return raw.selectExpr(
        f"'{feed.name}' as feed",
        "date_text",
        "pincode",
        *count_exprs,
        "remark",
        "received_at",
        problem_expr,
    )


def is_usable() -> Column:
    """Return whether a feed row has a pincode and a valid date. Null counts are allowed."""
    return expr("pincode is not null and activity_day is not null")


def row_total() -> Column:
    """Sum the count columns of a feed row, treating nulls as 0."""
    return row_sum(zeroifnull(name) for name in COUNT_COLUMNS)


def standardized_rows(rows: DataFrame) -> DataFrame:
    """Return the usable rows with their month and delivery lag, which may be negative."""
    return rows.where(is_usable()).select(
        "feed",
        "pincode",
        "activity_day",
        format_month("activity_day").alias("month"),
        *COUNT_COLUMNS,
        datediff(arrival_day(), "activity_day").alias("lag_days"),
    )


def unusable_reason() -> Column:
    """Return the first matching reason for excluding an unusable row from the panel."""
    return (
        when(col("line_problem").isNotNull(), col("line_problem"))
        .when(trim(coalesce("date_text", lit(""))) == "", "missing_date")
        .when(col("activity_day").isNull(), "invalid_date")
        .otherwise(MISSING_PINCODE)
    )


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Return the unusable rows with their raw values, `total_count` and first matching `reason`."""
    diagnostics = {"total_count": row_total(), "reason": unusable_reason()}
    return (
        rows.where(~is_usable())
        .withColumns(diagnostics)
        .drop("activity_day", "line_problem")
    )
