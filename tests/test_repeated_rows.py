"""Tests for duplicate row impact, covering edge cases and shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pinwatch.operators.feed_rows import is_usable, row_total
from pinwatch.operators.panel import per_month
from pinwatch.operators.revisions import DAY_KEY, compute_duplicate_row_impact
from pinwatch.queries.inputs import load_rows
from pinwatch.schemas import COUNT_COLUMNS, UPDATE_FEEDS
from tests.builders import make_feed_rows, make_raw_row, tuples


def measure_shuffle_write_bytes(df: DataFrame) -> list[int]:
    """Run a chain of aggregations and return bytes written per shuffle, last shuffle first."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    bytes_written = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            bytes_written.append(node.metrics().apply("shuffleBytesWritten").value())
        node = node.children().head()
    return bytes_written


def test_duplicates_must_match_on_feed_day_and_all_counts(spark):
    # Synthetic rows, some intentionally invalid.
    invalid_rows = [
        make_raw_row("01-03-2025", None, 9, 9),
        make_raw_row(None, 1, 9, 9),
        make_raw_row("31-02-2025", 1, 9, 9),
    ]
    inactive_rows = [
        make_raw_row("01-04-2025", 1, 0, 0),
        make_raw_row("01-04-2025", 1, None, None),
    ]
    date_variants = [
        make_raw_row(day, 1, 200, None)
        for day in ("01-03-2025", "1/3/2025", "2025-03-01")
    ]
    feed_df = make_feed_rows(
        spark,
        biometric=[
            *date_variants,
            make_raw_row("01-03-2025", 1, 200, 0),
            *(invalid_rows + inactive_rows) * 2,
        ],
        demographic=[make_raw_row("01-03-2025", 2, 150, 0)] * 2,
        enrolment=[
            make_raw_row("01-03-2025", 2, None, 150, 0),
            *[make_raw_row("01-03-2025", 3, 1, 2, 3)] * 2,
        ],
    )
    assert tuples(compute_duplicate_row_impact(feed_df)) == [
        (1, "2025-03", 800, 400, "critical", "watchlist"),
        (2, "2025-03", 450, 300, "watchlist", "watchlist"),
        (3, "2025-03", 12, 6, "none", "none"),
    ]
    assert compute_duplicate_row_impact(make_feed_rows(spark)).isEmpty()


def test_both_shuffles_write_fewer_bytes_than_two_panel_baseline(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    feed_df = load_rows(session, sample_dir)
    reports_df = feed_df.where(is_usable()).groupBy(*DAY_KEY, *COUNT_COLUMNS).count()
    feed_filters = [*(col("feed") == name for name in UPDATE_FEEDS), lit(True)]
    total_exprs = (row_total() * col("count"), row_total())
    sums = [
        F.sum(when(condition, total))
        for total in total_exprs
        for condition in feed_filters
    ]

    baseline_month_bytes, baseline_report_bytes = measure_shuffle_write_bytes(
        per_month(reports_df, sums)
    )
    month_bytes, report_bytes = measure_shuffle_write_bytes(
        compute_duplicate_row_impact(feed_df)
    )
    assert (
        month_bytes < 0.8 * baseline_month_bytes
        and report_bytes < baseline_report_bytes
    )
