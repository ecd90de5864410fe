"""Tests for panel construction and data quality checks."""

import pytest

from pinwatch.errors import DataQualityError
from pinwatch.operators import panel, quality
from pinwatch.operators.feed_rows import quarantined_rows, standardized_rows
from pinwatch.schemas import PANEL_KEY
from tests.builders import make_feed_rows, frame, make_raw_row, tuples


@pytest.fixture(scope="module")
def rows(spark):
    return make_feed_rows(
        spark,
        biometric=[
            make_raw_row("01-03-2025", 1, 5, None),
            make_raw_row("01-03-2025", 1, 5, None),
            make_raw_row("2025-03-31", 1, 0, 2),
            make_raw_row("01-03-2025", None, 100, 100),
            make_raw_row("31-02-2025", 1, 1000, 1000),
        ],
        demographic=[
            make_raw_row("1/3/2025", 1, None, None),
            make_raw_row(" ", None, 7, 7),
        ],
        enrolment=[make_raw_row("1/5/2025", 1, 1, 2, 3)],
    )


def test_panel_sums_duplicates_fills_nulls_and_omits_inactive_months(rows):
    assert tuples(panel.build_master_panel(rows)) == [
        (1, "2025-03", 10, 2, 12, 0, 0, 0, 0, 0, 0, 0),
        (1, "2025-05", 0, 0, 0, 0, 0, 0, 1, 2, 3, 6),
    ]


def test_align_feeds_distinguishes_missing_feed_from_null_counts(rows):
    assert tuples(panel.align_feeds(rows)) == [
        (1, "2025-03", 10, 2, 0, 0, None, None, None, 2),
        (1, "2025-05", None, None, None, None, 1, 2, 3, 1),
    ]


def test_panel_build_counts_rejected_rows(rows):
    panel_df, reject_counts_df = panel.build_panel_with_reject_counts(rows, ["feed"])
    assert tuples(panel_df) == tuples(panel.build_master_panel(rows))
    assert tuples(reject_counts_df) == [("biometric", 2), ("demographic", 1)]


def test_every_row_is_either_standardized_or_quarantined(rows):
    reasons = tuples(quarantined_rows(rows), "reason", "total_count")
    assert reasons == [
        ("invalid_date", 2000),
        ("missing_date", 14),
        ("missing_pincode", 200),
    ]
    assert standardized_rows(rows).count() + len(reasons) == rows.count()


def test_date_check_reports_failing_feeds(rows):
    failed_df = quality.date_failures(rows).where("not passed")
    assert tuples(failed_df, "feed", "date_failures") == [
        ("biometric", 1),
        ("demographic", 1),
    ]


@pytest.mark.parametrize(
    ("cells", "message"),
    [
        ([(1, "2025-03", 0)] * 3, "2 rows repeat a key and 0 cells are null"),
        (
            [(1, "2025-03", None), (None, "2025-03", 1)],
            "0 rows repeat a key and 2 cells are null",
        ),
    ],
)
def test_validation_rejects_duplicate_keys_and_nulls(spark, cells, message):
    invalid_df = frame(spark, "pincode bigint, month string, bio_total bigint", cells)
    with pytest.raises(DataQualityError, match=message):
        quality.validate_unique_and_not_null(invalid_df, PANEL_KEY)


def test_reconciliation_detects_missing_panel_month(rows):
    incomplete_df = panel.build_master_panel(rows).where("month != '2025-03'")
    unbalanced_df = quality.reconcile_totals(rows, incomplete_df).where("not balanced")
    assert tuples(unbalanced_df, "measure") == [("bio_adult",), ("bio_child",)]


def test_duplicate_counting_bounds_partition_size_with_skewed_pincode(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "TASK_ROWS", 20)
    hot_key_rows = [
        make_raw_row(f"{day}/3/2025", 0, count, None)
        for day in range(1, 31)
        for count in range(3)
    ]
    other_rows = [make_raw_row("1/3/2025", pincode, 1, 0) for pincode in range(1, 201)]
    feed_df = make_feed_rows(
        spark,
        biometric=[*hot_key_rows, *[hot_key_rows[0]] * 50, *other_rows, other_rows[0]],
    )
    assert (
        max(quality._deduplicate_reports(feed_df).rdd.glom().map(len).collect())
        <= 2 * 20
    )
    assert tuples(
        quality.count_duplicate_keys_by_grain(feed_df).where("row_count > 0")
    ) == [
        ("biometric", "pincode_day", 341, 230, 111, 53),
        ("biometric", "pincode_day_counts", 341, 290, 51, 51),
        ("biometric", "pincode_month", 341, 201, 140, 140),
        ("master", "pincode_month", 201, 201, 0, 1),
    ]
