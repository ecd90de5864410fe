"""Tests for audit targets, ghost streaks and missing months."""

from pinwatch import AuditConfig
from pinwatch.operators import alerts, districts, timelines
from tests.builders import frame, month, make_scored_panel, tuples


def test_targets_require_two_critical_months_not_necessarily_consecutive(spark):
    panel_df = make_scored_panel(
        spark,
        [
            month(1, "2025-03", bio_adult=600),
            month(1, "2025-09", demo_adult=700),
            month(2, "2025-03", bio_adult=600),
            month(2, "2025-04", bio_adult=500),
        ],
    )
    assert tuples(alerts.repeat_offenders(panel_df)) == [(1, 2, 1300)]
    lower_threshold_config = AuditConfig(critical_volume=499)
    assert tuples(
        alerts.repeat_offenders(panel_df, lower_threshold_config), "pincode"
    ) == [(1,), (2,)]


def test_streaks_span_year_boundaries_and_report_outcome(spark):
    next_month_counts = {
        2: {"bio_adult": 1},
        3: {"bio_adult": 300},
        4: {"bio_adult": 100},
    }
    months = [
        month(1, name, bio_adult=600) for name in ("2025-10", "2025-12", "2026-01")
    ]
    for pincode, counts in next_month_counts.items():
        months += [
            month(pincode, "2025-03", bio_adult=600),
            month(pincode, "2025-04", **counts),
        ]
    assert tuples(timelines.find_ghost_streaks(make_scored_panel(spark, months))) == [
        (1, "2025-10", "2025-10", 1, 600, "absent"),
        (1, "2025-12", "2026-01", 2, 1200, "ongoing"),
        (2, "2025-03", "2025-03", 1, 600, "healthy"),
        (3, "2025-03", "2025-03", 1, 600, "watchlist"),
        (4, "2025-03", "2025-03", 1, 600, "low_volume"),
    ]


def test_gaps_start_after_first_month_and_exclude_zero_count_months(spark):
    months = [
        month(1, "2025-10", bio_adult=9),
        month(1, "2026-02"),
        month(2, "2025-12"),
    ]
    assert tuples(timelines.find_missing_months(make_scored_panel(spark, months))) == [
        (1, "2025-11", "2026-01", 3, True, 9),
        (2, "2026-01", "2026-02", 2, False, 0),
    ]


def test_only_district_wide_outages_exclude_critical_months(spark):
    pincode_districts = [(1, 10), (2, 10), (3, 20), (4, None), (5, None)]
    directory_df = frame(spark, "pincode bigint, district_id bigint", pincode_districts)
    months = [
        month(n, name, bio_adult=600)
        for n in (1, 3, 4, 5)
        for name in ("2025-03", "2025-04")
    ]
    months += [month(2, "2025-03", bio_adult=5), month(2, "2025-04", demo_adult=1)]
    assert tuples(
        districts.outage_screened_targets(
            make_scored_panel(spark, months), directory_df
        )
    ) == [
        (1, 10, 2, 1, False),
        (3, 20, 2, 0, True),
        (4, None, 2, 0, True),
        (5, None, 2, 0, True),
    ]
