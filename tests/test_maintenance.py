"""Tests for incremental loads, backfills and corrections of a stored panel."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from pinwatch.errors import DataQualityError
from pinwatch.operators import revisions
from pinwatch.operators.panel import build_master_panel
from pinwatch.plans import maintain
from pinwatch.schemas import INPUT_TABLES, PANEL
from pinwatch.sources.keyed_table import KeyedTable
from tests.builders import make_arrow_table, make_feed_rows, make_raw_row, tuples

APRIL = datetime(2025, 4, 30, 23, 59)
JUNE = datetime(2025, 6, 1)
SELECTED_COLUMNS = ("pincode", "month", "bio_total")


def make_correction_row(
    correction_id, pincode, day, kind, child_count=None, issued=JUNE, feed="biometric"
):
    return (correction_id, feed, pincode, day, kind, 99, child_count, None, issued)


def make_corrections_df(spark, issued):
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES["feed_corrections"], issued)
    )


@pytest.fixture(scope="module")
def rows(spark):
    raw_rows = [
        make_raw_row("01-03-2025", 1, 1, 0, received=APRIL),
        make_raw_row("01-04-2025", 1, 10, 0, received=APRIL),
        make_raw_row("02-03-2025", 1, 100, 0, received=JUNE),
        make_raw_row("01-05-2025", 2, 1000, 0, received=JUNE),
    ]
    return make_feed_rows(spark, biometric=raw_rows)


def test_loads_are_idempotent_and_rewrite_only_affected_months(spark, rows, tmp_path):
    store = maintain.open_incremental_store(spark, str(tmp_path))
    april_df = rows.where("month(received_at) = 4")
    assert maintain.apply_load(store, "2025-04", april_df)
    assert not maintain.apply_load(store, "2025-04", april_df)
    metrics = maintain.apply_monthly_loads(store, rows)
    assert metrics == {"applied": ["2025-06"], "skipped": ["2025-04"]}
    assert maintain.apply_monthly_loads(store, rows)["applied"] == []
    assert tuples(store.read(), *SELECTED_COLUMNS, "loads", "last_load") == [
        (1, "2025-03", 101, 2, "2025-06"),
        (1, "2025-04", 10, 1, "2025-04"),
        (2, "2025-05", 1000, 1, "2025-06"),
    ]
    rewritten_df = store.history().where("label = 'load-2025-06'")
    assert tuples(rewritten_df, "month") == [("2025-03",), ("2025-05",)]


def test_reloading_month_accepts_new_rows_and_rejects_backdated_rows(spark, tmp_path):
    store = maintain.open_incremental_store(spark, str(tmp_path))
    raw_rows = []
    for day, txn_count in [(2, 10), (21, 500), (30, 7)]:
        raw_rows.append(
            make_raw_row("01-04-2025", 1, txn_count, 0, received=datetime(2025, 4, day))
        )
        feed_df = make_feed_rows(spark, biometric=raw_rows)
        assert maintain.apply_monthly_loads(store, feed_df)["applied"] == ["2025-04"]
    assert tuples(store.read(), *PANEL) == tuples(build_master_panel(feed_df))
    assert tuples(store.read(), "bio_total", "loads") == [(517, 1)]

    backdated_row = make_raw_row("01-04-2025", 1, 3, 0, received=datetime(2025, 4, 3))
    with pytest.raises(DataQualityError, match="load 2025-04 was applied as"):
        maintain.apply_monthly_loads(
            store, make_feed_rows(spark, biometric=[*raw_rows, backdated_row])
        )
    assert tuples(store.read(), "bio_total") == [(517,)]


def test_interrupted_loads_resume_without_data_loss_or_duplicates(
    spark, rows, tmp_path, monkeypatch
):
    store = maintain.open_incremental_store(spark, str(tmp_path / "stopped"))
    original_commit = KeyedTable.commit

    def commit_and_interrupt(*args):
        original_commit(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "commit", commit_and_interrupt)
        maintain.apply_monthly_loads(store, rows)
    assert tuples(store.read(), *SELECTED_COLUMNS) == [
        (1, "2025-03", 1),
        (1, "2025-04", 10),
    ]

    assert maintain.apply_monthly_loads(store, rows)["applied"] == ["2025-06"]
    baseline_store = maintain.open_incremental_store(spark, str(tmp_path / "unbroken"))
    maintain.apply_monthly_loads(baseline_store, rows)
    assert tuples(store.read()) == tuples(baseline_store.read())


def test_backfill_overwrites_only_requested_range(spark, rows, tmp_path):
    store = maintain.open_panel_store(spark, str(tmp_path))
    maintain.refresh_panel(store, rows, received_before=JUNE.date())
    without_april_df = rows.where("date_text != '01-04-2025'")
    maintain.backfill_months(store, without_april_df, "2025-03", "2025-04")
    assert tuples(store.read(), *SELECTED_COLUMNS) == [(1, "2025-03", 101)]

    history_count = store.history().count()
    maintain.backfill_months(store, without_april_df, "2025-03", "2025-04")
    assert store.history().count() == history_count
    with pytest.raises(ValueError, match="empty"):
        maintain.backfill_months(store, rows, "2025-04", "2025-03")


@pytest.mark.parametrize("broadcast_days", [0, 1000])
def test_latest_corrections_upsert_and_delete_rows(
    spark, rows, tmp_path, monkeypatch, broadcast_days
):
    monkeypatch.setattr(revisions, "BROADCAST_DAYS", broadcast_days)
    correction_rows = [
        make_correction_row(9, 1, date(2025, 3, 1), "withdraw", issued=APRIL),
        make_correction_row(1, 1, date(2025, 3, 1), "replace", 4),
        *[make_correction_row(2, 1, date(2025, 3, 1), "replace", 5)] * 2,
        *[make_correction_row(3, 1, date(2025, 3, 1), "pending", 6)] * 2,
        make_correction_row(4, 1, date(2025, 4, 1), "withdraw"),
        make_correction_row(5, 3, date(2025, 7, 1), "replace"),
        make_correction_row(6, 4, date(2025, 7, 1), "withdraw"),
        make_correction_row(7, 2, date(2025, 5, 1), "withdraw", feed="Biometric"),
    ]
    corrections_df = make_corrections_df(spark, correction_rows)
    store = maintain.open_panel_store(spark, str(tmp_path))
    maintain.refresh_panel(store, rows)
    for _ in range(2):
        metrics = maintain.apply_corrections(store, rows, corrections_df)
        assert metrics["ignored"] == {"unknown_kind": 1, "unknown_feed": 1}
        expected = [(1, "2025-03", 105), (2, "2025-05", 1000), (3, "2025-07", 0)]
        assert tuples(store.read(), *SELECTED_COLUMNS) == expected
        assert store.history().where("label = 'corrections'").count() == 3


def test_backfill_preserves_corrections_or_raises(spark, rows, tmp_path):
    store = maintain.open_panel_store(spark, str(tmp_path))
    corrections_df = make_corrections_df(
        spark, [make_correction_row(1, 2, date(2025, 5, 1), "replace", 9)]
    )
    maintain.refresh_panel(store, rows)
    maintain.apply_corrections(store, rows, corrections_df)
    with pytest.raises(DataQualityError, match="would undo"):
        maintain.backfill_months(store, rows, "2025-05", "2025-05")
    maintain.backfill_months(store, rows, "2025-05", "2025-05", corrections_df)
    assert tuples(store.read().where("pincode = 2"), "bio_total") == [(9,)]


@pytest.mark.parametrize("broadcast_days", [0, 1000])
def test_register_extends_incrementally_and_preserves_closed_entries(
    spark, tmp_path, monkeypatch, broadcast_days
):
    monkeypatch.setattr(revisions, "BROADCAST_DAYS", broadcast_days)

    def make_critical_row(month, received_month):
        return make_raw_row(
            f"1/{month}/2025", 1, 600, 0, received=datetime(2025, received_month, 2)
        )

    raw_rows = [
        make_critical_row(3, 3),
        make_critical_row(4, 4),
        make_critical_row(6, 6),
        make_critical_row(6, 9),
    ]
    corrections_df = make_corrections_df(
        spark,
        [
            make_correction_row(
                1, 1, date(2025, 3, 1), "withdraw", issued=datetime(2025, 8, 1)
            ),
            make_correction_row(
                2, 1, date(2025, 6, 1), "replace", 500, issued=datetime(2025, 8, 9)
            ),
            make_correction_row(
                3, 1, date(2025, 3, 1), "replace", 501, issued=datetime(2025, 11, 1)
            ),
        ],
    )
    register = maintain.open_target_register(spark, str(tmp_path))

    def extend(biometric_rows, through=None):
        feed_df = make_feed_rows(spark, biometric=biometric_rows)
        return maintain.extend_register(register, feed_df, corrections_df, through)[
            "runs"
        ]

    assert extend(raw_rows, through="2025-05") == ["2025-03", "2025-04"]
    assert tuples(register.read()) == [(1, "2025-04", None, 2, "current")]
    assert extend(raw_rows) == ["2025-06", "2025-08", "2025-09", "2025-11"]
    assert extend(raw_rows) == []
    closed_entries = [
        (1, "2025-04", "2025-06", 2, "recounted"),
        (1, "2025-06", "2025-08", 3, "cleared"),
    ]
    assert tuples(register.read()) == [
        *closed_entries,
        (1, "2025-11", None, 2, "current"),
    ]

    invalid_row = make_raw_row(None, None, 1, 1, received=datetime(2025, 12, 1))
    assert extend([make_critical_row(3, 3), invalid_row]) == ["2025-12"]
    assert tuples(register.read()) == [
        *closed_entries,
        (1, "2025-11", "2025-12", 2, "cleared"),
    ]


@pytest.fixture
def summed_by_day(monkeypatch):
    """Disable correction broadcasts and return a callable listing pincodes passed to daily_sums."""
    daily_sums_spy = Mock(wraps=revisions.daily_sums)
    monkeypatch.setattr(revisions, "BROADCAST_DAYS", 0)
    monkeypatch.setattr(revisions, "daily_sums", daily_sums_spy)
    return lambda: tuples(daily_sums_spy.call_args.args[0], "pincode")


@pytest.fixture(scope="module")
def one_withdrawal(spark):
    """Return feed rows for 20 pincodes with two critical months each, and a single withdrawal."""
    days = ("1/3/2025", "1/4/2025")
    raw_rows = [
        make_raw_row(day, pincode, 600, 0, received=APRIL)
        for pincode in range(20)
        for day in days
    ]
    correction_rows = [make_correction_row(1, 7, date(2025, 3, 1), "withdraw")]
    return make_feed_rows(spark, biometric=raw_rows), make_corrections_df(
        spark, correction_rows
    )


def test_apply_corrections_joins_only_corrected_days(
    spark, tmp_path, one_withdrawal, summed_by_day
):
    store = maintain.open_panel_store(spark, str(tmp_path))
    maintain.refresh_panel(store, one_withdrawal[0])
    maintain.apply_corrections(store, *one_withdrawal)
    assert tuples(store.read().where("pincode = 7"), *SELECTED_COLUMNS) == [
        (7, "2025-04", 600)
    ]
    assert summed_by_day() == [(7,)]


def test_alert_changes_join_only_corrected_days(one_withdrawal, summed_by_day):
    changes_df = revisions.compute_correction_alert_changes(*one_withdrawal)
    assert tuples(changes_df) == [(7, "2025-03", "critical", "none", 600, None)]
    assert summed_by_day() == [(7,)]


@pytest.mark.parametrize("broadcast_days", [0, 1000])
def test_alert_changes_aggregate_only_corrected_months(
    spark, monkeypatch, broadcast_days
):
    per_month_spy = Mock(wraps=revisions.per_month)
    monkeypatch.setattr(revisions, "BROADCAST_DAYS", broadcast_days)
    monkeypatch.setattr(revisions, "per_month", per_month_spy)
    days = ("1/3/2025", "31/3/2025", "1/4/2025")
    feed_df = make_feed_rows(
        spark,
        biometric=[
            make_raw_row(day, pincode, 300, 0) for pincode in range(20) for day in days
        ],
        demographic=[make_raw_row("9/3/2025", pincode, 5, 0) for pincode in range(20)],
    )
    correction_rows = [
        make_correction_row(1, 7, date(2025, 3, 31), "withdraw"),
        make_correction_row(2, 8, date(2025, 5, 2), "replace", 501),
    ]
    assert tuples(
        revisions.compute_correction_alert_changes(
            feed_df, make_corrections_df(spark, correction_rows)
        )
    ) == [
        (7, "2025-03", "critical", "watchlist", 605, 305),
        (8, "2025-05", "none", "critical", None, 501),
    ]
    aggregation_input_df = per_month_spy.call_args.args[0].selectExpr(
        "pincode", "month(activity_day) as month"
    )
    assert set(tuples(aggregation_input_df)) == {(7, 3), (8, 5)}


def test_register_joins_only_corrected_days(
    spark, tmp_path, one_withdrawal, summed_by_day
):
    register = maintain.open_target_register(spark, str(tmp_path))
    maintain.extend_register(register, *one_withdrawal)
    closed_df = register.read().where("outcome != 'current'")
    assert tuples(closed_df) == [(7, "2025-04", "2025-06", 2, "cleared")]
    assert summed_by_day() == [(7,)]
