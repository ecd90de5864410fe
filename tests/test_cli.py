"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from pinwatch.cli import main
from pinwatch.plans.maintain import open_incremental_store, open_panel_store
from pinwatch.queries import consolidation_sql, maintenance_sql
from pinwatch.schemas import FEEDS
from pinwatch.sources.reports import PANEL
from pinwatch.streaming import AlertStream
from tests.builders import month, make_raw_row, make_scored_panel, tuples, write_tables
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def one_row_dir(tmp_path):
    return write_tables(
        tmp_path / "data", biometric_feed=[make_raw_row("01-03-2025", 1, 50, 0)]
    )


def test_stages_run_individually_with_threshold_overrides(run, awkward_dir, tmp_path):
    panel_path = tmp_path / "panel"
    summary_path = tmp_path / "summary"
    panel_metrics = json.loads(run("panel", awkward_dir, panel_path))
    detect_metrics = json.loads(
        run("detect", panel_path, tmp_path, "--set", "critical_volume=1000000")
    )
    assert (
        detect_metrics["summary"]["panel_rows"] == panel_metrics["panel"]["row_count"]
    )
    assert (
        detect_metrics["summary"]["critical_months"] == 0
        and len(detect_metrics["segments"]) == 4
    )
    flag_counts = json.loads(
        run("profile", panel_path, summary_path, "--set", "low_quantile=1")
    )
    assert (
        flag_counts["low_cbcr"]
        == flag_counts["pincodes"]
        == panel_metrics["panel"]["pincodes"]
    )
    assert all(
        json.loads(run("charts", panel_path, summary_path, tmp_path))[
            "written"
        ].values()
    )


def test_panel_reads_feed_from_csv_export(run, empty_dir, tmp_path):
    export_path = tmp_path / "Biometric Updates.csv"
    export_path.write_text(
        "date,state,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,X,400001,3,4\n"
    )
    metrics = json.loads(
        run("panel", empty_dir, tmp_path / "panel", "--biometric", export_path)
    )
    assert [row["bio_total"] for row in metrics["first_rows"]] == [7]


def test_backfill_and_correct_update_stored_panel(spark, run, awkward_dir, tmp_path):
    run("store", awkward_dir, tmp_path)
    run("backfill", awkward_dir, tmp_path, "2025-03", "2025-05")
    run("correct", awkward_dir, tmp_path)
    run("backfill", awkward_dir, tmp_path, "2025-03", "2025-05")
    expected = run_sql(maintenance_sql.CORRECTED_PANEL, awkward_dir)
    assert_same_table(open_panel_store(spark, str(tmp_path)).read(), expected)


def test_load_reports_applied_load_names(spark, run, one_row_dir, tmp_path):
    assert json.loads(run("load", one_row_dir, tmp_path / "store"))["applied"] == [
        "2025-04"
    ]
    assert open_incremental_store(spark, str(tmp_path / "store")).read().count() == 1


def test_stream_processes_available_data_and_stops(spark, run, one_row_dir, tmp_path):
    run(
        "stream",
        "alerts",
        one_row_dir,
        tmp_path / "out",
        "--set",
        "watchlist_volume=50",
    )
    assert tuples(AlertStream(spark, str(tmp_path / "out")).result(), "tier") == [
        ("watchlist",)
    ]


def test_query_prints_or_saves_result(spark, run, awkward_dir, tmp_path):
    assert "bio_child" in run("query", "panel_preview", awkward_dir)
    run("query", "scored_panel", awkward_dir, "--save", tmp_path / "scores")
    expected = run_sql(consolidation_sql.SCORED_PANEL, awkward_dir)
    assert_same_table(spark.read.parquet(str(tmp_path / "scores")), expected)


def test_query_runs_from_saved_panel_only_with_threshold_overrides(
    spark, run, tmp_path
):
    panel_path = tmp_path / "panel"
    output_path = tmp_path / "top"
    months = [month(pincode, bio_adult=pincode, bio_child=5) for pincode in (1, 2, 3)]
    PANEL.write(make_scored_panel(spark, months), str(panel_path))
    run(
        "query",
        "top_churn",
        "--panel",
        panel_path,
        "--set",
        "churn_top10=0.5",
        "--save",
        output_path,
    )
    ranked = tuples(
        spark.read.parquet(str(output_path)), "rank_no", "pincode", "top10_count"
    )
    assert ranked == [(1, 2, 1), (2, 3, 1), (3, 1, 0)]
    assert main(["query", "monthly_feed_sums", "--panel", str(panel_path)]) == 1


def test_query_and_report_run_from_csv_feeds_only(spark, run, tmp_path):
    options = []
    for name, feed in FEEDS.items():
        counts = ["300" if name == "biometric" else "0"] + ["0"] * (len(feed.bands) - 1)
        text = f"date,pincode,{','.join(feed.bands.values())}\n1/3/2025,7,{','.join(counts)}\n"
        (tmp_path / f"{name}.csv").write_text(text)
        options += [f"--{name}", tmp_path / f"{name}.csv"]
    assert "|2025-03|7 " in run("query", "ranked_watchlist", *options)
    run("report", tmp_path / "panel", tmp_path / "report", *options)
    lowest_compliance_df = spark.read.parquet(
        str(tmp_path / "report" / "lowest_compliance")
    )
    assert tuples(lowest_compliance_df) == [(1, 7, 1, 300 / 301, 300 / 301, True)]


def test_register_respects_through_option(run, one_row_dir, tmp_path):
    register_args = ("register", one_row_dir, tmp_path / "register")
    assert json.loads(run(*register_args, "--through", "2025-03"))["runs"] == []
    assert json.loads(run(*register_args))["runs"] == ["2025-04"]


def test_failed_quality_check_logs_error_and_exits_nonzero(
    spark, awkward_dir, tmp_path, caplog
):
    assert main(["audit", awkward_dir, str(tmp_path), "--strict"]) == 1
    assert "rows without a valid date" in caplog.text


@pytest.mark.parametrize("setting", ["gap=0.9", "sync_gap=high", "sync_gap=9"])
def test_invalid_thresholds_are_rejected_before_job_starts(setting):
    with pytest.raises(SystemExit):
        main(["detect", "panel", "out", "--set", setting])
