"""Tests for the publishing jobs: outputs, data quality checks and resume behaviour."""

import json
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from pinwatch import AuditConfig
from pinwatch.errors import DataQualityError
from pinwatch.plans import audit, consolidate, intake, profile, takeover
from pinwatch.plans.charts import OPERATIONAL_CHARTS
from pinwatch.plans.detect import DETECTION_CHARTS
from pinwatch.queries import detection_sql
from pinwatch.queries.inputs import load_rows
from pinwatch.schemas import FEEDS
from pinwatch.sources.feeds import resolve_feed_paths
from pinwatch.sources.reports import PANEL, PIN_SUMMARY
from tests.builders import (
    EXPORT_HEADER,
    add_file,
    frame,
    make_raw_row,
    tuples,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

STAGES = ["consolidate", "detect", "profile", "chart"]

# Synthetic feed file with one valid line and one deliberately invalid line.
FEED_CSV = "date,pincode,bio_age_5_17,bio_age_17_\n1/3/2025,7,1,2\n1/3/2025,7,few,2\n"


@pytest.fixture
def clean_dir(tmp_path):
    rows = [
        make_raw_row("01-03-2025", 2, 1, 1),
        make_raw_row("01-04-2025", 1, 2, None),
        make_raw_row("01-04-2025", None, 9, 9),
    ]
    return write_tables(tmp_path / "data", biometric_feed=rows)


def test_build_panel_reports_output_metrics(spark, clean_dir, tmp_path):
    metrics = consolidate.build_panel(
        spark, clean_dir, str(tmp_path / "panel"), strict=True
    )
    assert metrics["rows_set_aside"] == {
        "biometric": 1,
        "demographic": 0,
        "enrolment": 0,
    }
    months = ["2025-03", "2025-04"]
    assert metrics["panel"] == {
        "row_count": 2,
        "column_count": 12,
        "pincodes": 2,
        "months": months,
    }
    [part_file] = (tmp_path / "panel").glob("*.csv")
    assert pd.read_csv(part_file).to_dict("records") == metrics["first_rows"]


def test_invalid_date_prevents_overwriting_existing_panel(spark, clean_dir, tmp_path):
    panel_path = str(tmp_path / "panel")
    assert (
        tuples(consolidate.gate_panel(spark, clean_dir, panel_path), "panel_written")
        == [(True,)] * 3
    )
    published_rows = tuples(PANEL.read(spark, panel_path))

    new_rows = [
        make_raw_row("31-02-2025", None, 1, 1),
        make_raw_row("1/3/2025", 5, 1, 1),
    ]
    add_file(clean_dir, "demographic_feed", new_rows)
    assert tuples(consolidate.gate_panel(spark, clean_dir, panel_path)) == [
        ("biometric", 3, 0, True, False),
        ("demographic", 2, 1, False, False),
        ("enrolment", 0, 0, True, False),
    ]
    with pytest.raises(DataQualityError, match="demographic"):
        consolidate.build_panel(spark, clean_dir, panel_path, strict=True)
    assert tuples(PANEL.read(spark, panel_path)) == published_rows


def test_malformed_csv_line_is_reported_and_fails_strict_run(
    spark, empty_dir, tmp_path
):
    export_path = tmp_path / "export.csv"
    panel_path = str(tmp_path / "panel")
    export_path.write_text(
        f"{EXPORT_HEADER}\n1/3/2025,A,7,1,2,\n1/3/2025,A,7,1,200,300,\n"
    )
    feed_paths = {**resolve_feed_paths(empty_dir), "biometric": str(export_path)}
    with pytest.raises(DataQualityError, match="'biometric': {'malformed': 1}"):
        consolidate.build_panel(spark, feed_paths, panel_path, strict=True)
    assert not Path(panel_path).exists()
    metrics = consolidate.build_panel(spark, feed_paths, panel_path)
    assert metrics["reasons"]["biometric"] == {"malformed": 1}
    assert [row["bio_total"] for row in metrics["first_rows"]] == [3]


def test_strict_run_reads_each_row_once(spark, clean_dir, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    feed_df = load_rows(spark, clean_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = feed_df.mapInArrow(count_rows, feed_df.schema)
    monkeypatch.setattr(
        consolidate, "read_checked_rows", Mock(return_value=instrumented_df)
    )
    consolidate.build_panel(spark, clean_dir, str(tmp_path / "panel"), strict=True)
    assert rows_read.value == 3


def test_import_tables_accepts_pandas_csv_and_rejects_duplicate_keys(
    spark, clean_dir, tmp_path
):
    source, target = (
        audit.AuditFolder(str(tmp_path / name)) for name in ("ours", "new")
    )
    consolidate.build_panel(spark, clean_dir, source.panel)
    profile.summarize_pincodes(spark, source.panel, source.summary)
    panel_df = PANEL.read(spark, source.panel)
    summary_df = PIN_SUMMARY.read(spark, source.summary)
    paths = [str(tmp_path / "panel.csv"), str(tmp_path / "summary.csv")]
    panel_df.toPandas().astype({"bio_total": float}).iloc[:, ::-1].to_csv(paths[0])
    summary_df.toPandas().rename(columns=str.upper).to_csv(paths[1])
    assert takeover.import_tables(spark, *paths, target.root).count() == 2
    assert tuples(PANEL.read(spark, target.panel)) == tuples(panel_df)
    assert tuples(PIN_SUMMARY.read(spark, target.summary)) == tuples(summary_df)

    summary_df.union(summary_df).toPandas().to_csv(paths[1])
    with pytest.raises(DataQualityError, match="2 rows repeat a key"):
        takeover.import_tables(spark, *paths)


def test_build_from_deliveries_requires_all_feeds_and_reports_rejects(spark, tmp_path):
    deliveries_dir = tmp_path / "deliveries"
    panel_path = str(tmp_path / "panel")
    (deliveries_dir / "feed=biometric").mkdir(parents=True)
    (deliveries_dir / "feed=biometric" / "office 7.csv").write_text(FEED_CSV)
    (deliveries_dir / "feed=biometric" / "misfiled.csv").write_text(
        "date,pincode,age_0_5\n1/3/2025,7,1"
    )
    (deliveries_dir / "feed=biometric" / "no bytes.csv").touch()
    with pytest.raises(FileNotFoundError, match="demographic"):
        consolidate.build_panel_from_deliveries(spark, str(deliveries_dir), panel_path)

    for name in FEEDS:
        (deliveries_dir / f"feed={name}").mkdir(exist_ok=True)
    metrics = consolidate.build_panel_from_deliveries(
        spark, str(deliveries_dir), panel_path
    )
    assert metrics["files_set_aside"] == {"missing_column": 1, "empty": 1}
    assert metrics["lines_set_aside"] == {"bad_number": 1}
    assert tuples(PANEL.read(spark, panel_path), "pincode", "month", "bio_total") == [
        (7, "2025-03", 3)
    ]


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [(1, "biometric", FEED_CSV), (2, "biometric", None)]
    files_df = frame(spark, "file_id bigint, feed string, csv_text string", rows)
    intake.ingest_files(files_df, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert tuples(quarantine_df, "file_id", "line", "reason") == [
        (1, "1/3/2025,7,few,2", "bad_number"),
        (2, None, "empty"),
    ]


def test_standardized_rows_are_partitioned_by_month(spark, clean_dir, tmp_path):
    intake.write_standardized(load_rows(spark, clean_dir), str(tmp_path / "rows"))
    march_df = spark.read.parquet(str(tmp_path / "rows" / "month=2025-03"))
    assert tuples(march_df, "pincode", "lag_days") == [(2, 31)]


def runs(output_dir: Path) -> dict[str, str]:
    receipts = {
        path.stem: json.loads(path.read_text())
        for path in output_dir.glob("receipts/*.json")
    }
    return {stage: receipt["run"] for stage, receipt in receipts.items() if receipt}


def test_failed_quality_check_aborts_audit_before_writing_output(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(DataQualityError):
        audit.run_audit(spark, awkward_dir, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["receipts"] and not runs(
        tmp_path
    )


def test_audit_resumes_at_first_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = run_sql(detection_sql.KEY_RESULTS, awkward_dir)

    def run_and_list_stages():
        previous_runs = runs(tmp_path)
        assert_same_table(audit.run_audit(spark, awkward_dir, str(tmp_path)), expected)
        return [
            stage
            for stage in STAGES
            if runs(tmp_path)[stage] != previous_runs.get(stage)
        ]

    with monkeypatch.context() as patch:
        patch.setattr(audit, "summarize_pincodes", Mock(side_effect=KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_and_list_stages()
    assert run_and_list_stages() == ["profile", "chart"]
    assert run_and_list_stages() == []

    (tmp_path / "charts" / "identity_churn" / "_SUCCESS").unlink()
    assert run_and_list_stages() == ["chart"]
    written_tables = {marker.parent.name for marker in tmp_path.rglob("_SUCCESS")}
    assert written_tables == {
        *("panel", "critical_months", "audit_targets", "pin_summary"),
        *(*DETECTION_CHARTS, *OPERATIONAL_CHARTS),
        *("child_compliance_density", "enrol_saturation_density"),
    }


def test_threshold_or_input_changes_invalidate_completed_stages(
    spark, clean_dir, tmp_path, monkeypatch
):
    mock_job = Mock(return_value={})
    for name in ("build_panel", "detect_ghosts", "summarize_pincodes", "build_charts"):
        monkeypatch.setattr(audit, name, mock_job)
    monkeypatch.setattr(audit, "key_results", Mock())
    monkeypatch.setattr(audit.filesystem, "is_complete", Mock(return_value=True))

    def run_and_count_stages(**options):
        mock_job.reset_mock()
        audit.run_audit(spark, clean_dir, str(tmp_path / "out"), **options)
        return mock_job.call_count

    assert [
        run_and_count_stages(),
        run_and_count_stages(),
        run_and_count_stages(resume=False),
    ] == [4, 0, 4]
    assert run_and_count_stages(config=AuditConfig(sync_gap=0.9)) == 3
    add_file(clean_dir, "enrolment_feed", [make_raw_row("1/3/2025", 5, 1, 1, 1)])
    assert run_and_count_stages(config=AuditConfig(sync_gap=0.9)) == 4


def test_same_size_edit_to_nested_file_changes_fingerprint(spark, tmp_path):
    export_path = tmp_path / "2025" / "march.csv"
    export_path.parent.mkdir()
    export_path.write_text("1/3/2025,7,100,0")
    original_fingerprint = audit.filesystem.fingerprint_files(spark, [str(tmp_path)])
    assert (
        audit.filesystem.fingerprint_files(spark, [str(tmp_path)])
        == original_fingerprint
    )
    export_path.write_text("1/3/2025,7,900,0")
    assert (
        audit.filesystem.fingerprint_files(spark, [str(tmp_path)])
        != original_fingerprint
    )
