"""Tests for source readers and table writers. All file contents are synthetic."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pinwatch import workspace
from pinwatch.errors import DataQualityError
from pinwatch.operators.deliveries import parse_files
from pinwatch.operators.feed_rows import (
    quarantined_rows,
    union_feeds,
    standardized_rows,
)
from pinwatch.schemas import BIOMETRIC
from pinwatch.sources import deliveries
from pinwatch.sources.feeds import check_feeds, resolve_feed_paths, read_csv_feed
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.sources.reports import CsvTable
from pinwatch.sources.tables import save_table
from tests.builders import EDGE_CASE_FILES, EXPORT_HEADER, EXPORT_LINES, frame, tuples

SCHEMA = {
    "pincode": "bigint",
    "months": "bigint",
    "median_bdr": "double",
    "high": "boolean",
}
REPORT_TABLE = CsvTable(
    "report", {**SCHEMA, "category": "string"}, ["pincode"], largest_first="months"
)


def write_csv_file(tmp_path, text):
    path = tmp_path / "table.csv"
    path.write_text(text)
    return str(path)


def test_csv_feed_resolves_columns_by_name(spark, tmp_path):
    text = 'state,bio_age_17_,pincode,date,bio_age_5_17\n"A, ""B""",12.0,400001,1/3/2025, \n'
    feed_df = read_csv_feed(spark, write_csv_file(tmp_path, text), BIOMETRIC)
    assert feed_df.dtypes == [*BIOMETRIC.layout.items(), ("line_problem", "string")]
    assert tuples(feed_df.drop("received_at")) == [
        ("1/3/2025", 400001, None, 12, None, None)
    ]


def test_quoted_newline_requires_multi_line_option(spark, tmp_path):
    text = (
        'date,pincode,remark,bio_age_5_17,bio_age_17_\n1/3/2025,1,"late\nsorry",2,3\n'
    )
    feed_df = read_csv_feed(
        spark, write_csv_file(tmp_path, text), BIOMETRIC, multi_line=True
    )
    assert tuples(feed_df.drop("received_at")) == [
        ("1/3/2025", 1, 2, 3, "late\nsorry", None)
    ]
    single_line_df = read_csv_feed(spark, write_csv_file(tmp_path, text), BIOMETRIC)
    assert tuples(single_line_df, "line_problem") == [("malformed",)] * 2


def test_unclosed_quote_raises_in_multi_line_mode(spark, tmp_path):
    path = write_csv_file(
        tmp_path, f'{EXPORT_HEADER}\n1/3/2025,A,1,2,3,"open\n1/3/2025,A,1,2,3,\n'
    )
    with pytest.raises(PySparkException, match="a quote is not closed"):
        read_csv_feed(spark, path, BIOMETRIC, multi_line=True).collect()


def test_every_export_line_is_standardized_or_quarantined(spark, tmp_path):
    path = write_csv_file(tmp_path, "\n".join([EXPORT_HEADER, *EXPORT_LINES]))
    feed_df = union_feeds({"biometric": read_csv_feed(spark, path, BIOMETRIC)})
    assert tuples(standardized_rows(feed_df), "child_count") == [(1,), (10,), (100,)]
    quarantined = tuples(quarantined_rows(feed_df), "reason", "remark")
    assert [reason for reason, _ in quarantined] == sorted(
        filter(None, EXPORT_LINES.values())
    )
    assert all(EXPORT_LINES[line] == reason for reason, line in quarantined if line)
    assert feed_df.count() == len(EXPORT_LINES)


def test_large_export_with_unbalanced_quotes_splits_without_data_loss(spark, tmp_path):
    lines = [EXPORT_HEADER, *list(EXPORT_LINES)[:2], *["01-03-2025,A,1,1,0,"] * 20_000]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    feed_df = read_csv_feed(
        session, write_csv_file(tmp_path, "\n".join(lines)), BIOMETRIC
    )
    by_partition_df = feed_df.selectExpr("spark_partition_id() as task", "bio_age_5_17")
    assert by_partition_df.selectExpr(
        "count(distinct task)", "sum(bio_age_5_17)"
    ).first() == (4, 20_011)


def test_csv_feed_accepts_any_bigint_pincode(spark, tmp_path):
    path = write_csv_file(
        tmp_path, f"date,pincode,bio_age_5_17,bio_age_17_\n,-5,,\n,{2**63 - 1}.0,,\n"
    )
    assert tuples(read_csv_feed(spark, path, BIOMETRIC), "pincode") == [
        (-5,),
        (2**63 - 1,),
    ]


def test_csv_feed_with_missing_column_raises(spark, tmp_path):
    with pytest.raises(DataQualityError, match="bio_age_17_"):
        read_csv_feed(
            spark, write_csv_file(tmp_path, "date,pincode,bio_age_5_17\n"), BIOMETRIC
        )


def test_check_feeds_rejects_missing_path_and_schema_mismatch(spark, empty_dir):
    paths = resolve_feed_paths(empty_dir)
    with pytest.raises(FileNotFoundError, match="enrolment feed"):
        check_feeds(spark, {**paths, "enrolment": f"{empty_dir}/nowhere"})
    with pytest.raises(DataQualityError, match="bio_age_5_17"):
        check_feeds(spark, {**paths, "biometric": paths["demographic"]})


def test_report_is_sorted_and_round_trips_losslessly(spark, tmp_path):
    rows = [
        (1, 2, 1 / 3, True, 'a, "b"'),
        (2, 2**62 + 1, 1e-7, False, None),
        (3, 2, None, True, "c"),
    ]
    schema = ", ".join(map(" ".join, REPORT_TABLE.layout.items()))
    for _ in range(2):
        REPORT_TABLE.write(frame(spark, schema, rows), str(tmp_path / "report"))
    assert tuples(REPORT_TABLE.read(spark, str(tmp_path / "report"))) == rows
    [part_file] = (tmp_path / "report").glob("*.csv")
    assert [line.split(",")[0] for line in part_file.read_text().splitlines()] == [
        "pincode",
        *"213",
    ]


def test_reads_report_written_by_pandas(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "pincode,months,median_BDR,high,Category\n7,2012.0,,True,x\n"
    )
    assert tuples(REPORT_TABLE.read(spark, path)) == [(7, 2012, None, True, "x")]


def test_report_resolves_columns_by_name_and_ignores_extras(spark, tmp_path):
    text = "note.1,category,months,high,pincode,median_bdr\nx,y,1.2E7,False,9007199254740993.0,.5\n"
    rows = tuples(REPORT_TABLE.read(spark, write_csv_file(tmp_path, text)))
    assert rows == [(2**53 + 1, 12_000_000, 0.5, False, "y")]


def test_report_with_missing_column_raises(spark, tmp_path):
    with pytest.raises(DataQualityError, match="months"):
        REPORT_TABLE.read(
            spark,
            write_csv_file(tmp_path, "pincode,median_bdr,high,category\n7,,true,x\n"),
        )


@pytest.mark.parametrize(
    ("column", "text"),
    [
        *[
            ("months", text)
            for text in ("12.9", "3.junk", "1.25E1", "1E-50", "1E19", ".", "E3")
        ],
        ("months", f"1.{'0' * 45}1"),
        ("median_bdr", "high"),
        ("high", "maybe"),
    ],
)
def test_unparseable_report_value_raises_instead_of_truncating(
    spark, tmp_path, column, text
):
    cells = {**dict.fromkeys(REPORT_TABLE.layout, "1"), column: text}
    path = write_csv_file(tmp_path, f"{','.join(cells)}\n{','.join(cells.values())}\n")
    with pytest.raises(PySparkException, match=f"unreadable {column}: {text}"):
        REPORT_TABLE.read(spark, path).collect()


def test_partially_written_report_raises(spark, tmp_path):
    write_csv_file(tmp_path, "pincode,months,median_bdr,high,category\n")
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        REPORT_TABLE.read(spark, str(tmp_path))


def test_save_table_overwrites_only_previous_version_of_table(spark, tmp_path):
    unrelated_file = write_csv_file(tmp_path, "not an output")
    path = str(tmp_path / "table")
    for num_rows in (3, 1):
        saved_df = save_table(
            spark.range(num_rows).selectExpr("id", "id as part"), path, ["part"]
        )
    for existing_path in (unrelated_file, str(tmp_path), path):
        with pytest.raises(FileExistsError, match="not a table that can be replaced"):
            save_table(spark.range(1), existing_path)
    assert (
        tuples(saved_df) == [(0, 0)]
        and Path(unrelated_file).read_text() == "not an output"
    )


def test_unpack_deliveries_is_idempotent_and_matches_archive(spark, tmp_path):
    rows = [(file_id, *file) for file_id, file in enumerate(EDGE_CASE_FILES)]
    archive_df = frame(spark, "file_id bigint, feed string, csv_text string", rows)
    output_dir = str(tmp_path / "new deliveries, 100% é+")
    deliveries.unpack_deliveries(archive_df.where("file_id < 5"), output_dir)
    initial_files = set(Path(output_dir).rglob("part-*"))
    deliveries.unpack_deliveries(archive_df, output_dir)
    columns = (
        "file_id",
        "file_problem",
        "status",
        "line",
        "pincode",
        "activity_day",
        "adult_count",
    )
    unpacked_df = deliveries.read_deliveries(spark, output_dir)
    assert tuples(parse_files(unpacked_df), *columns) == tuples(
        parse_files(archive_df), *columns
    )
    assert initial_files < set(Path(output_dir).rglob("part-*"))


def test_unpack_creates_one_file_per_delivery_and_few_directories(spark, tmp_path):
    archive_df = spark.range(200).selectExpr(
        "id file_id", "'biometric' feed", "string(id) csv_text"
    )
    deliveries.unpack_deliveries(archive_df, str(tmp_path))
    created_paths = list(tmp_path.rglob("*"))
    assert len(created_paths) < 250
    assert sorted(
        int(path.read_text()) for path in created_paths if path.is_file()
    ) == list(range(200))


def test_unpack_output_matches_on_mounted_and_remote_file_systems(
    spark, tmp_path, monkeypatch
):
    rows = [
        (-1, "biometric", "é\r"),
        (2, None, None),
        (3, "../a b", ""),
        (None, "enrolment", "x"),
    ]
    archive_df = frame(
        spark, "file_id bigint, feed string, csv_text string", [*rows, rows[0]]
    )

    def unpack_and_read(output_dir):
        deliveries.unpack_deliveries(archive_df.where("file_id = 2"), output_dir)
        deliveries.unpack_deliveries(archive_df, output_dir)
        return tuples(deliveries.read_deliveries(spark, output_dir).drop("file_path"))

    mounted_rows = unpack_and_read(f"file://{tmp_path}/mounted")
    monkeypatch.setattr(deliveries, "mounted_path", lambda *_: None)
    assert len(mounted_rows) == 4 and mounted_rows == unpack_and_read(
        f"{tmp_path}/remote"
    )


def test_finds_empty_deliveries_without_collecting_all_file_names(
    spark, tmp_path, monkeypatch
):
    Path(tmp_path, "feed=biometric").mkdir()
    for name, content in {"a+b é.csv": b"", "c+d é.csv": b"date"}.items():
        Path(tmp_path, "feed=biometric", name).write_bytes(content)
    monkeypatch.setattr(
        type(spark.range(0)), "inputFiles", Mock(side_effect=AssertionError)
    )
    empty_files_df = deliveries.read_empty_deliveries(spark, str(tmp_path))
    assert tuples(empty_files_df, "file_path") == [
        (f"file:{tmp_path}/feed=biometric/a+b é.csv",)
    ]


@pytest.fixture
def table(spark, tmp_path):
    schema = {"month": "string", "value": "bigint"}
    return KeyedTable(
        spark, str(tmp_path / "my table"), schema, ["month"], ["month"], 2
    )


def commit(table, label, **values):
    """Upsert a value for each given month of 2025, e.g. ``m01=1``; None deletes the month."""
    rows = [
        (f"2025-{name[1:]}", value, value is None) for name, value in values.items()
    ]
    table.commit(
        label, frame(table.spark, "month string, value bigint, deleted boolean", rows)
    )


def test_commits_upsert_and_delete_across_snapshots(table):
    assert tuples(table.read()) == []
    state = {}
    steps = [
        {"m01": 1, "m02": 2},
        {},
        {"m01": 3},
        {"m02": None},
        {"m03": 4},
        {"m02": 5},
    ]
    for i, values in enumerate(steps):
        commit(table, f"step-{i}", **values)
        state |= values
        expected = [
            (f"2025-{name[1:]}", value)
            for name, value in state.items()
            if value is not None
        ]
        assert tuples(table.read()) == expected
    assert table.labels() == [f"step-{i}" for i in range(len(steps))]
    assert table.history().count() == sum(map(len, steps))
    assert not any("step-0" in path for path in table.read().inputFiles())


def test_versions_are_merged_on_read_and_in_snapshots(table):
    max_table = replace(table, combine={"value": F.max})
    for i, value in enumerate([1, 9, 2, 3]):
        commit(max_table, f"step-{i}", m01=value)
    assert tuples(max_table.read()) == [("2025-01", 9)]
    assert tuples(max_table.read(merged=False)) == [("2025-01", 3), ("2025-01", 9)]


def test_writer_removes_only_its_own_superseded_snapshots(table):
    for i in range(4):
        commit(replace(table), f"earlier-{i}", m01=i)
    for i in range(8):
        commit(table, f"step-{i}", m02=i)
    snapshots = {path.parent.name for path in Path(table.path).glob("*/label=snapshot")}
    assert snapshots == {"commit=3", "commit=12", "commit=15"}
    Path(table.path, "_latest").unlink()
    assert tuples(table.read()) == [("2025-01", 3), ("2025-02", 7)]
    assert table.history().count() == 12 and table.last_label() == "step-7"


def test_commit_without_success_marker_is_ignored(table):
    commit(table, "first", m01=1)
    commit(table, "second", m01=2, m02=2)
    next(Path(table.path).glob("*/label=second/_SUCCESS")).unlink()
    assert (table.labels(), tuples(table.read())) == (["first"], [("2025-01", 1)])
    commit(table, "second", m01=3)
    assert tuples(table.read()) == [("2025-01", 3)]


@pytest.mark.parametrize("label", ["", "a/b", "snapshot"])
def test_commit_rejects_invalid_label(table, label):
    with pytest.raises(ValueError, match="label"):
        commit(table, label)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = workspace.new_scratch_folder(spark)
    second_dir = workspace.new_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
