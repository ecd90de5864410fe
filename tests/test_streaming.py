"""Tests for the streaming jobs, which are stopped and restarted between deliveries."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pinwatch import streaming
from pinwatch.sources.deliveries import stream_deliveries, unpack_deliveries
from pinwatch.sources.feeds import resolve_feed_paths
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.streaming.job import upsert_into
from pinwatch.streaming.silences import activity_spans
from tests.builders import add_file, frame, make_raw_row, tuples, write_tables


@pytest.fixture
def session(spark):
    """Return a session with few state partitions, since each writes a file per micro-batch."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", "2")
    return stream_session


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def landing(tmp_path):
    return write_tables(tmp_path / "landing")


@pytest.fixture
def deliver(session, landing):
    """Provide a helper that appends feed rows, runs a job on them and returns its result."""

    def append_and_run(job, **feeds):
        for name, rows in feeds.items():
            add_file(landing, f"{name}_feed", rows)
        return job.run(streaming.stream_rows(session, resolve_feed_paths(landing)))

    return append_and_run


def test_panel_includes_late_rows_and_quarantines_invalid_rows(session, out, deliver):
    job = streaming.PanelStream(session, out)
    assert deliver(job).isEmpty()
    deliver(
        job,
        biometric=[
            make_raw_row("01-03-2025", 1, 1, 2),
            make_raw_row("01-12-2025", 1, 4, 0),
        ],
    )
    panel_df = deliver(
        job,
        biometric=[make_raw_row("01-03-2025", 1, 1, 2), make_raw_row("never", 1, 9, 9)],
    )
    assert tuples(panel_df, "month", "bio_total") == [("2025-03", 6), ("2025-12", 4)]
    assert tuples(deliver(job)) == tuples(panel_df)
    assert tuples(job.quarantine(), "date_text", "reason") == [
        ("never", "invalid_date")
    ]


@pytest.mark.parametrize(
    "written", [False, True], ids=["before_the_write", "after_the_write"]
)
def test_rows_are_counted_exactly_once_after_mid_batch_failure(
    session, out, deliver, monkeypatch, written
):
    job = streaming.AlertStream(session, out)
    original_commit = KeyedTable.commit

    def failing_commit(*args):
        if written:
            original_commit(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            deliver(job, biometric=[make_raw_row("01-03-2025", 1, 300, 0)])
    alerts_df = deliver(job, biometric=[make_raw_row("01-03-2025", 1, 300, 0)])
    assert tuples(alerts_df, "tier", "total_txn") == [("critical", 600)]
    assert [event for _, event in tuples(job.events(), "commit", "event")] == [
        "raised",
        "changed",
    ]


def test_alerts_are_raised_updated_and_cleared(session, out, deliver):
    job = streaming.AlertStream(session, out)
    deliver(job, biometric=[make_raw_row("01-03-2025", n, 600, 0) for n in (1, 2)])
    alerts_df = deliver(
        job,
        demographic=[
            make_raw_row("02-03-2025", 1, 500, 0),
            make_raw_row("02-03-2025", 2, 1, 0),
        ],
    )
    assert tuples(alerts_df, "pincode", "tier", "total_txn") == [(2, "critical", 601)]
    assert tuples(
        job.events(), "commit", "pincode", "event", "previous_tier", "tier"
    ) == [
        (0, 1, "raised", None, "critical"),
        (0, 2, "raised", None, "critical"),
        (1, 1, "cleared", "critical", None),
    ]


def test_offender_stream_adds_and_removes_targets(session, out, deliver):
    job = streaming.OffenderStream(session, out)
    assert deliver(job, biometric=[make_raw_row("01-09-2025", 1, 600, 0)]).isEmpty()
    targets_df = deliver(
        job,
        biometric=[make_raw_row(day, 1, 600, 0) for day in ("1/3/2025", "1/5/2025")],
    )
    assert tuples(targets_df) == [(1, 3, "2025-03", "2025-05", "2025-09")]
    offsetting_rows = [make_raw_row(day, 1, 600, 0) for day in ("1/3/2025", "1/9/2025")]
    assert deliver(job, demographic=offsetting_rows).isEmpty()


def test_offender_stream_sums_duplicates_and_skips_invalid_rows(session, out, deliver):
    job = streaming.OffenderStream(session, out)
    assert deliver(job).isEmpty()
    # Synthetic rows, some intentionally invalid.
    days = ("1/3/2025", "1/4/2025", "1/5/2025", "31-06-2025", None)
    below_threshold_rows = [
        make_raw_row(day, pincode, 300, None) for day in days for pincode in (1, None)
    ]
    assert deliver(job, biometric=below_threshold_rows).isEmpty()
    targets_df = deliver(
        job,
        biometric=below_threshold_rows,
        demographic=[make_raw_row("1/3/2025", 1, None, None)],
    )
    assert tuples(targets_df) == [(1, 3, "2025-03", "2025-04", "2025-05")]
    targets_df = deliver(job, biometric=[make_raw_row("2/3/2025", 1, -100, 0)])
    assert tuples(targets_df) == [(1, 2, "2025-04", "2025-05", "2025-05")]


def test_only_changed_month_lists_are_committed(session, out, deliver):
    job = streaming.OffenderStream(session, out)
    deliver(job, biometric=[make_raw_row("1/3/2025", n, 600, 0) for n in (1, 2, 3)])
    deliver(
        job,
        biometric=[
            make_raw_row("2/3/2025", 1, 1, 0),
            make_raw_row("1/2/2025", 2, 600, 0),
            make_raw_row("1/3/2025", 4, 1, 0),
        ],
        demographic=[make_raw_row("1/3/2025", 3, 600, 0)],
    )
    assert tuples(
        job.table.history().where("commit = 1"), "pincode", "months", "deleted"
    ) == [
        (2, ["2025-02", "2025-03"], False),
        (3, [], True),
    ]


def test_months_are_filtered_before_collect_list(
    session, out, deliver, monkeypatch, capsys
):
    job = streaming.OffenderStream(session, out)
    original_commit = KeyedTable.commit
    deliver(job, biometric=[make_raw_row("1/3/2025", 1, 600, 0)])

    def explain_and_commit(table, label, changes):
        changes.explain()
        original_commit(table, label, changes)

    monkeypatch.setattr(KeyedTable, "commit", explain_and_commit)
    deliver(job, biometric=[make_raw_row("1/4/2025", 1, 600, 0)])
    upstream_plan = capsys.readouterr().out.split("partial_collect_list", 1)[1]
    assert re.search(r"Filter .*critical#", upstream_plan)


def test_each_batch_writes_one_file_per_small_partition(session, out, landing):
    for day in ("1/3/2025", "1/4/2025"):
        add_file(
            landing,
            "biometric_feed",
            [make_raw_row(day, n, 600, 0) for n in range(100)],
        )
    job = streaming.OffenderStream(session, out)
    targets_df = job.run(
        streaming.stream_rows(session, resolve_feed_paths(landing), files_per_batch=1)
    )
    assert tuples(targets_df, "pincode", "ghost_months") == [(n, 2) for n in range(100)]
    partition_dirs = [path.parent for path in Path(job.table.path).rglob("*.parquet")]
    assert len(partition_dirs) == len(set(partition_dirs))


@pytest.mark.parametrize(
    "kind",
    [streaming.AlertStream, streaming.OffenderStream, streaming.SlidingGapStream],
)
def test_batch_prunes_unaffected_partitions(session, out, landing, deliver, kind):
    job = kind(session, out)
    deliver(
        job,
        biometric=[make_raw_row(day, 1, 600, 0) for day in ("1/3/2025", "1/4/2025")],
    )
    original_files = {
        path: path.read_bytes() for path in Path(job.table.path).rglob("*.parquet")
    }
    for path, content in original_files.items():
        # Corrupt the file so that reading it would fail the batch.
        path.write_bytes(bytes(len(content)))
    add_file(
        landing,
        "biometric_feed",
        [make_raw_row(day, 2, 600, 0) for day in ("1/9/2025", "1/10/2025")],
    )
    [query] = job.start(streaming.stream_rows(session, resolve_feed_paths(landing)))
    query.awaitTermination()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and set(tuples(job.result(), "pincode")) == {(1,), (2,)}


def test_each_report_is_stored_once_across_many_batches(session, out, landing):
    for pincode in range(30):
        add_file(
            landing,
            "biometric_feed",
            [make_raw_row("1/3/2025", n, 1, 1) for n in (0, pincode)],
        )
    job = streaming.DistinctReportStream(session, out)
    feed_paths = {"biometric": resolve_feed_paths(landing)["biometric"]}
    reports_df = job.run(streaming.stream_rows(session, feed_paths, files_per_batch=1))
    assert len(job.table.labels()) >= 30
    assert reports_df.count() == session.read.parquet(job.table.path).count() == 30


def test_month_closes_at_midnight_after_one_month_grace_period(session, out, deliver):
    job = streaming.MonthCloseStream(session, out)
    deliver(
        job,
        biometric=[
            make_raw_row("31-03-2025", 1, 10, None, received=datetime(2025, 5, 1))
        ],
    )
    just_before_cutoff = datetime(2025, 4, 30, 23, 59, 59, 999999)
    totals_df = deliver(
        job,
        enrolment=[make_raw_row("01-03-2025", 1, 1, 1, 1, received=just_before_cutoff)],
    )
    assert tuples(totals_df) == [(1, "2025-03", 0, 0, 3, 1, 10)]
    assert tuples(job.late_rows(), "feed", "date_text") == [("biometric", "31-03-2025")]


def test_reports_are_deduplicated_across_restarts(session, out, deliver):
    job = streaming.DistinctReportStream(session, out)
    deliver(job, biometric=[make_raw_row("01-03-2025", 1, 5, None)] * 3)
    second_batch = [
        make_raw_row("1/3/2025", 1, 5, None, remark="again"),
        make_raw_row("01-03-2025", 1, 5, 0),
    ]
    reports_df = deliver(job, biometric=second_batch)
    assert tuples(reports_df, "child_count", "adult_count") == [(5, None), (5, 0)]


def test_day_falls_in_four_sliding_windows_and_balanced_counts_clear_warnings(
    session, out, deliver
):
    job = streaming.SlidingGapStream(session, out)
    warnings_df = deliver(job, biometric=[make_raw_row("30-03-2025", 1, 600, 0)])
    assert tuples(warnings_df, "window_start") == [
        (date(2025, 3, day),) for day in (3, 10, 17, 24)
    ]
    warnings_df = deliver(job, demographic=[make_raw_row("31-03-2025", 1, 600, 0)])
    assert tuples(warnings_df, "window_start") == [
        (date(2025, 3, 3),),
        (date(2025, 3, 31),),
    ]


def test_silences_exceed_four_weeks_and_are_retracted_by_late_rows(
    session, out, deliver
):
    job = streaming.SilenceStream(session, out)
    silences_df = deliver(
        job,
        biometric=[
            make_raw_row("1/3/2025", 1, 1, 0),
            make_raw_row("15/3/2025", 1, 0, None),
            make_raw_row("31/3/2025", 1, 0, 1),
        ],
        demographic=[
            make_raw_row("2/3/2025", 1, 1, 0),
            make_raw_row("3/3/2025", 2, 1, 0),
        ],
        enrolment=[make_raw_row("1/12/2025", 1, 1, 1, 1)],
    )
    open_gap = ("demographic", 1, date(2025, 3, 2), None, 29)
    closed_gap = ("biometric", 1, date(2025, 3, 1), date(2025, 3, 31), 29)
    assert tuples(silences_df) == [closed_gap, open_gap]
    assert tuples(deliver(job, biometric=[make_raw_row("2/3/2025", 1, 1, 0)])) == [
        open_gap
    ]


def test_silences_ignore_duplicates_invalid_rows_and_arrival_order(
    session, out, deliver
):
    job = streaming.SilenceStream(session, out)
    assert deliver(job).isEmpty()
    # Synthetic rows with an intentionally null pincode, invalid date or null counts.
    ignored_rows = [
        make_raw_row("1/4/2025", None, 1, 1),
        make_raw_row("31-04-2025", 1, 1, 1),
        make_raw_row("1/4/2025", 1, None, None),
    ]
    for days in (
        ["2/3/2025", "9/3/2025"],
        ["5/3/2025", "2/5/2025"],
        ["2/3/2025", "1/5/2025"],
    ):
        silences_df = deliver(
            job,
            biometric=[make_raw_row(day, 1, 1, None) for day in days] * 2
            + ignored_rows,
        )
    assert tuples(silences_df) == [
        ("biometric", 1, date(2025, 3, 9), date(2025, 5, 1), 52)
    ]
    assert tuples(job.table.read(), "first_day", "last_day") == [
        (date(2025, 3, 2), date(2025, 3, 9)),
        (date(2025, 5, 1), date(2025, 5, 2)),
    ]


@pytest.mark.parametrize(
    "written", [False, True], ids=["before_the_write", "after_the_write"]
)
def test_silence_stream_recovers_from_failure_without_state_store(
    session, out, deliver, monkeypatch, written
):
    job = streaming.SilenceStream(session, out)
    original_commit = KeyedTable.commit
    deliver(job, biometric=[make_raw_row("1/3/2025", 1, 1, 0)])

    def failing_commit(*args):
        if written:
            original_commit(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            deliver(job, biometric=[make_raw_row("2/3/2025", 1, 1, 0)])
    silences_df = deliver(job, biometric=[make_raw_row("1/5/2025", 1, 1, 0)])
    assert tuples(silences_df) == [
        ("biometric", 1, date(2025, 3, 2), date(2025, 5, 1), 59)
    ]
    assert job.table.labels() == ["batch-0", "batch-1", "batch-2"]
    assert not list(Path(out).rglob("state"))


def test_silence_stream_resumes_from_stateful_checkpoint(session, out, deliver):
    class StatefulSilenceStream(streaming.SilenceStream):
        def sinks(self, stream):
            return {"spans": upsert_into(self.table, activity_spans(stream))}

    deliver(
        StatefulSilenceStream(session, out),
        biometric=[make_raw_row("9/3/2025", 1, 1, 0)],
    )
    second_batch = [make_raw_row(day, 1, 1, 0) for day in ("2/3/2025", "1/5/2025")]
    silences_df = deliver(streaming.SilenceStream(session, out), biometric=second_batch)
    assert tuples(silences_df) == [
        ("biometric", 1, date(2025, 3, 9), date(2025, 5, 1), 52)
    ]


def test_gap_detection_shuffles_stored_spans_once(
    session, out, deliver, monkeypatch, capsys
):
    job = streaming.SilenceStream(session, out)
    for day in ("1/3/2025", "1/5/2025"):
        deliver(job, biometric=[make_raw_row(day, 1, 1, 0)])

    def print_plan(gaps_df):
        gaps_df.explain()
        return gaps_df

    monkeypatch.setattr("pinwatch.streaming.silences.checkpoint", print_plan)
    job.result()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_running_job_ingests_new_files_and_preserves_session_conf(
    session, out, landing
):
    job = streaming.AlertStream(session, out)
    original_conf = session.conf.getAll
    [query] = job.start(
        streaming.stream_rows(session, resolve_feed_paths(landing)), every="0 seconds"
    )
    try:
        add_file(landing, "biometric_feed", [make_raw_row("01-03-2025", 1, 600, 0)])
        query.processAllAvailable()
        assert tuples(job.result(), "pincode") == [(1,)]
        assert "rocksdb" in str(query.lastProgress["stateOperators"])
    finally:
        query.stop()
    assert session.conf.getAll == original_conf


def test_delivery_stream_loads_each_file_once_and_quarantines_invalid_input(
    session, out, tmp_path
):
    source_dir = tmp_path / "watched"
    job = streaming.DeliveryStream(session, out)
    Path(source_dir, "feed=biometric").mkdir(parents=True)

    def deliver_files(**files):
        for name, content in files.items():
            Path(source_dir, "feed=biometric", f"{name}.csv").write_bytes(content)
        return tuples(
            job.run(stream_deliveries(session, str(source_dir), files_per_batch=1))
        )

    # Synthetic files with some intentionally malformed content.
    csv_bytes = b"pincode,date,bio_age_5_17,bio_age_17_\r\n7,1/3/2025,1,2\r\n7,1/3/2025"
    assert deliver_files() == []
    assert deliver_files(a=csv_bytes, junk=b"\xff\xfe\x00") == [
        ("biometric", 7, "2025-03", 1, 3)
    ]
    assert deliver_files(b=csv_bytes, nothing=b"") == [
        ("biometric", 7, "2025-03", 2, 6)
    ]
    reasons = tuples(job.quarantine(str(source_dir)), "reason")
    assert reasons == [("empty",), ("malformed",), ("malformed",), ("missing_column",)]


def test_archived_delivery_is_counted_once_and_quarantined_rows_keep_file_id(
    session, out, tmp_path
):
    source_dir = str(tmp_path / "watched")
    job = streaming.DeliveryStream(session, out)
    # Synthetic delivery whose second record is intentionally truncated.
    csv_text = "pincode,date,bio_age_5_17,bio_age_17_\n7,1/3/2025,1,2\n7,1/3/2025"
    schema = "file_id bigint, feed string, csv_text string"
    archive_df = frame(session, schema, [(41, "biometric", csv_text)])
    for _ in range(2):
        unpack_deliveries(archive_df, source_dir)
        assert tuples(job.run(stream_deliveries(session, source_dir)), "ok_lines") == [
            (1,)
        ]
    assert tuples(job.quarantine(), "file_id", "line") == [(41, "7,1/3/2025")]
