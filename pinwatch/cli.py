"""Command-line interface with one subcommand per job and one for predefined queries."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pinwatch import streaming
from pinwatch.config import AuditConfig
from pinwatch.errors import DataQualityError, TooFewPointsError
from pinwatch.plans import (
    audit,
    charts,
    consolidate,
    detect,
    maintain,
    profile,
    takeover,
)
from pinwatch.plans.common import Metrics, log, collect_single_row
from pinwatch.plans.profile_report import publish_profile_report
from pinwatch.queries import Inputs, catalogue
from pinwatch.schemas import FEEDS
from pinwatch.session import build_session
from pinwatch.sources.deliveries import stream_deliveries
from pinwatch.sources.feeds import CsvExport, resolve_feed_paths, resolve_feed_sources
from pinwatch.sources.tables import read_table

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Metrics | None]

STREAM_JOBS = {
    "panel": streaming.PanelStream,
    "alerts": streaming.AlertStream,
    "targets": streaming.OffenderStream,
    "month-close": streaming.MonthCloseStream,
    "distinct-reports": streaming.DistinctReportStream,
    "sliding-gap": streaming.SlidingGapStream,
    "silences": streaming.SilenceStream,
    "deliveries": streaming.DeliveryStream,
}


def _run_audit(spark: SparkSession, args: Arguments) -> Metrics:
    """Run all four stages, resuming at the first unfinished one."""
    results = audit.run_audit(
        spark,
        _resolve_feed_sources(args),
        args.out,
        args.config,
        args.strict,
        resume=not args.restart,
    )
    return collect_single_row(results)


def _run_panel(spark: SparkSession, args: Arguments) -> Metrics:
    """Consolidate the three feeds into the CSV panel."""
    return consolidate.build_panel(
        spark, _resolve_feed_sources(args), args.panel, args.strict
    )


def _run_deliveries(spark: SparkSession, args: Arguments) -> Metrics:
    """Build the CSV panel from directories of delivered files."""
    return consolidate.build_panel_from_deliveries(spark, args.folder, args.panel)


def _run_detect(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish the ghost months, the audit targets and the detection charts."""
    audit_dir = audit.AuditFolder(args.out)
    return detect.detect_ghosts(
        spark, args.panel, audit_dir.reports, audit_dir.charts, args.config
    )


def _run_profile(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish the behavioural summary of every pincode."""
    return profile.summarize_pincodes(spark, args.panel, args.summary, args.config)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Publish thresholds, distributions, class counts and top-ten lists from a saved panel."""
    publish_profile_report(
        spark, args.panel, args.out, args.config, _resolve_feed_sources(args)
    )


def _run_import(spark: SparkSession, args: Arguments) -> Metrics:
    """Validate and import a panel and a summary produced by another tool."""
    return {
        "panel_rows": takeover.import_tables(
            spark, args.panel, args.summary, args.out
        ).count()
    }


def _run_charts(spark: SparkSession, args: Arguments) -> Metrics:
    """Publish the source tables for the five operational charts."""
    charts_dir = audit.AuditFolder(args.out).charts
    return charts.build_charts(spark, args.panel, args.summary, charts_dir, args.config)


def _run_load(spark: SparkSession, args: Arguments) -> Metrics:
    """Incrementally merge rows received since the last load into a stored panel."""
    return maintain.apply_monthly_loads(
        maintain.open_incremental_store(spark, args.store), _read_feed_rows(spark, args)
    )


def _run_store(spark: SparkSession, args: Arguments) -> None:
    """Store the panel so that it can be backfilled and corrected."""
    maintain.refresh_panel(
        maintain.open_panel_store(spark, args.store), _read_feed_rows(spark, args)
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a range of months, reapplying corrections if the stored panel was corrected."""
    store = maintain.open_panel_store(spark, args.store)
    corrections = (
        _read_corrections(spark, args) if maintain.is_corrected(store) else None
    )
    maintain.backfill_months(
        store, _read_feed_rows(spark, args), args.first, args.last, corrections
    )


def _run_correct(spark: SparkSession, args: Arguments) -> Metrics:
    """Merge the feed corrections into a stored panel."""
    store = maintain.open_panel_store(spark, args.store)
    return maintain.apply_corrections(
        store, _read_feed_rows(spark, args), _read_corrections(spark, args)
    )


def _run_register(spark: SparkSession, args: Arguments) -> Metrics:
    """Add missing monthly runs to the history in the audit target register."""
    register = maintain.open_target_register(spark, args.register)
    feed_rows = _read_feed_rows(spark, args)
    corrections = _read_corrections(spark, args)
    return maintain.extend_register(
        register, feed_rows, corrections, args.through, args.config
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on files arriving in the input directories."""
    if args.job == "deliveries":
        stream_df = stream_deliveries(spark, args.data, args.files_per_batch)
    else:
        stream_df = streaming.stream_rows(
            spark, resolve_feed_paths(_resolve_feed_sources(args)), args.files_per_batch
        )
    STREAM_JOBS[args.job](spark, args.out, args.config).run(stream_df, args.every)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a predefined query, or save the full result."""
    result = catalogue()[args.name](
        spark, Inputs(args.data, _resolve_feed_sources(args), args.panel, args.config)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _resolve_feed_sources(args: Arguments) -> dict[str, str | CsvExport] | None:
    """Resolve sources from the data directory and per-feed overrides; None if there are none."""
    paths = (resolve_feed_paths(args.data) if args.data else {}) | _get_feed_overrides(
        args
    )
    return resolve_feed_sources(paths, args.multi_line) if paths else None


def _get_feed_overrides(args: Arguments) -> dict[str, str]:
    return {name: path for name in FEEDS if (path := getattr(args, name, None))}


def _read_corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.data, "feed_corrections")


def _read_feed_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    return consolidate.read_checked_rows(spark, _resolve_feed_sources(args))


def _parse_threshold_override(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(AuditConfig)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of {', '.join(field_types)}"
        )
    return name, field_types[name](value)


_FEED_PATH_OPTIONS = [f"--{name}" for name in FEEDS]
_FEED_OPTIONS = [*_FEED_PATH_OPTIONS, "--multi-line"]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "data": {"help": "folder of the input tables"},
    "[data]": {
        "nargs": "?",
        "help": "folder of the input tables, if the query needs any",
    },
    "folder": {"help": "delivery folder, with a sub-folder feed=<name> for each feed"},
    "out": {"help": "output folder"},
    "panel": {"help": "location of the CSV panel"},
    "summary": {"help": "location of the CSV summary"},
    "store": {"help": "location of the stored panel"},
    "register": {"help": "location of the register"},
    "first": {"help": "first month to rebuild, as yyyy-MM"},
    "last": {"help": "last month to rebuild, as yyyy-MM"},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": sorted(catalogue()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    **dict.fromkeys(
        _FEED_PATH_OPTIONS, {"metavar": "PATH", "help": "read this feed from elsewhere"}
    ),
    "--set": {
        "type": _parse_threshold_override,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "change a threshold, such as critical_volume=1000",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV fields",
    },
    "--panel": {
        "metavar": "PATH",
        "help": "start from this saved panel instead of the feeds",
    },
    "--through": {"metavar": "MONTH", "help": "last month to close, as yyyy-MM"},
    "--strict": {
        "action": "store_true",
        "help": "stop at any bad date or unreadable CSV line",
    },
    "--restart": {"action": "store_true", "help": "run finished stages again"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes'",
    },
    "--files-per-batch": {"type": int, "help": "most files of one source in a batch"},
    "--save": {"metavar": "PATH", "help": "write the result to this new Parquet table"},
}

_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "audit": (
        _run_audit,
        ["data", "out", *_FEED_OPTIONS, "--set", "--strict", "--restart"],
    ),
    "panel": (_run_panel, ["data", "panel", *_FEED_OPTIONS, "--strict"]),
    "deliveries": (_run_deliveries, ["folder", "panel"]),
    "detect": (_run_detect, ["panel", "out", "--set"]),
    "profile": (_run_profile, ["panel", "summary", "--set"]),
    "report": (_run_report, ["panel", "out", *_FEED_OPTIONS, "--set"]),
    "import": (_run_import, ["panel", "summary", "out"]),
    "charts": (_run_charts, ["panel", "summary", "out", "--set"]),
    "load": (_run_load, ["data", "store", *_FEED_OPTIONS]),
    "store": (_run_store, ["data", "store", *_FEED_OPTIONS]),
    "backfill": (_run_backfill, ["data", "store", "first", "last", *_FEED_OPTIONS]),
    "correct": (_run_correct, ["data", "store", *_FEED_OPTIONS]),
    "register": (
        _run_register,
        ["data", "register", *_FEED_OPTIONS, "--set", "--through"],
    ),
    "stream": (
        _run_stream,
        [
            "job",
            "data",
            "out",
            *_FEED_PATH_OPTIONS,
            "--set",
            "--every",
            "--files-per-batch",
        ],
    ),
    "query": (
        _run_query,
        ["name", "[data]", "--panel", *_FEED_OPTIONS, "--set", "--save"],
    ),
}


def _parse_args(argv: Sequence[str] | None) -> Arguments:
    parser = argparse.ArgumentParser(
        "pinwatch", description="Audit service activity by pincode."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, set=None, data=None, multi_line=False)
        for argument in arguments:
            subparser.add_argument(argument.strip("[]"), **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if not args.data and 0 < len(_get_feed_overrides(args)) < len(FEEDS):
        parser.error("without a data folder, name all three feeds or none")
    try:
        args.config = AuditConfig(**dict(args.set or []))
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its metrics as JSON, and return the exit code."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        metrics = args.command(build_session(args.master), args)
    except (
        DataQualityError,
        FileExistsError,
        FileNotFoundError,
        TooFewPointsError,
    ) as error:
        log.error("%s", error)
        return 1
    if metrics is not None:
        print(json.dumps(metrics, indent=2, default=str))
    return 0
