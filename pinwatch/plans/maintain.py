"""Update a stored panel incrementally through loads, backfills and corrections.

Each change is a single `KeyedTable` commit, so a job can be interrupted at any point and rerun.
"""

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_element_at,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.errors import DataQualityError
from pinwatch.functions.aggregates import sum_columns
from pinwatch.functions.columns import (
    row_sum,
    typed_literal,
    null_as_false,
    alias_columns,
)
from pinwatch.functions.dates import arrival_day, format_month, month_start
from pinwatch.operators import revisions, target_history
from pinwatch.operators.feed_rows import is_usable
from pinwatch.operators.panel import (
    with_feed_totals,
    build_master_panel,
    per_month,
    with_measures,
)
from pinwatch.plans.common import Metrics, collect_rows, log_metrics, run_concurrently
from pinwatch.schemas import MEASURES, PANEL, PANEL_KEY, TARGET_REGISTER
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.sources.tables import save_table
from pinwatch.workspace import checkpoint, new_scratch_folder

_LOAD_LABEL_PREFIX = "load-"
_RUN_LABEL_PREFIX = "run-"
_FULL_REFRESH_LABEL = "full"
_CORRECTIONS_LABEL = "corrections"
_LOAD_COUNT_FIELDS = ("rows", "services")


def open_panel_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a panel store with the twelve panel columns."""
    return KeyedTable(spark, path, PANEL, PANEL_KEY, partition_by=["month"])


def open_incremental_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a panel store with per-row lineage: load count, latest load and load names."""
    schema = {
        **PANEL,
        "loads": "bigint",
        "last_load": "string",
        "load_names": "array<string>",
    }
    return KeyedTable(spark, path, schema, PANEL_KEY, partition_by=["month"])


def open_target_register(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table that records when each pincode was an audit target."""
    return KeyedTable(spark, path, TARGET_REGISTER, ("pincode", "valid_from"))


def refresh_panel(
    store: KeyedTable, feed_df: DataFrame, received_before: date | None = None
) -> None:
    """Fully refresh the store without corrections, optionally filtering by `received_before`."""
    received_df = (
        feed_df.where(arrival_day() < received_before) if received_before else feed_df
    )
    panel = build_master_panel(received_df)
    changes = (
        revisions.compute_changeset(store.read(), panel, PANEL_KEY)
        if store.labels()
        else panel
    )
    store.commit(_FULL_REFRESH_LABEL, changes)


def is_corrected(store: KeyedTable) -> bool:
    """Return whether corrections have been merged since the last full refresh."""
    labels = [
        label
        for label in store.labels()
        if label in (_FULL_REFRESH_LABEL, _CORRECTIONS_LABEL)
    ]
    return labels[-1:] == [_CORRECTIONS_LABEL]


def backfill_months(
    store: KeyedTable,
    feed_df: DataFrame,
    first_month: str,
    last_month: str,
    corrections: DataFrame | None = None,
) -> None:
    """Rebuild an inclusive range of `yyyy-MM` months from feed rows, leaving the rest unchanged.

    `corrections` are applied within the range, and are required if the store is already corrected.
    """
    start, end = (
        date.fromisoformat(f"{month}-01") for month in (first_month, last_month)
    )
    if start > end:
        raise ValueError(f"the range from {first_month} to {last_month} is empty")
    if corrections is not None:
        latest_corrections = revisions.get_latest_corrections(corrections)
        feed_df = revisions.build_revised_rows(feed_df, latest_corrections).where(
            "after"
        )
    elif is_corrected(store):
        raise DataQualityError(
            "a backfill without the corrections would undo those in the store"
        )
    rebuilt_df = build_master_panel(
        feed_df.where(month_start("activity_day").between(start, end))
    )
    existing_df = store.read().where(col("month").between(first_month, last_month))
    changes = revisions.compute_changeset(existing_df, rebuilt_df, PANEL_KEY)
    store.commit(f"backfill-{first_month}-{last_month}", changes)


def apply_corrections(
    store: KeyedTable, feed_df: DataFrame, corrections: DataFrame
) -> Metrics:
    """Update, insert and delete the pincode-months affected by corrections.

    They are recomputed from `feed_df` and all `corrections` issued so far, so the job is
    idempotent. Returns the number of ignored corrections by reason.
    """
    latest_corrections = revisions.get_latest_corrections(corrections)
    affected_months = revisions.get_affected_months(latest_corrections)
    join_keys = list(PANEL_KEY)
    corrected_df = build_master_panel(
        revisions.build_revised_rows(feed_df, latest_corrections).where("after")
    )
    changes = revisions.compute_changeset(
        store.read().join(affected_months, join_keys, "left_semi"),
        corrected_df.join(affected_months, join_keys, "left_semi"),
        join_keys,
    )
    rejects_by_reason = revisions.get_rejected_corrections(corrections).groupBy(
        "reason"
    )
    results = run_concurrently(
        store.spark,
        commit=lambda: store.commit(_CORRECTIONS_LABEL, changes),
        ignored=lambda: dict(
            rejects_by_reason.agg(count_distinct("correction_id")).collect()
        ),
    )
    return log_metrics("apply_corrections", ignored=results["ignored"])


def apply_load(store: KeyedTable, load_name: str, feed_df: DataFrame) -> bool:
    """Upsert one named load into an incremental store, and return whether the store changed."""
    return bool(apply_loads(store, feed_df, lit(load_name))["applied"])


def apply_monthly_loads(store: KeyedTable, feed_df: DataFrame) -> Metrics:
    """Apply the rows received in each calendar month as a separate load named `yyyy-MM`."""
    return apply_loads(store, feed_df, format_month(arrival_day()))


def apply_loads(store: KeyedTable, feed_df: DataFrame, load_col: Column) -> Metrics:
    """Upsert feed rows into an incremental store, one commit per `load_col` value, ascending.

    The store records each load's row count, service count and high-water mark (latest arrival).
    If a load is resubmitted, e.g. for a month still in progress, only rows past its high-water mark
    are added. If already loaded rows are resubmitted and do not match the recorded metadata,
    `DataQualityError` is raised and the store is unchanged.

    The input is scanned once, and only the month partitions affected by new rows are read.
    """
    committed = {
        label.removeprefix(_LOAD_LABEL_PREFIX): json.loads(note)
        for label, note in store.notes().items()
        if label.startswith(_LOAD_LABEL_PREFIX)
    }
    load_totals = _aggregate_loads(feed_df.withColumn("load", load_col), committed)
    incoming = _collect_load_metadata(load_totals)
    for (name, is_known), metadata in incoming.items():
        if is_known and metadata != committed[name]:
            raise DataQualityError(
                f"load {name} was applied as {committed[name]}, not as {metadata}"
            )

    new_totals = with_feed_totals(
        load_totals.where("not is_known").select("load", *PANEL_KEY, *MEASURES)
    )
    cumulative_totals = revisions.compute_cumulative_load_totals(
        store.read(new_totals), new_totals
    )
    upserts = save_table(
        cumulative_totals, f"{new_scratch_folder(store.spark)}/loads", ["load"]
    )
    pending_loads = sorted(name for name, is_known in incoming if not is_known)
    for name in pending_loads:
        delta, previous = incoming[name, False], committed.get(name, {})
        metadata = delta | {
            field: delta[field] + previous.get(field, 0) for field in _LOAD_COUNT_FIELDS
        }
        store.commit(
            _LOAD_LABEL_PREFIX + name,
            upserts.where(col("load") == name),
            json.dumps(metadata),
        )
    return log_metrics(
        "apply_loads",
        applied=pending_loads,
        skipped=sorted(set(committed) - set(pending_loads)),
    )


def extend_register(
    register: KeyedTable,
    feed_df: DataFrame,
    corrections: DataFrame,
    last_month: str | None = None,
    config: AuditConfig = DEFAULTS,
) -> Metrics:
    """Add the pending monthly runs to the target register, up to and including `last_month`.

    There is a month-end run for each month in which a row arrived or a correction was issued. Each
    run is processed once and closed entries are immutable: late data takes effect in the next run.
    """
    last_run = max(
        (label.removeprefix(_RUN_LABEL_PREFIX) for label in register.labels()),
        default="",
    )
    runs = [
        run
        for run in target_history.list_run_months(feed_df, corrections)
        if run > last_run
    ]
    runs = [run for run in runs if last_month is None or run <= last_month]
    if runs:
        counts = target_history.count_ghost_months_by_run(
            feed_df, corrections, runs[0], runs[-1], config
        )
        open_entries = register.read().where("valid_to is null")
        entries = target_history.build_register_entries(
            counts, open_entries, runs[0], config
        )
        register.commit(_RUN_LABEL_PREFIX + runs[-1], entries)
    return log_metrics("extend_register", runs=runs)


def _aggregate_loads(feed_df: DataFrame, committed: dict[str, Metrics]) -> DataFrame:
    """Aggregate measures by load, pincode and month, separating loaded rows from new ones."""
    watermarks = {name: metadata["latest"] for name, metadata in committed.items()}
    watermark = try_element_at(
        typed_literal(watermarks, "map<string, string>"), "load"
    ).cast("timestamp_ntz")
    flagged_df = feed_df.where(is_usable() & col("load").isNotNull()).withColumn(
        "is_known", null_as_false(col("received_at") <= watermark)
    )
    agg_exprs = [
        *sum_columns(MEASURES),
        *alias_columns(rows=count("*"), latest=F.max("received_at")),
    ]
    return checkpoint(
        per_month(with_measures(flagged_df), agg_exprs, by=["load", "is_known"])
    )


def _collect_load_metadata(load_totals: DataFrame) -> dict[tuple[str, bool], Metrics]:
    agg_exprs = alias_columns(
        rows=F.sum("rows"),
        services=F.sum(row_sum(map(col, MEASURES))),
        latest=F.max("latest").cast("string"),
    )
    rows = collect_rows(
        load_totals.groupBy("load", "is_known").agg(struct(*agg_exprs).alias("record"))
    )
    return {(row["load"], row["is_known"]): row["record"] for row in rows}
