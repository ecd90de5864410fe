"""Compute the impact of corrections, deduplication and incremental loads on the panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions import metrics
from pinwatch.functions.aggregates import sum_if
from pinwatch.functions.columns import row_sum, alias_columns
from pinwatch.functions.dates import format_month, month_start
from pinwatch.functions.tiers import alert_tier
from pinwatch.operators.feed_rows import is_usable, row_total
from pinwatch.operators.key_filter import split_by_keys
from pinwatch.operators.panel import daily_sums, per_month
from pinwatch.schemas import (
    COUNT_COLUMNS,
    ENROLMENT,
    FEEDS,
    PANEL_COUNT_COLUMNS,
    PANEL_KEY,
    UPDATE_FEEDS,
)
from pinwatch.workspace import checkpoint

DAY_KEY = ["feed", "pincode", "activity_day"]

# Maximum number of corrected-day keys to broadcast (about 50 MB in memory).
BROADCAST_DAYS = 400_000


def _correction_reject_reason() -> Column:
    return (
        when(col("pincode").isNull(), "missing_pincode")
        .when(col("activity_day").isNull(), "missing_day")
        .when(~col("feed").isin(*FEEDS), "unknown_feed")
        .when(~col("change_kind").isin("replace", "withdraw"), "unknown_kind")
    )


def get_rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return invalid corrections, with the first failed check in `reason`."""
    return corrections.withColumn("reason", _correction_reject_reason()).where(
        "reason is not null"
    )


def get_latest_corrections(corrections: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid correction per feed, pincode, day and `by`, checkpointed.

    Ties on `issued_at` are broken by the highest `correction_id`.
    """
    infant_count = when(col("feed") == ENROLMENT.name, col("infant_count"))
    latest = max_by(
        struct("change_kind", *COUNT_COLUMNS), struct("issued_at", "correction_id")
    )
    return checkpoint(
        corrections.where(_correction_reject_reason().isNull())
        .withColumn("infant_count", infant_count)
        .groupBy(*DAY_KEY, *by)
        .agg(latest.alias("winner"))
        .select(*DAY_KEY, *by, "winner.*")
    )


def get_affected_months(latest_corrections: DataFrame) -> DataFrame:
    """Return the distinct pincode-months affected by the latest corrections."""
    return latest_corrections.select(
        "pincode", format_month("activity_day").alias("month")
    ).distinct()


def _filter_to_affected_months(
    rows: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Prefilter usable rows to pincode-months that may have a correction, without a shuffle.

    Each month is kept or dropped as a whole, so false positives still have correct totals.
    """
    month = month_start("activity_day").alias("month")
    usable = rows.where(is_usable()).select(*DAY_KEY, *COUNT_COLUMNS, month)
    candidates, _ = split_by_keys(
        usable, latest_corrections.select("pincode", month), latest_corrections.count()
    )
    return candidates


def with_corrected_days(
    rows: DataFrame, days: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join usable rows to `days`, which has one row per corrected day.

    If `days` is small enough, it is broadcast to avoid shuffling the feeds. Otherwise only rows
    that pass a key prefilter are joined, pre-aggregated by day and `by` so that a hot pincode
    cannot skew the join.
    """
    usable = rows.where(is_usable()).select(*DAY_KEY, *by, *COUNT_COLUMNS)
    n_days = days.count()
    if n_days <= BROADCAST_DAYS:
        return usable.join(broadcast(days), DAY_KEY, "left")
    candidates, uncorrected = split_by_keys(usable, days.select(*DAY_KEY), n_days)
    joined = daily_sums(candidates, by).drop("source_rows").join(days, DAY_KEY, "left")
    return joined.unionByName(uncorrected, allowMissingColumns=True)


def build_revised_rows(rows: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Union usable rows with their replacements, flagging which apply `before` and `after` correction."""
    joined = with_corrected_days(
        rows, latest_corrections.selectExpr(*DAY_KEY, "true as corrected")
    )
    reported = joined.selectExpr(
        *DAY_KEY, *COUNT_COLUMNS, "true as before", "corrected is null as after"
    )
    replacements = latest_corrections.where("change_kind = 'replace'").selectExpr(
        *DAY_KEY, *COUNT_COLUMNS, "false as before", "true as after"
    )
    return reported.unionByName(replacements)


def compute_correction_alert_changes(
    rows: DataFrame, corrections: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return pincode-months where corrections raise an alert, clear it or change its tier.

    Alerts cannot change in uncorrected months, so those rows are filtered out before aggregation.
    """
    latest_corrections = get_latest_corrections(corrections)
    revised = build_revised_rows(
        _filter_to_affected_months(rows, latest_corrections), latest_corrections
    )
    scenarios = {name: [when(col(name), row_total())] for name in ("before", "after")}
    return (
        _compute_alerts_by_scenario(revised, scenarios, config)
        .where("alert_before != alert_after")
        .select(*PANEL_KEY, "alert_before", "alert_after", "txn_before", "txn_after")
    )


def compute_duplicate_row_impact(
    rows: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return pincode-months inflated by duplicate rows, with alerts before and after deduplication."""
    # Nearly every row is shuffled; putting the small counts first improves shuffle compression.
    dedup_key = ["feed", *COUNT_COLUMNS, "pincode", "activity_day"]
    deduplicated = (
        rows.where(is_usable()).groupBy(*dedup_key).agg(count("*").alias("copies"))
    )
    # Both scenarios share the deduplicated sums. The sums of the duplicates are mostly zero.
    dedup_total = row_total()
    duplicate_total = row_total() * (col("copies") - 1)
    scenarios = {"all": [dedup_total, duplicate_total], "once": [dedup_total]}
    return (
        _compute_alerts_by_scenario(deduplicated, scenarios, config)
        .where("txn_all != txn_once")
        .select(*PANEL_KEY, "txn_all", "txn_once", "alert_all", "alert_once")
    )


def _compute_alerts_by_scenario(
    rows: DataFrame, scenarios: Mapping[str, Sequence[Column]], config: AuditConfig
) -> DataFrame:
    """Compute each scenario's `txn_<name>` and `alert_<name>` per pincode-month in one aggregation.

    A scenario lists the terms that sum to a row's service count. The terms are null if the row is
    excluded from that scenario. Each distinct term is aggregated by feed, and the totals are
    combined only after the shuffle, so that no count is shuffled twice.
    """
    feed = col("feed")
    non_update_indicator = when(feed.isin(*UPDATE_FEEDS), 0).otherwise(1)

    def aggregate_totals(terms: Sequence[Column]) -> Column:
        bio, demo = (
            row_sum(sum_if(feed == name, term) for term in terms)
            for name in UPDATE_FEEDS
        )
        # This sum, and therefore `total_txn`, is null only if the month has no rows in this scenario.
        non_update = row_sum(F.sum(term * non_update_indicator) for term in terms)
        return struct(
            *alias_columns(
                bio_total=bio, demo_total=demo, total_txn=bio + demo + non_update
            )
        )

    months = per_month(
        rows, [aggregate_totals(terms).alias(name) for name, terms in scenarios.items()]
    )
    for name in scenarios:
        months = (
            months.select("*", col(f"{name}.*"))
            .withColumn("sgi_score", metrics.sync_gap())
            .withColumn(f"alert_{name}", alert_tier(config, "none"))
            .withColumnRenamed("total_txn", f"txn_{name}")
            .drop(name, "bio_total", "demo_total", "sgi_score")
        )
    return months


def compute_cumulative_load_totals(
    existing: DataFrame, load_totals: DataFrame
) -> DataFrame:
    """Return each pincode-month's running totals after every `load` that affects it.

    The loads in `load_totals` are added to `existing` in ascending order. `load_names` lists them,
    `loads` counts them, and `last_load` names the latest. A window partition has one row per load.
    """
    cumulative_window = (
        Window.partitionBy(*PANEL_KEY)
        .orderBy(asc_nulls_first("load"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in PANEL_COUNT_COLUMNS
    }
    load_names = sort_array(
        array_distinct(flatten(collect_list("load_names").over(cumulative_window)))
    )
    return (
        existing.unionByName(
            load_totals.withColumn("load_names", array("load")),
            allowMissingColumns=True,
        )
        .withColumns({**running_totals, "load_names": load_names})
        .withColumn("loads", size("load_names").cast("bigint"))
        .withColumn("last_load", array_max("load_names"))
        .where("load is not null")
    )


def compute_changeset(
    existing: DataFrame, desired: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the upserts and `deleted` keys that turn `existing` into `desired`."""
    values = struct(*[name for name in desired.columns if name not in key])
    old = existing.select(*key, values.alias("old"))
    new = desired.select(*key, values.alias("new"))
    changed = old.join(new, list(key), "full").where("old is distinct from new")
    return changed.select(*key, "new.*", col("new").isNull().alias("deleted"))
