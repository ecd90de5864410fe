"""Point-in-time history of audit targets, based on the data available at each month end.

The audit is not recomputed for every run. Each row and correction becomes a delta to its
pincode-month in the run where it arrives, and a reversing delta in the run that supersedes it.
Cumulative sums over the runs then reconstruct every panel snapshot. All window partitions are
bounded by the number of calendar months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, lit, when

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.aggregates import sum_if
from pinwatch.functions.columns import explode_records, alias_columns
from pinwatch.functions.dates import arrival_day, format_month, month_start, parse_month
from pinwatch.functions.tiers import is_critical
from pinwatch.operators.feed_rows import row_total
from pinwatch.operators.panel import per_month, add_imbalance_score
from pinwatch.operators.revisions import (
    DAY_KEY,
    get_latest_corrections,
    with_corrected_days,
)
from pinwatch.schemas import FEEDS, PANEL_KEY


def list_run_months(rows: DataFrame, corrections: DataFrame) -> list[str]:
    """Return the sorted months in which any row arrived or any correction was issued."""
    days = rows.select(arrival_day().alias("day")).union(
        corrections.select(_issue_day())
    )
    months = (
        days.select(month_start("day").alias("run"))
        .distinct()
        .select(format_month("run"))
    )
    return sorted(month for (month,) in months.collect())


def count_ghost_months_by_run(
    rows: DataFrame,
    corrections: DataFrame,
    first_run: str,
    last_run: str,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Count critical months per `pincode` as of every `run` that may have changed the count.

    Data that arrived before `first_run` is attributed to that run.
    """
    first_month, last_month = (parse_month(lit(run)) for run in (first_run, last_run))
    intervals = _build_validity_intervals(
        rows.withColumn("since", greatest(month_start(arrival_day()), first_month)),
        corrections.withColumn(
            "since", greatest(month_start(_issue_day()), first_month)
        ),
    )
    services = col("services")
    delta_records = [
        {"run": col("since"), "step": services},
        {"run": col("until"), "step": -services},
    ]
    deltas = intervals.select(*DAY_KEY, explode_records(delta_records)).where(
        col("run") <= last_month
    )
    totals = {
        feed.total: sum_if(col("feed") == name, col("step"))
        for name, feed in FEEDS.items()
    }

    run_window = Window.partitionBy(*PANEL_KEY).orderBy("run")
    panel_deltas = per_month(deltas, alias_columns(**totals), by=["run"]).repartition(
        "pincode"
    )
    scored = add_imbalance_score(
        panel_deltas.withColumns({t: F.sum(t).over(run_window) for t in totals})
    )
    critical_flag = is_critical(config).cast("int")
    transitions = scored.withColumn(
        "turn", critical_flag - lag(critical_flag, 1, 0).over(run_window)
    )
    net_changes = (
        transitions.where("turn != 0")
        .groupBy("pincode", "run")
        .agg(F.sum("turn").alias("turn"))
    )
    running_count = F.sum("turn").over(Window.partitionBy("pincode").orderBy("run"))
    return net_changes.select(
        "pincode", *alias_columns(run=format_month("run"), ghost_months=running_count)
    )


def build_register_entries(
    counts: DataFrame,
    open_entries: DataFrame,
    first_run: str,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Build SCD Type 2 entries that extend or close `open_entries`, plus new ones from `counts`."""
    default_counts = open_entries.select("pincode", lit(first_run), lit(0))
    states = counts.union(
        open_entries.select("pincode", "valid_from", "ghost_months")
    ).union(default_counts)
    ghost_months = F.max("ghost_months")
    qualifying_months = when(
        ghost_months >= config.min_ghost_months, ghost_months
    ).otherwise(0)
    run_window = Window.partitionBy("pincode").orderBy("run")
    next_count = lead("ghost_months").over(run_window)
    outcome = when(next_count.isNull(), "current").when(next_count > 0, "recounted")
    return (
        states.groupBy("pincode", "run")
        .agg(qualifying_months.alias("ghost_months"))
        .withColumn("before", lag("ghost_months", 1, 0).over(run_window))
        .where("ghost_months != before")
        .select(
            "pincode",
            *alias_columns(
                valid_from=col("run"), valid_to=lead("run").over(run_window)
            ),
            "ghost_months",
            outcome.otherwise("cleared").alias("outcome"),
        )
        .where("ghost_months > 0")
    )


def _issue_day() -> Column:
    return col("issued_at").cast("date")


def _build_validity_intervals(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return reported and restated `services`, each valid for runs in [`since`, `until`)."""
    versions = get_latest_corrections(corrections, by=["since"])
    corrected_days = versions.groupBy(*DAY_KEY).agg(F.min("since").alias("until"))
    reported = with_corrected_days(rows, corrected_days, ["since"]).where(
        "nvl(since < until, true)"
    )
    superseded_at = lead("since").over(Window.partitionBy(*DAY_KEY).orderBy("since"))
    restated = versions.withColumn("until", superseded_at).where(
        "change_kind = 'replace'"
    )
    columns = [*DAY_KEY, row_total().alias("services"), "since", "until"]
    return reported.select(*columns).union(restated.select(*columns))
