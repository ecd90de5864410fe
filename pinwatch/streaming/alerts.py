"""Streaming alerts on the feeds, retracted when late-arriving rows resolve the imbalance.

The target tables are partitioned, so a micro-batch looks up only the keys and partitions it touches.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pinwatch.functions.aggregates import sum_if
from pinwatch.functions.columns import explode_records, alias_columns
from pinwatch.functions.dates import format_month
from pinwatch.functions.tiers import alert_tier, is_critical
from pinwatch.operators.feed_rows import is_usable, row_total
from pinwatch.operators.panel import build_master_panel, add_imbalance_score
from pinwatch.schemas import FEEDS, PANEL_KEY
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.streaming.job import StreamJob, upsert_into

WINDOW_WEEKS = 4
PINCODE_BUCKETS = 32

# Epoch for week numbering.
_ANCHOR_MONDAY = date(2001, 1, 1)

_SCORED_TOTALS_SCHEMA = {
    "bio_total": "bigint",
    "demo_total": "bigint",
    "total_txn": "bigint",
    "sgi_score": "double",
}


class AlertStream(StreamJob):
    """Maintains the active watchlist and critical alerts, along with their change log."""

    @cached_property
    def table(self) -> KeyedTable:
        """The alerts table. Changes include their event, so one commit updates alerts and log."""
        string_columns = ("month", "tier", "previous_tier", "event")
        schema = {
            "pincode": "bigint",
            **dict.fromkeys(string_columns, "string"),
            **_SCORED_TOTALS_SCHEMA,
        }
        return self._table("alerts", schema, PANEL_KEY, partition_by=["month"])

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        panel_df = add_imbalance_score(build_master_panel(stream)).withColumn(
            "tier", alert_tier(self.config)
        )
        return {"alerts": upsert_into(self.table, panel_df, self._changes)}

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.table.read(batch_df).selectExpr(
            *PANEL_KEY, "tier as previous_tier"
        )
        event = expr("""case when previous_tier is null then 'raised'
                    when tier is null then 'cleared'
                    when tier != previous_tier then 'changed' end""")
        return (
            batch_df.join(existing_df, list(PANEL_KEY), "left")
            .where("tier is not null or previous_tier is not null")
            .withColumns({"event": event, "deleted": col("tier").isNull()})
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*PANEL_KEY, "tier", *_SCORED_TOTALS_SCHEMA)

    def events(self) -> DataFrame:
        """Return all raised, changed and cleared events; sort by `commit` for their order."""
        events_df = self.table.history().where("event is not null")
        return events_df.select(
            "commit",
            *PANEL_KEY,
            "event",
            "previous_tier",
            "tier",
            *_SCORED_TOTALS_SCHEMA,
        )


class OffenderStream(StreamJob):
    """Maintains the list of audit targets, adding and removing pincodes as data arrives."""

    @cached_property
    def table(self) -> KeyedTable:
        """Sorted critical months per pincode that has any; the calendar bounds the array size."""
        schema = {"bucket": "int", "pincode": "bigint", "months": "array<string>"}
        # Put pincode first: a join sorts fastest when its leading key column has high cardinality.
        key_columns = ["pincode", "bucket"]
        return self._table(
            "critical_months", schema, key_columns, partition_by=["bucket"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        panel_df = add_imbalance_score(build_master_panel(stream))
        bucket = pmod(F.hash("pincode"), lit(PINCODE_BUCKETS)).alias("bucket")
        flags_df = panel_df.select(
            bucket, *PANEL_KEY, is_critical(self.config).alias("critical")
        )
        return {"targets": upsert_into(self.table, flags_df, self._changes)}

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the month arrays a batch changes, using only months that are or were critical."""
        key_columns = list(self.table.key)
        existing_df = self.table.read(batch_df).selectExpr(
            *key_columns, "explode(months) as month", "true as was_critical"
        )
        months_df = (
            batch_df.join(existing_df, [*key_columns, "month"], "full")
            # A stored month stays critical unless the batch updates its flag.
            .fillna({"critical": True, "was_critical": False}).where(
                "critical or was_critical"
            )
        )
        aggregated_df = months_df.groupBy(*key_columns).agg(
            expr("sort_array(collect_list(if(critical, month, null))) as months"),
            expr("bool_or(critical != was_critical) as altered"),
        )
        return aggregated_df.where("altered").withColumn("deleted", size("months") == 0)

    def result(self) -> DataFrame:
        min_months = self.config.min_ghost_months
        targets_df = self.table.read().where(size("months") >= min_months)
        return targets_df.selectExpr(
            "pincode",
            "bigint(size(months)) as ghost_months",
            "element_at(months, 1) as first_month",
            f"element_at(months, {min_months}) as confirmed_month",
            "element_at(months, -1) as last_month",
        )


def aggregate_sliding_windows(rows: DataFrame) -> DataFrame:
    """Sum and score feed totals per pincode over four-week sliding windows starting each Monday.

    Windows use dates rather than timestamps, so they are independent of the time zone. Four
    consecutive windows are aggregated as one block, which cuts state store entries to a quarter and
    assigns each row to at most two blocks. Empty windows within a block have totals of 0.
    """
    week, block = col("week"), col("block")
    totals = {
        feed.total: when(col("feed") == name, row_total()).otherwise(0)
        for name, feed in FEEDS.items()
    }
    with_week_df = rows.where(is_usable()).select(
        "pincode",
        *alias_columns(
            week=floor(datediff("activity_day", lit(_ANCHOR_MONDAY)) / 7), **totals
        ),
    )
    earliest_start = week - WINDOW_WEEKS + 1
    blocks = sequence(floor(earliest_start / WINDOW_WEEKS), floor(week / WINDOW_WEEKS))

    def build_window_columns(offset: int) -> dict[str, Column]:
        start = block * WINDOW_WEEKS + offset
        in_window = start.between(earliest_start, week)
        return {
            "window_start": date_add(lit(_ANCHOR_MONDAY), (7 * start).cast("int")),
            **{name: sum_if(in_window, col(name)) for name in totals},
        }

    grouped = with_week_df.withColumn("block", explode(blocks)).groupBy(
        "pincode", "block"
    )
    return add_imbalance_score(
        grouped.agg(
            explode_records(map(build_window_columns, range(WINDOW_WEEKS)))
        ).drop("block")
    )


class SlidingGapStream(StreamJob):
    """Maintains sliding-window warnings that flag critical imbalance before month end."""

    @cached_property
    def table(self) -> KeyedTable:
        """The warnings table, partitioned by the `month` of the window start."""
        key_schema = {"month": "string", "pincode": "bigint", "window_start": "date"}
        return self._table(
            "warnings",
            {**key_schema, **_SCORED_TOTALS_SCHEMA},
            list(key_schema),
            partition_by=["month"],
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows_df = aggregate_sliding_windows(stream).withColumns(
            {
                "month": format_month("window_start"),
                "deleted": ~is_critical(self.config),
            }
        )
        return {"warnings": upsert_into(self.table, windows_df, self._changes)}

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        key_columns = list(self.table.key)
        existing_df = self.table.read(batch_df).selectExpr(
            *key_columns, "true as standing"
        )
        return batch_df.join(existing_df, key_columns, "left").where(
            "not deleted or standing"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("month")
