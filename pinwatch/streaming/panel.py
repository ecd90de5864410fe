"""Monthly aggregations of streaming feed rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, count_if
from pyspark.sql.streaming import DataStreamWriter

from pinwatch.functions.aggregates import sum_if
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.dates import arrival_day, month_start
from pinwatch.operators.feed_rows import is_usable, quarantined_rows, row_total
from pinwatch.operators.panel import build_master_panel, per_month
from pinwatch.schemas import FEEDS, PANEL, PANEL_KEY
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.streaming.job import StreamJob, upsert_into

GRACE_MONTHS = 1


class PanelStream(StreamJob):
    """Updates the panel incrementally and quarantines invalid rows."""

    @cached_property
    def table(self) -> KeyedTable:
        """The panel table."""
        return self._table("panel", PANEL, PANEL_KEY)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "panel": upsert_into(self.table, build_master_panel(stream)),
            "quarantine": self._append(quarantined_rows(stream), "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the invalid rows with their raw values and rejection reason."""
        return self._appended("quarantine")


def is_late() -> Column:
    """Check whether a row arrived after its month closed, e.g. March closes on 1 May at 00:00."""
    return arrival_day() >= add_months(month_start("activity_day"), 1 + GRACE_MONTHS)


def aggregate_on_time_totals(rows: DataFrame) -> DataFrame:
    """Aggregate on-time feed totals, plus late row and transaction counts, per pincode-month."""
    late, txn_count = col("late"), col("services")
    flagged_df = rows.where(is_usable()).withColumns(
        {"late": is_late(), "services": row_total()}
    )
    totals = {
        feed.total: sum_if((col("feed") == name) & ~late, txn_count)
        for name, feed in FEEDS.items()
    }
    return per_month(
        flagged_df,
        alias_columns(
            **totals, late_rows=count_if(late), late_txn=sum_if(late, txn_count)
        ),
    )


class MonthCloseStream(StreamJob):
    """Excludes late-arriving rows from closed months' totals and routes them to a separate table.

    Lateness depends only on the row's own `received_at`, not on a watermark, so it is independent
    of batch order and size.
    """

    @cached_property
    def table(self) -> KeyedTable:
        """The monthly totals table."""
        count_columns = (
            *(feed.total for feed in FEEDS.values()),
            "late_rows",
            "late_txn",
        )
        schema = {
            "pincode": "bigint",
            "month": "string",
            **dict.fromkeys(count_columns, "bigint"),
        }
        return self._table("totals", schema, PANEL_KEY)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": upsert_into(self.table, aggregate_on_time_totals(stream)),
            "late_rows": self._append(
                stream.where(is_usable() & is_late()), "late_rows"
            ),
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def late_rows(self) -> DataFrame:
        """Return the valid feed rows that arrived after their month closed."""
        return self._appended("late_rows")
