"""Detect inactivity gaps in each pincode's update feeds."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, lead, unix_date
from pyspark.sql.streaming import DataStreamWriter

from pinwatch.filesystem import exists
from pinwatch.functions.columns import alias_columns
from pinwatch.operators.feed_rows import is_usable, row_total
from pinwatch.schemas import COUNT_COLUMNS, UPDATE_FEEDS
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.streaming.job import StreamJob, upsert_into
from pinwatch.workspace import checkpoint

# A gap is reported when a feed is inactive for more than this many days.
INACTIVITY_DAYS = 28


def activity_spans(rows: DataFrame) -> DataFrame:
    """Return the first and last active day per update feed, pincode and fixed block of days.

    A block is too short to contain a reportable gap, so only these two dates need to be stored.
    """
    active_df = rows.where(
        is_usable() & col("feed").isin(*UPDATE_FEEDS) & (row_total() > 0)
    )
    block = floor(unix_date("activity_day") / INACTIVITY_DAYS).alias("block")
    return active_df.groupBy("feed", "pincode", block).agg(
        *alias_columns(first_day=F.min("activity_day"), last_day=F.max("activity_day"))
    )


def silences(spans_df: DataFrame) -> DataFrame:
    """Find gaps longer than `INACTIVITY_DAYS` between spans, which may overlap or be duplicated.

    An ongoing gap is measured up to the latest active day in the whole dataset.
    """
    window_spec = Window.partitionBy("pincode", "feed").orderBy("first_day")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gaps_df = spans_df.select(
        "feed",
        "pincode",
        F.max("last_day").over(cumulative_window).alias("last_active_day"),
        lead("first_day").over(window_spec).alias("resumed_day"),
    ).withColumn("silent_days", datediff("resumed_day", "last_active_day") - 1)
    exceeds_threshold = col("silent_days") > INACTIVITY_DAYS
    candidates_df = checkpoint(
        gaps_df.where(exceeds_threshold | col("resumed_day").isNull())
    )
    ongoing_gap_days = datediff(
        candidates_df.agg(F.max("last_active_day")).scalar(), "last_active_day"
    )
    return candidates_df.withColumn(
        "silent_days", coalesce("silent_days", ongoing_gap_days)
    ).where(exceeds_threshold)


class SilenceStream(StreamJob):
    """Tracks inactivity gaps of over four weeks, which late rows can shorten, split or remove.

    Gap detection works on both overlapping and merged spans, so each micro-batch writes its own
    spans without looking up earlier ones and the query is stateless.
    """

    @cached_property
    def table(self) -> KeyedTable:
        """The activity spans table."""
        key_schema = {"feed": "string", "pincode": "bigint", "block": "bigint"}
        span_aggs = {"first_day": F.min, "last_day": F.max}
        return self._table(
            "spans",
            {**key_schema, **dict.fromkeys(span_aggs, "date")},
            list(key_schema),
            combine=span_aggs,
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        if exists(self.spark, f"{self.folder}/checkpoints/spans/state"):
            # A checkpoint created by a stateful query can only be resumed by a stateful query.
            return {"spans": upsert_into(self.table, activity_spans(stream))}
        # Spark does not push filters or column pruning from `foreachBatch` down to the source scan.
        rows = stream.where(col("feed").isin(*UPDATE_FEEDS)).select(
            "feed", "pincode", "activity_day", *COUNT_COLUMNS
        )
        return {"spans": upsert_into(self.table, rows, activity_spans, cache=False)}

    def result(self) -> DataFrame:
        return silences(self.table.read(merged=False))
