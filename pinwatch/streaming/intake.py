"""Streaming jobs that ingest each incoming report or file exactly once."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from pinwatch.operators import deliveries
from pinwatch.operators.feed_rows import is_usable
from pinwatch.schemas import COUNT_COLUMNS, to_ddl
from pinwatch.sources.deliveries import SMALL_FILE_SETTINGS, read_empty_deliveries
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.streaming.job import StreamJob, upsert_into

_REPORT_SCHEMA = {
    "feed": "string",
    "pincode": "bigint",
    "activity_day": "date",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream of reports; in update mode, each is emitted in only one micro-batch.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task. An aggregation combines
    duplicates map-side first, and a report is new as long as they all come from the same batch.
    """
    timestamped_df = stream.where(is_usable()).withColumn(
        "batch_time", current_timestamp()
    )
    reports_df = timestamped_df.groupBy(*_REPORT_SCHEMA).agg(
        expr("min(batch_time) = max(batch_time) as is_new")
    )
    return reports_df.where("is_new").drop("is_new")


class DistinctReportStream(StreamJob):
    """Stores each distinct report once, no matter how late its duplicates arrive."""

    @cached_property
    def table(self) -> KeyedTable:
        """The append-only reports table."""
        return self._table(
            "reports", _REPORT_SCHEMA, list(_REPORT_SCHEMA), snapshot_every=None
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"reports": upsert_into(self.table, deduplicate_stream(stream))}

    def result(self) -> DataFrame:
        # Each report is written only once, so the history equals the table and needs no merge.
        return self.table.history().select(*_REPORT_SCHEMA)


class DeliveryStream(StreamJob):
    """Ingests each file from `stream_deliveries` once, quarantining unreadable files and lines.

    Accepted and rejected records are two partitions of one sink, so a file is parsed once and both
    are committed atomically.
    """

    settings = SMALL_FILE_SETTINGS

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        partition_expr = expr("if(status = 'ok', 'accepted', 'quarantine')")
        parsed_df = deliveries.parse_files(stream).withColumn("shelf", partition_expr)
        return {"lines": self._append(parsed_df, "lines").partitionBy("shelf")}

    def _shelf(self, partition_value: str) -> DataFrame:
        string_fields = dict.fromkeys(
            ("file_path", "file_problem", "line", "status", "shelf"), "string"
        )
        schema = {**_REPORT_SCHEMA, **string_fields, "file_id": "bigint"}
        lines_df = self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/lines"
        )
        return lines_df.where(col("shelf") == partition_value).drop("shelf")

    def result(self) -> DataFrame:
        return deliveries.monthly_line_totals(self.lines())

    def lines(self) -> DataFrame:
        """Return the accepted lines, which can be used in place of valid feed rows."""
        return deliveries.accepted_lines(self._shelf("accepted"))

    def quarantine(self, source_folder: str | None = None) -> DataFrame:
        """Return unreadable files and invalid lines with their source file and rejection reason.

        The streaming file source skips zero-byte files. Pass `source_folder` to include them.
        """
        parsed_df = self._shelf("quarantine")
        if source_folder:
            empty_files_df = read_empty_deliveries(self.spark, source_folder)
            parsed_df = parsed_df.unionByName(deliveries.parse_files(empty_files_df))
        return deliveries.rejected_records(parsed_df)
