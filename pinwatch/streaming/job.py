"""Shared infrastructure for streaming jobs: the source, checkpoints and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators.feed_rows import union_feeds
from pinwatch.schemas import FEEDS, ColumnTypes
from pinwatch.session import get_file_listing_settings, overridden, unless_set
from pinwatch.sources.feeds import stream_feed
from pinwatch.sources.keyed_table import KeyedTable
from pinwatch.workspace import cached

# State grows with the data, so keep it on disk in RocksDB. Cluster settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This metric adds a lookup to every write, which takes a quarter of a large batch's runtime.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_rows(
    spark: SparkSession, folders: Mapping[str, str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in each named feed's folder and union them as feed rows."""
    return union_feeds(
        {
            name: stream_feed(spark, folder, FEEDS[name], files_per_batch)
            for name, folder in folders.items()
        }
    )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that run one or more streaming queries writing to `folder`."""

    spark: SparkSession
    folder: str
    config: AuditConfig = DEFAULTS

    settings: ClassVar[Mapping[str, str]] = STATE_STORE_SETTINGS

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval like `5 minutes`, or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_root = f"{self.folder}/checkpoints"
        # A query copies the session's settings when it starts.
        with unless_set(self.spark, self.settings):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                for name, sink in self.sinks(stream).items()
            ]

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Run the queries until they terminate and return the result. Stop all if any fails."""
        # File sources plan every batch with the settings of this session, not the query's copy.
        with unless_set(
            self.spark, {**self.settings, **get_file_listing_settings(self.spark)}
        ):
            _await_all(self.start(stream, every))
            return self.result()

    def _table(
        self, name: str, schema: ColumnTypes, key_columns: Sequence[str], **options: Any
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, **options
        )

    def _append(self, rows: DataFrame, name: str) -> DataStreamWriter:
        """Append a stateless stream via Spark's file sink, whose metadata log ensures exactly-once."""
        return rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def upsert_into(
    table: KeyedTable,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
    cache: bool = True,
) -> DataStreamWriter:
    """Upsert each micro-batch into `table` exactly once, applying `transform_batch` if given.

    With `cache`, the batch is persisted so that `transform_batch` can read it more than once.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label == table.last_label():
            # A batch replayed on restart is already committed, but must run to rebuild its state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with overridden(batch_df.sparkSession, _commit_settings(table.spark)):
            if transform_batch is None:
                table.commit(label, batch_df)
            else:
                with cached(batch_df) if cache else nullcontext():
                    table.commit(label, transform_batch(batch_df))

    return stream.writeStream.outputMode("update").foreachBatch(commit_batch)


def _commit_settings(spark: SparkSession) -> dict[str, str]:
    """Return commit settings that restore the session's AQE, which stateful queries disable.

    Without AQE the table's rebalancing is ignored, and every task writes a file to every
    partition. The stateful part of a batch is planned before the commit, so it is unaffected.
    """
    aqe_key = "spark.sql.adaptive.enabled"
    return {
        aqe_key: spark.conf.get(aqe_key),
        # Coalescing partitions would make the join tasks larger.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Poll the queries until all terminate, so that any failure is raised within seconds."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
