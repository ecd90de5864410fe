"""Aggregate n-gram or chunk statistics across the corpus and join them back to the documents.

This is a group-by and a join on a hash key, with map-side pre-aggregation. The corpus is stored in
blocks of a few megabytes. Each block emits its distinct keys, packed into one row per bucket.
Buckets return their aggregates in the same order, so the keys are not shuffled back. This also
limits skew: a key that occurs in every document adds only one entry per block to its bucket.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from pinwatch.llm.ragged import Ragged, run_starts
from pinwatch.llm.tasks import ship_package, split_batches, store
from pinwatch.llm.words import find_duplicate_hashes

BLOCK_BYTES = 6 << 20
_DOC_ROWS_BUCKET = -1
_OVERFLOW_MARKER = 255
_VALUES_SCHEMA = "block long, bucket int, payload binary, large binary"


class CompressedBlocks:
    """DataFrames stored as compressed blocks of rows.

    The inputs must have the same columns, including `text`. Each block holds rows from one input.
    """

    def __init__(self, *dfs: DataFrame) -> None:
        spark = dfs[0].sparkSession
        ship_package(spark)
        serialized_dfs = [
            df.mapInArrow(_serialize_blocks, "payload binary").withColumn(
                "part", lit(part)
            )
            for part, df in enumerate(dfs)
        ]
        self._parts = len(dfs)
        block_id = monotonically_increasing_id() * self._parts + col("part")
        self._frame = store(
            reduce(DataFrame.union, serialized_dfs).select(
                block_id.alias("block"), "payload"
            )
        )
        self._buckets = max(self._frame.count(), spark.sparkContext.defaultParallelism)

    def combine(
        self,
        extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        merge: np.ufunc = np.add,
    ) -> DataFrame:
        """Aggregate values by key across all blocks (sum or `np.minimum`) and store the result.

        `extract_entries` returns a block's distinct 64-bit hashes in ascending order and an int64
        value for each. In the result, the `keys` column sums to the number of keys with a nonzero
        aggregate, and the `total` column sums to the total of all aggregates.
        """
        num_buckets = self._buckets

        def partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    keys, values = extract_entries(_deserialize_block(payload))
                    bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int32)
                    offsets = np.append(run_starts(bucket_ids), len(keys))
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(offsets) - 1),
                            "bucket": bucket_ids[offsets[:-1]],
                            **_encode_values(Ragged(values, offsets)),
                            "keys": Ragged(keys, offsets).to_binary(),
                        }
                    )

        def aggregate_bucket(entries: pa.Table) -> pa.Table:
            keys = Ragged.from_binary(entries["keys"], np.uint64)
            duplicate_idx, first_idx = find_duplicate_hashes(keys.values)
            merged = _decode_values(entries)
            merge.at(merged, first_idx, merged[duplicate_idx])
            merged[duplicate_idx] = duplicate_values = merged[first_idx]
            is_first_row = np.arange(len(entries)) == 0
            return pa.table(
                {
                    "block": entries["block"],
                    "bucket": entries["bucket"],
                    **_encode_values(Ragged(merged, keys.bounds)),
                    "keys": is_first_row
                    * (np.count_nonzero(merged) - np.count_nonzero(duplicate_values)),
                    "total": is_first_row * (merged.sum() - duplicate_values.sum()),
                }
            )

        return store(
            self._frame.mapInArrow(partition_entries, f"{_VALUES_SCHEMA}, keys binary")
            .groupBy("bucket")
            .applyInArrow(aggregate_bucket, f"{_VALUES_SCHEMA}, keys long, total long")
        )

    def apply(
        self,
        aggregates: Sequence[DataFrame],
        func: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
        schema: StructType | str,
        part: int | None = None,
    ) -> DataFrame:
        """Apply `func` to each block and its aggregated values, optionally for one input `part`.

        `func` receives one array per DataFrame in `aggregates`, aligned with the block's keys.
        """
        num_aggregates = len(aggregates)

        def process_block(block_rows: pa.Table) -> pa.Table:
            block_rows = block_rows.sort_by(
                [("source", "ascending"), ("bucket", "ascending")]
            )
            sources = block_rows["source"].to_numpy()
            values = [
                _decode_values(block_rows.filter(sources == source))
                for source in range(num_aggregates)
            ]
            return func(_deserialize_block(block_rows["payload"][0]), values)

        dfs = [
            self._frame.withColumns({"bucket": lit(0), "large": lit(b"")}),
            *aggregates,
        ]
        tagged_dfs = [
            df.select(
                "block", lit(source).alias("source"), "bucket", "payload", "large"
            )
            for source, df in enumerate(dfs, _DOC_ROWS_BUCKET)
        ]
        rows = reduce(DataFrame.union, tagged_dfs)
        if part is not None:
            rows = rows.where(col("block") % self._parts == part)
        return rows.groupBy("block").applyInArrow(process_block, schema)


def _encode_values(values: Ragged) -> dict[str, pa.Array]:
    """Encode each value as one byte, since most counts are small. Overflows go in `large`."""
    byte_values = np.minimum(values.values.view(np.uint64), _OVERFLOW_MARKER).astype(
        np.uint8
    )
    return {
        "payload": Ragged(byte_values, values.bounds).to_binary(),
        "large": values.where(byte_values == _OVERFLOW_MARKER).to_binary(),
    }


def _decode_values(rows: pa.Table) -> np.ndarray:
    values = Ragged.from_binary(rows["payload"]).values.astype(np.int64)
    values[values == _OVERFLOW_MARKER] = Ragged.from_binary(
        rows["large"], np.int64
    ).values
    return values


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in split_batches(batches, limit=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
