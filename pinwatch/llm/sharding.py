"""Split documents into size-balanced shards with a histogram sort, using only DataFrame functions.

Rows are sorted by a hexadecimal key: the text hash followed by the id hash. Each pass computes the
exact number of bytes below a set of probe keys. A splitter is finalized once its nearest probe is
within tolerance; the rest are refined in the next pass. The rows are then shuffled once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    floor,
    get,
    left,
    lit,
    lpad,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from pinwatch.functions.columns import typed_literal, alias_columns
from pinwatch.llm.tasks import unique_column_name, store

ID_BYTES = 8
PROBES_PER_PASS = 4096
_HASH_DIGITS = 16
_MAX_KEY_SENTINEL = "~"


class _KeyRange(NamedTuple):
    """Byte and row counts for the keys from `low` to `high`, inclusive."""

    low: str
    high: str
    bytes: int
    rows: int
    bytes_below: int = 0
    rows_below: int = 0


class _Splitter(NamedTuple):
    key: str
    rows_below: int


def shard(docs: DataFrame, num_shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 8), `shard`, and `slot` (zero-based position in the shard).

    Each boundary deviates from its ideal position by at most `tolerance` times the mean shard
    size, or half the largest document. Identical texts are adjacent and are split across shards
    only when that bound requires it. The result is independent of input partitioning and order.

    A null text has size 8, and a null id is treated like any other id. Rows with the same id and
    text get consecutive slots in the same shard. Small inputs may leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + ID_BYTES
    key = concat(_hex_hash(text), _hex_hash(col("doc_id")))

    # Sort each shard in several partitions so that a low shard count does not limit parallelism.
    partitions_per_shard = -(
        -int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // num_shards
    )
    keyed_df = store(docs.select(*alias_columns(key=key, size=size)))
    splitters = _find_splitters(
        keyed_df, num_shards * partitions_per_shard, tolerance / num_shards
    )
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    partition_id = col(partition_col)
    row_index = row_number().over(Window.partitionBy(partition_id).orderBy(key_col)) - 1
    return (
        docs.withColumns({"size": size, key_col: key})
        .withColumn(
            partition_col, _bisect_right(col(key_col), [s.key for s in splitters])
        )
        .repartitionById(len(row_offsets), partition_id)
        .withColumn("shard", floor(partition_id / partitions_per_shard).cast("int"))
        .withColumn(
            "slot",
            typed_literal(slot_offsets, "array<bigint>")[partition_id] + row_index,
        )
        .drop(key_col, partition_col)
    )


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), _HASH_DIGITS, "0")


def _bisect_right(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted bounds that are less than or equal to `key`, using binary search."""
    steps = [1 << bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]
    padded_bounds = typed_literal(
        [*bounds, *[_MAX_KEY_SENTINEL] * (sum(steps) - len(bounds))], "array<string>"
    )
    return aggregate(
        lit(steps),
        lit(0),
        lambda count, step: when(
            padded_bounds[count + step - 1] <= key, count + step
        ).otherwise(count),
    )


def _find_splitters(
    keyed_df: DataFrame, num_partitions: int, tolerance: float
) -> list[_Splitter]:
    """Find the keys that split the rows into partitions of equal byte size.

    Where possible, each splitter is within `tolerance` times the total bytes of its target offset.
    """
    *stats, max_doc_size = keyed_df.agg(*_key_range_aggregates(), F.max("size")).first()
    full_range = _KeyRange(*stats)
    if not full_range.rows:
        return []
    splitters = []
    pending = {
        full_range.bytes * i / num_partitions: full_range
        for i in range(1, num_partitions)
    }
    while pending:
        histograms = _histogram(keyed_df, sorted(set(pending.values())))
        probed, pending = pending, {}
        for target, key_range in probed.items():
            buckets = histograms[key_range]
            bucket = buckets[
                bisect_right(buckets, target, key=lambda b: b.bytes_below) - 1
            ]
            undershoot = target - bucket.bytes_below
            overshoot = bucket.bytes_below + bucket.bytes - target
            is_single_text = bucket.low[:_HASH_DIGITS] == bucket.high[:_HASH_DIGITS]
            max_error = max(
                tolerance * full_range.bytes, max_doc_size / 2 if is_single_text else 0
            )
            if min(undershoot, overshoot) > max_error and bucket.low != bucket.high:
                pending[target] = bucket
            elif undershoot <= overshoot:
                splitters.append(_Splitter(bucket.low, bucket.rows_below))
            else:
                splitters.append(
                    _Splitter(
                        bucket.high + _MAX_KEY_SENTINEL, bucket.rows_below + bucket.rows
                    )
                )
    return sorted(splitters)


def _key_range_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]


def _histogram(
    keyed_df: DataFrame, key_ranges: Sequence[_KeyRange]
) -> dict[_KeyRange, list[_KeyRange]]:
    """Bucket each key range by the first digits in which its keys differ, in one aggregation."""
    extra_digits = max(1, ((PROBES_PER_PASS // len(key_ranges)).bit_length() - 1) // 4)
    prefix_lengths = [
        len(commonprefix([r.low, r.high])) + extra_digits for r in key_ranges
    ]
    key, range_index = col("key"), col("number")
    bucket_stats_df = (
        keyed_df.withColumn(
            "number", _bisect_right(key, [r.low for r in key_ranges]) - 1
        )
        .where(
            key
            <= get(
                typed_literal([r.high for r in key_ranges], "array<string>"),
                range_index,
            )
        )
        .groupBy(
            range_index,
            left(key, typed_literal(prefix_lengths, "array<int>")[range_index]),
        )
        .agg(*_key_range_aggregates())
    )
    histograms: dict[_KeyRange, list[_KeyRange]] = {r: [] for r in key_ranges}
    for index, _, *stats in sorted(bucket_stats_df.collect()):
        buckets = histograms[key_ranges[index]]
        prev = buckets[-1] if buckets else key_ranges[index]._replace(bytes=0, rows=0)
        buckets.append(
            _KeyRange(
                *stats, prev.bytes_below + prev.bytes, prev.rows_below + prev.rows
            )
        )
    return histograms
