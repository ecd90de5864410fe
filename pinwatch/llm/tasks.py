"""Spark helpers for the operators: code distribution, batching, checkpointing and sampling."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pinwatch.filesystem import address, write_bytes
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.llm.ragged import sizes_to_offsets, run_starts
from pinwatch.session import unless_set
from pinwatch.workspace import checkpoint, new_scratch_folder

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 2 << 20
# Bytes of text per slice, sized so its arrays fit in the CPU cache and need no new OS allocations.
PIECE_BYTES = 1 << 18
_ROW_BYTES = 64

_shipped_to: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(address(spark, path))
    _shipped_to.add(spark.sparkContext)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up the shuffle files that are no longer needed."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with unless_set(df.sparkSession, cleanup_conf):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        return checkpoint(df.select("*"))


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of similar size that exceed `limit` by less than one row."""
    offsets = sizes_to_offsets(sizes + _ROW_BYTES)
    num_slices = -(-offsets[-1] // limit)
    starts = run_starts(offsets[:-1] * num_slices // max(offsets[-1], 1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def _text_slices(texts: pa.Array, limit: int) -> list[slice]:
    return balanced_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def apply_in_slices(
    func: Callable[[pa.Array], Sequence[np.ndarray]], texts: pa.Array
) -> list[np.ndarray]:
    """Apply `func` to small slices of `texts` and concatenate each output array across slices."""
    slices = [texts[rows] for rows in _text_slices(texts, PIECE_BYTES)] or [texts]
    return [np.concatenate(parts) for parts in zip(*map(func, slices))]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of `column`."""
    for batch in batches:
        for rows in _text_slices(batch[column], limit):
            yield batch[rows]


def map_text_batches(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return an Arrow UDF column that applies `func` to `text` in small batches."""
    ship_package(docs.sparkSession)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _text_slices(texts, BATCH_BYTES)]
        )

    return arrow_udf(apply, return_type)("text")


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` rows, choosing those with the smallest hash of `key_cols`."""
    sample_key = deterministic_uniform(key_cols, seed)
    # Prefilter so that each task does not have to emit its own top `max_rows` rows.
    return (
        df.where(sample_key * df.count() < 2 * max_rows + 100)
        .orderBy(sample_key, *key_cols)
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
