"""Ragged arrays: variable-length rows in flat arrays, for vectorised batch processing."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in `sorted_values`, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[bounds[i]:bounds[i + 1]]`. Rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """View the bytes of each string or binary value as `dtype`. Nulls become empty rows."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.bounds * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `terms`, which has one entry per value."""
        dtype = {"f": np.float64, "u": np.uint64}.get(terms.dtype.kind, np.int64)
        totals = np.zeros((len(self), *terms.shape[1:]), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], indices.searchsorted(self.bounds))

    def padded(
        self, fill_value: int, before: int = 0, after: int | np.ndarray = 0
    ) -> Self:
        """Pad each row with `before` leading and `after` trailing copies of `fill_value`."""
        indices = np.concatenate(
            [self.bounds[:-1].repeat(before), self.bounds[1:].repeat(after)]
        )
        values = np.insert(self.values, indices, fill_value)
        return type(self)(values, sizes_to_offsets(self.sizes + before + after))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each true run in `mask`. Runs never span rows."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )
