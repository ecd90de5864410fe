"""Deduplicate substrings using content-defined chunking.

A rolling gear hash is computed over the bytes. In each sliding window of `WINDOW` word starts, the
one with the minimum hash becomes a chunk boundary. Boundaries therefore depend only on nearby
bytes: an insertion affects only adjacent boundaries, and two copies of a passage share all chunks
except those at their edges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from pinwatch.functions.columns import quoted
from pinwatch.llm.blocks import CompressedBlocks
from pinwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from pinwatch.llm.tasks import apply_in_slices
from pinwatch.llm.words import (
    distinct_hashes,
    is_space,
    mix64,
    sliding_uint64_view,
    find_duplicate_hashes,
    span_hashes,
)

WINDOW = 8
# Each byte shifts the 16-bit hash left by two, so the hash depends only on the last eight bytes.
_GEAR = mix64(np.arange(256)).astype(np.uint16)
_GEAR_SHIFT, _GEAR_REACH = 2, 8
# Precomputed hashes of all byte pairs, indexed by their little-endian value.
_GEAR_PAIRS = np.add.outer(_GEAR, _GEAR << _GEAR_SHIFT).ravel()
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_RESULT_SCHEMA = "text string, removed_bytes long, removed_spans array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 30, min_bytes: int = 600
) -> DataFrame:
    """Remove passages from `text` that occur earlier in the corpus, by `doc_id` and position.

    A run of duplicate chunks is removed if it has at least `min_words` words or `min_bytes` bytes.
    The defaults remove every later copy of a 50-word passage, apart from a few words at its edges,
    and preserve common phrases. In scripts written without spaces, each character counts as a
    word. Adds `removed_bytes` and `removed_spans` (byte offsets into the original text).

    All rows are returned, and a null text stays null. Null ids sort last. Rows with the same id
    are not deduplicated against each other, so both keep any passage that only they share.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    row = struct(*map(quoted, passthrough_cols)).alias("row")
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("rank")
    ranked_df = docs.select(row, rank, "text")

    def deduplicate_batch(
        batch: pa.RecordBatch, lookup_results: list[np.ndarray]
    ) -> pa.Table:
        chunks = Chunks(batch["text"])
        starts, ends = chunks.repeats(
            batch["rank"].to_numpy(), *lookup_results, min_words, min_bytes
        )
        return pa.table(
            {"row": batch["row"], **_remove_spans(batch["text"], starts, ends)}
        )

    blocks = CompressedBlocks(ranked_df)
    min_doc_ids = blocks.combine(_min_doc_id_per_chunk, np.minimum)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduped_df = blocks.apply(
        [min_doc_ids],
        deduplicate_batch,
        StructType([ranked_df.schema["row"], *result_schema]),
    )
    retained_cols = [
        name
        for name in docs.columns
        if name == "text" or name.lower() not in result_schema.names
    ]
    columns = [
        "text" if name == "text" else col("row")[name].alias(name)
        for name in retained_cols
    ]
    return deduped_df.select(*columns, "removed_bytes", "removed_spans")


def gear_hashes(text: Ragged, positions: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `h = (h << 2) + gear[byte]` of the text before each position."""
    preceding_bytes = sliding_uint64_view(text.values)

    def hash_preceding_bytes(offsets: np.ndarray) -> np.ndarray:
        state = np.zeros(len(offsets), np.uint16)
        for pair_hash in (
            _GEAR_PAIRS.take(preceding_bytes[offsets].view("<u2")).reshape(-1, 4).T
        ):
            state <<= 2 * _GEAR_SHIFT
            state += pair_hash
        return state

    hashes = hash_preceding_bytes(positions)
    # Near the start of a text, subtract the contribution of the previous text's trailing bytes.
    text_starts = text.bounds[:-1]
    first_indices = positions.searchsorted(text_starts)
    counts = (
        positions.searchsorted(text_starts + np.minimum(text.sizes, _GEAR_REACH))
        - first_indices
    )
    indices = concat_ranges(first_indices, counts)
    starts = text_starts.repeat(counts)
    hashes[indices] -= hash_preceding_bytes(starts) << (
        _GEAR_SHIFT * (positions[indices] - starts)
    ).astype(np.uint16)
    return hashes


class Chunks:
    """Content-defined chunks of a batch of texts. They cover every byte and never span texts."""

    def __init__(self, texts: pa.Array) -> None:
        digests, n_words, n_bytes, n_chunks = apply_in_slices(_chunk_texts, texts)
        self.word_bounds = sizes_to_offsets(n_words)
        self.byte_bounds = sizes_to_offsets(n_bytes)
        self.digests = Ragged(digests, sizes_to_offsets(n_chunks))

    def repeats(
        self,
        doc_ids: np.ndarray,
        min_doc_ids: np.ndarray,
        min_words: int,
        min_bytes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte spans to remove, given the minimum document id per distinct digest."""
        digests = self.digests
        _, inverse_indices = distinct_hashes(digests.values)
        within_doc_duplicates, _ = find_duplicate_hashes(
            digests.values ^ mix64(digests.owners)
        )
        is_duplicate = min_doc_ids[inverse_indices] < doc_ids[digests.owners]
        is_duplicate[within_doc_duplicates] = True
        run_starts, run_ends = digests.runs(is_duplicate)
        starts = self.byte_bounds[run_starts]
        ends = self.byte_bounds[run_ends]
        word_counts = self.word_bounds[run_ends] - self.word_bounds[run_starts]
        is_long = (word_counts >= min_words) | (ends - starts >= min_bytes)
        return starts[is_long], ends[is_long]


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each chunk's digest, word count and byte count, and each text's chunk count."""
    text = Ragged.from_binary(texts)
    data = text.values
    text_starts = text.bounds[:-1][text.sizes > 0]
    space_mask = is_space(data)
    is_word_start = data >= 0xE0
    is_word_start[1:] |= space_mask[:-1] & ~space_mask[1:]
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start)

    hashes = Ragged(
        gear_hashes(text, word_starts), np.searchsorted(word_starts, text.bounds)
    )
    is_boundary = _window_minima(hashes)
    is_boundary[np.searchsorted(word_starts, text_starts)] = True
    boundary_indices = np.flatnonzero(is_boundary)

    chunk_offsets = np.append(word_starts[boundary_indices], len(data))
    return (
        span_hashes(data, chunk_offsets[:-1], chunk_offsets[1:]),
        np.diff(boundary_indices, append=len(word_starts)),
        np.diff(chunk_offsets),
        np.diff(chunk_offsets.searchsorted(text.bounds)),
    )


def _window_minima(hashes: Ragged) -> np.ndarray:
    """Mark the leftmost minimum in each sliding window of `WINDOW` hashes within a row."""
    count = len(hashes.values)
    minima = hashes.values.astype(np.int64) << 32 | np.arange(count)
    width = 1
    while step := min(width, WINDOW - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    window_starts = concat_ranges(
        hashes.bounds[:-1], np.maximum(hashes.sizes - WINDOW + 1, 0)
    )
    is_minimum = np.zeros(count, bool)
    is_minimum[minima[window_starts] & 0xFFFFFFFF] = True
    return is_minimum


def _min_doc_id_per_chunk(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    digests = Chunks(batch["text"]).digests
    distinct_digests, inverse_indices = distinct_hashes(digests.values)
    min_doc_ids = np.full(len(distinct_digests), _NULL_ID_SENTINEL)
    np.minimum.at(
        min_doc_ids, inverse_indices, batch["rank"].to_numpy()[digests.owners]
    )
    return distinct_digests, min_doc_ids


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Remove spans (byte offsets into the concatenated texts) and return the result columns."""
    text = Ragged.from_binary(texts)
    span_sizes = Ragged(ends - starts, np.searchsorted(starts, text.bounds))
    removed_bytes = span_sizes.sums(span_sizes.values)
    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(text.values)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    remaining = Ragged(
        text.values[keep_mask], sizes_to_offsets(text.sizes - removed_bytes)
    ).to_binary()
    text_starts = text.bounds[span_sizes.owners]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "text": pc.if_else(texts.is_valid(), remaining.view(pa.string()), None),
        "removed_bytes": pa.array(removed_bytes),
        "removed_spans": Ragged(spans, span_sizes.bounds).to_lists(),
    }
