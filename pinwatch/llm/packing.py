"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed bag of tokens is projected into a low-dimensional space. The documents are
sorted along a Hilbert curve through that space, concatenated, and split every `length` tokens.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from pinwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from pinwatch.llm.tasks import ship_package, split_batches, store
from pinwatch.llm.tokenization import Vocabulary
from pinwatch.llm.words import mix64
from pinwatch.operators.ranking import with_running_total

HASHED_FEATURES = 4096
DIMENSIONS = 5
AXIS_BITS = 12
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 4096
) -> DataFrame:
    """Return one row per document piece in a sequence. Only the last sequence can be partial.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, and is at
    `offset` in sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers.

    A null or empty text encodes to just the end token. Documents with the same Hilbert key are
    ordered by `doc_id`, nulls first. Duplicate rows are packed separately.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    ship_package(docs.sparkSession)
    id_type = np.min_scalar_type(vocabulary.size - 1)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": hilbert_keys(
                        _project_to_grid(ids, vocabulary.size), AXIS_BITS
                    ),
                    "doc_tokens": ids.sizes,
                    "ids": Ragged(ids.values.astype(id_type), ids.bounds).to_binary(),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], id_type)
            yield _split_into_pieces(
                batch["doc_id"], ids, batch["end"].to_numpy(), length
            )

    encoded = store(
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            encode_documents, "doc_id long, key long, doc_tokens long, ids binary"
        )
        .withColumn("row", monotonically_increasing_id())
    )
    # Range-sort only keys and lengths, so the token ids are shuffled once, in the offset join.
    end_offsets = with_running_total(
        encoded.drop("ids"), ["key", "doc_id", "row"], col("doc_tokens"), "end"
    )
    with_offsets = encoded.join(
        end_offsets.select("row", "end").hint("shuffle_hash"), "row"
    )
    return with_offsets.select("doc_id", "end", "ids").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into `sequence_id`, `n_tokens` and `ids`.

    `ids` is right-padded to `length` tokens with `pad_id`.
    """
    parts = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(concatenated, lit(4 * length), lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell. `cells` has one row per axis.

    Based on J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@cache
def _build_projection_matrix(vocabulary_size: int) -> np.ndarray:
    """Build the random projection matrix, with one row per axis and one column per token."""
    features = mix64(np.arange(vocabulary_size)) % HASHED_FEATURES
    projection = mix64(np.arange(DIMENSIONS * HASHED_FEATURES)).astype(np.int8)
    return np.ascontiguousarray(projection.reshape(DIMENSIONS, -1)[:, features])


def _project_to_grid(ids: Ragged, vocabulary_size: int) -> np.ndarray:
    """Return each document's grid cell. Vectors are normalised, so only direction matters."""
    tokens = ids.values.astype(np.intp)
    points = np.array(
        [ids.sums(axis[tokens]) for axis in _build_projection_matrix(vocabulary_size)],
        float,
    )
    unit_vectors = points / np.maximum(np.linalg.norm(points, axis=0), 1)
    return np.rint((unit_vectors + 1) / 2 * ((1 << AXIS_BITS) - 1))


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, given their end offsets in the token stream."""
    doc_starts = doc_ends - ids.sizes
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_ends = np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": ids.sizes[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * length,
            "ids": Ragged(
                ids.values.astype("<u4"), sizes_to_offsets(piece_ends - piece_starts)
            ).to_binary(),
        }
    )
