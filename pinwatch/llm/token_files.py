"""Read and write a tokenized corpus as bit-packed binary files, sorted by ascending `doc_id`.

Each file has the following layout, with all metadata stored as little-endian 64-bit integers:

    blocks     token ids packed to the vocabulary's bit width; each block holds whole documents
    index      the byte offset of each block and of the index; each block's first document and
               the document count; each document's token offset and the token count; each
               `doc_id`; a flag per document, 1 if its id is null
    trailer    bits per token id, block count, document count, and the magic bytes `PWTOKEN1`

The `manifest` table in the same directory lists each file with its starting token offset in the
corpus. It is written last, and only from successful tasks, so it never lists a partially written
file after an executor is lost.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pinwatch import filesystem
from pinwatch.llm.bit_packing import pack, packed_size, unpack
from pinwatch.llm.ragged import Ragged, sizes_to_offsets
from pinwatch.llm.tasks import ship_package, split_batches, store
from pinwatch.llm.tokenization import Vocabulary
from pinwatch.operators.ranking import with_running_total
from pinwatch.sources.tables import save_table

_MAGIC = b"PWTOKEN1"
_TRAILER = struct.Struct("<3q8s")


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    tasks: int | None = None,
    blocks_per_file: int = 256,
) -> DataFrame:
    """Write each document's token ids to a new or empty directory and return the manifest.

    The directory may be on any file system that both Hadoop and Arrow can access from all
    executors. A null or empty text is stored as just the end-of-document token. Null ids sort
    first, and rows with the same `doc_id` are sorted by text.

    Documents are range-partitioned by `doc_id` across `tasks` tasks; by default, Spark chooses the
    number. Each block covers about 2 MB of text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if filesystem.entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.make_folder(spark, output_dir)
    uri = filesystem.address(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        blocks = (
            (b["doc_id"], vocabulary.encode(b["text"])) for b in split_batches(batches)
        )
        for file_index, first_block in enumerate(blocks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}.bin"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path) as sink:
                file_blocks = chain([first_block], islice(blocks, blocks_per_file - 1))
                counts = _write_file(sink, file_blocks, vocabulary.bits)
            arrow_fs.move(temp_path, f"{root}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    input_df = docs.select(col("doc_id").cast("long"), "text")
    partitioned_df = input_df.repartitionByRange(*([tasks] if tasks else []), "doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    files_df = store(
        sorted_df.mapInArrow(write_partition, "file string, n_docs long, n_tokens long")
    )
    offsets_df = with_running_total(files_df, ["file"], col("n_tokens"), "end")
    manifest_df = offsets_df.selectExpr(
        "file", "end - n_tokens as start", "n_docs", "n_tokens"
    )
    return save_table(manifest_df, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    uri = filesystem.address(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(f"{root}/{entry['file']}") as source:
                start = entry["start"]
                for doc_ids, token_ids in TokenFile(source).blocks():
                    columns = [
                        doc_ids,
                        start + token_ids.bounds[:-1],
                        token_ids.sizes,
                        token_ids.to_binary(),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(token_ids.values)

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """A random-access reader for one token file, such as a `pyarrow.memory_map`.

    Only the index is held in memory.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER.size, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, num_blocks, num_docs, _ = _TRAILER.unpack(trailer)
        offsets = sizes_to_offsets(
            np.array([num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs, num_docs])
        )
        index_size = 8 * int(offsets[-1])
        index = np.split(
            np.frombuffer(
                source.read_at(index_size, trailer_offset - index_size), "<i8"
            ),
            offsets[1:-1],
        )
        self._block_offsets, self._block_docs, self._doc_starts, doc_ids, null_flags = (
            index
        )
        self._block_starts = self._doc_starts[self._block_docs]
        self.doc_ids = pa.array(doc_ids, mask=null_flags.astype(bool))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return token ids in the file-relative range `[start, stop)`, reading only their bytes."""
        if not 0 <= start <= stop <= self._doc_starts[-1]:
            raise IndexError(f"tokens {start} to {stop} are not in the file")
        parts = [np.empty(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            end = min(stop, self._block_starts[block + 1])
            group, skip_count = divmod(start - self._block_starts[block], 8)
            count = int(end - start + skip_count)
            offset = self._block_offsets[block] + group * self.bits
            data = self._source.read_at(packed_size(count, self.bits), offset)
            parts.append(unpack(data, count, self.bits)[skip_count:])
            start = end
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`, or raise `KeyError`."""
        doc_index = self.doc_ids.index(doc_id).as_py()
        if doc_index < 0:
            raise KeyError(doc_id)
        return self.tokens(*self._doc_starts[doc_index : doc_index + 2])

    def blocks(self) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield the document ids and token ids of each block."""
        for start, end in zip(self._block_docs[:-1], self._block_docs[1:]):
            bounds = self._doc_starts[start : end + 1]
            token_ids = Ragged(self.tokens(bounds[0], bounds[-1]), bounds - bounds[0])
            yield self.doc_ids[start:end], token_ids


def _write_file(
    sink: pa.NativeFile, blocks: Iterable[tuple[pa.Array, Ragged]], bit_width: int
) -> dict[str, int]:
    block_sizes, doc_ids, token_counts = [], [], []
    for block_doc_ids, token_ids in blocks:
        block_sizes.append(sink.write(pack(token_ids.values, bit_width)))
        # Copy the ids, because a slice would keep all the texts of its batch in memory.
        doc_ids.append(pa.concat_arrays([block_doc_ids]))
        token_counts.append(token_ids.sizes)
    all_doc_ids = pa.concat_arrays(doc_ids)
    doc_starts = sizes_to_offsets(np.concatenate(token_counts))
    index = [
        sizes_to_offsets(np.array(block_sizes)),
        sizes_to_offsets(np.array([len(block) for block in token_counts])),
        doc_starts,
        all_doc_ids.fill_null(0).to_numpy(),
        all_doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    sink.write(np.concatenate(index).astype("<i8").tobytes())
    sink.write(_TRAILER.pack(bit_width, len(block_sizes), len(all_doc_ids), _MAGIC))
    return {"n_docs": len(all_doc_ids), "n_tokens": int(doc_starts[-1])}
