"""Detect benchmark contamination in documents using greedy string tiling.

Documents are joined to benchmark items on seeds, which are n-grams of `min_match` words. A pair
whose seeds could cover enough of the item is then tiled: the longest common run of unmarked words
is repeatedly found by Karp-Rabin hashing and marked on both sides. Tiles can match in any order, so
reordered passages are detected. Case and punctuation are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    inline,
    least,
    lit,
    octet_length,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pinwatch.llm.ragged import isin_sorted, run_starts, concat_ranges
from pinwatch.llm.tasks import map_text_batches, store
from pinwatch.llm.words import GOLDEN_RATIO_64, hash_alphanumeric_words, hash_ngrams
from pinwatch.operators.ranking import with_running_total

# Bytes of benchmark text per broadcast index. The index itself is about five times this size.
INDEX_BYTES = 16 << 20
_ITEM_BYTES = 16
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, coverage: double,"
    " tiles: array<struct<item_start: long, doc_start: long, length: long>>>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching a benchmark item.

    An item matches if tiles of at least `min_match` words cover a `coverage` fraction of it. The
    tiles must also total `min_words` words, or all of a shorter item, so that two common phrases do
    not cause a false positive. Items shorter than `min_match` never match.
    """

    min_match: int = 4
    coverage: float = 0.5
    min_words: int = 12

    def words_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of tiled words required to match items of these lengths."""
        min_by_coverage = np.ceil(np.round(self.coverage * item_lengths, 9))
        return np.maximum(min_by_coverage, np.clip(item_lengths, 1, self.min_words))


class Tile(NamedTuple):
    """A span shared by an item and a document, with offsets and length measured in words."""

    item_start: int
    doc_start: int
    length: int


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per matching document and item pair, with its `coverage` and `tiles`.

    `items` must have `item_id` and `text` columns. The corpus is never shuffled. A benchmark larger
    than `index_bytes` is split into shards, with one corpus scan per shard. Null and empty texts
    never match, on either side.
    """
    shard_matches = (
        store(
            docs.select(col("doc_id").cast("long"), inline(_match_items(docs, index)))
        )
        for index in _broadcast_seed_indexes(items, tiling, index_bytes)
    )
    return reduce(DataFrame.union, shard_matches)


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, and best match (`item_id`, `coverage`).

    Coverage ties are broken by the lowest item id. Clean documents have a null `item_id` and
    coverage 0. Each row is evaluated independently, even if its id is null or duplicated.
    """
    scored_docs = docs.select("doc_id", "text", lit(None).alias("best"))
    for shard, index in enumerate(_broadcast_seed_indexes(items, tiling, index_bytes)):
        ranked_matches = transform(
            _match_items(docs, index),
            lambda match: struct(
                (-match.coverage).alias("rank"), match.item_id.alias("item_id")
            ),
        )
        current_docs = store(scored_docs) if shard else scored_docs
        scored_docs = current_docs.withColumn(
            "best", least("best", array_min(ranked_matches))
        )
    return scored_docs.selectExpr(
        "doc_id",
        "best is not null as contaminated",
        "best.item_id",
        "coalesce(-best.rank, 0) as coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, unchanged and without a shuffle.

    Rows are materialized between shards of a large benchmark so that no task holds two indexes.
    """
    for shard, index in enumerate(_broadcast_seed_indexes(items, tiling, index_bytes)):
        current_docs = store(docs) if shard else docs
        docs = current_docs.where(size(_match_items(docs, index)) == 0)
    return docs


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two word hash sequences, longest match first, then by item and document position."""
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)
    tiles = []
    max_length = min(len(item), len(doc))
    while length := _longest_match(item_seq, doc_seq, min_match, max_length):
        doc_starts, doc_hashes = doc_seq.windows(length)
        item_starts, item_hashes = item_seq.windows(length)
        is_shared = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[is_shared].tolist(), item_hashes[is_shared]
        ):
            item_span = slice(item_start, item_start + length)
            if item_seq.marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_hashes == window_hash].tolist():
                doc_span = slice(doc_start, doc_start + length)
                if not doc_seq.marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_seq.marked[item_span] = doc_seq.marked[doc_span] = True
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        max_length = length - 1
    return tiles


class _MarkedSequence:
    """Karp-Rabin prefix sums for a sequence, with a mask of the words already tiled."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.marked = np.zeros(len(tokens), bool)
        weighted = tokens * np.full(len(tokens), GOLDEN_RATIO_64).cumprod()
        self._sums = np.cumulative_sum(weighted, include_initial=True)
        self._unshift = np.full(len(tokens), _GOLDEN_RATIO_INVERSE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every unmarked window of `length` words."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def _longest_match(
    item_seq: _MarkedSequence,
    doc_seq: _MarkedSequence,
    min_length: int,
    max_length: int,
) -> int:
    """Binary search the range for the length of the longest common unmarked run; 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        item_hashes = np.sort(item_seq.windows(length)[1])
        doc_hashes = doc_seq.windows(length)[1]
        if isin_sorted(doc_hashes, item_hashes).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


class _SeedIndex:
    """An inverted index from sorted seed hashes to word positions in benchmark items."""

    def __init__(self, items: pa.Table, tiling: TilingConfig) -> None:
        self._min_match = tiling.min_match
        self._item_ids = items["item_id"].combine_chunks()
        self._words = hash_alphanumeric_words(items["text"])
        self._needed = tiling.words_needed(self._words.sizes)
        seeds = hash_ngrams(self._words, tiling.min_match)
        order = np.argsort(seeds.values)
        self._seeds = seeds.values[order]
        self._places = concat_ranges(self._words.bounds[:-1], seeds.sizes)[order]
        # A lookup table of hash prefixes filters out most corpus seeds before the binary search.
        self._shift = 64 - min(len(order).bit_length() + 6, 24)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[self._seeds >> self._shift] = True

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id, coverage and tiles of every matching item for each text."""
        docs = hash_alphanumeric_words(texts)
        seeds = hash_ngrams(docs, self._min_match)
        seeds = seeds.where(
            self._occupied[(seeds.values >> self._shift).view(np.int64)]
        )
        seeds = seeds.where(isin_sorted(seeds.values, self._seeds))
        matches_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(seeds.sizes).tolist():
            for item_idx in self._candidates(np.unique(seeds[row])).tolist():
                tiles = greedy_string_tiling(
                    self._words[item_idx], docs[row], self._min_match
                )
                tiled_words = sum(tile.length for tile in tiles)
                if tiled_words >= self._needed[item_idx]:
                    coverage = tiled_words / self._words.sizes[item_idx]
                    matches_by_row[row].append(
                        (self._item_ids[item_idx].as_py(), coverage, tiles)
                    )
        return matches_by_row

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items with enough seed coverage, an upper bound on tile coverage."""
        first_idx = self._seeds.searchsorted(seeds)
        counts = self._seeds.searchsorted(seeds, side="right") - first_idx
        positions = np.sort(self._places[concat_ranges(first_idx, counts)])
        covered_words = np.minimum(
            np.diff(positions, append=len(self._words.values)), self._min_match
        )
        items = self._words.bounds.searchsorted(positions, side="right") - 1
        starts = run_starts(items)
        return items[starts][
            np.add.reduceat(covered_words, starts) >= self._needed[items[starts]]
        ]


def _broadcast_seed_indexes(
    items: DataFrame, tiling: TilingConfig, index_bytes: int
) -> Iterator[Broadcast]:
    """Yield a broadcast index per `index_bytes` of benchmark text, or one empty index if none."""
    texts = (
        items.select(col("item_id").cast("long"), "text")
        .where("text is not null")
        .distinct()
    )
    size_bytes = octet_length("text") + _ITEM_BYTES
    items_with_offsets = store(
        with_running_total(texts, ["item_id", "text"], size_bytes, "end")
    )
    for shard in range(
        math.ceil((items_with_offsets.agg(F.max("end")).first()[0] or 1) / index_bytes)
    ):
        shard_items = items_with_offsets.where(
            f"(end - 1) div {index_bytes} = {shard}"
        ).toArrow()
        yield items.sparkSession.sparkContext.broadcast(_SeedIndex(shard_items, tiling))


def _match_items(docs: DataFrame, index: Broadcast) -> Column:
    """Return an array column of the indexed items that match each row's text."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    return map_text_batches(
        docs,
        lambda texts: pa.array(index.value.matches(texts), arrow_type),
        _MATCHES_SCHEMA,
    )
