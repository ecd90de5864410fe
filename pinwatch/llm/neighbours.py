"""Exact top-k search by integer inner product, as a Voronoi k-nearest-neighbour join.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). An extra coordinate lifts every vector onto the unit sphere, where a higher inner product
means a shorter distance. Queries and data are partitioned into cells by nearest pivot. Per-cell
statistics bound each query cell's search radius, and a vector is replicated only to queries within
that radius. Cells are split into blocks of bounded size to spread skewed cells across tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    transform,
)

from pinwatch.llm.ragged import sizes_to_offsets, run_starts, concat_ranges
from pinwatch.llm.tasks import bounded_sample, ship_package, store
from pinwatch.llm.words import mix64

# Vector components per query or data block: 16 MB as doubles.
BLOCK_VALUES = 1 << 21
MAX_PIVOTS = 1024
_ROW_BATCH_SIZE = 1024
# Scores are exact but distances have rounding error, so every bound is relaxed by a larger margin.
_TOLERANCE = 1e-6
_MIN_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, the floor of `scale` times each component of `embedding`.

    Rows are dropped if the id or the embedding is null, or a component is null or not finite.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
    seed: int = 42,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs come from `quantize`. Ties go to the smaller id, and a query never matches its own
    id. Shorter vectors are zero-padded. Duplicate data rows match separately; queries are
    deduplicated by id, keeping the minimum vector. Raises `OverflowError` if a score might not fit
    in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    ship_package(spark)
    data = store(data.select("vec_id", "vector"))
    queries = store(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    (n_rows, width, norm), (n_queries, query_width, query_norm) = _compute_vector_stats(
        data
    ), _compute_vector_stats(queries)
    if not n_rows or not n_queries:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if norm * query_norm >= 2**62:
        raise OverflowError("scores may exceed 64 bits; quantize with a smaller scale")

    space = _VectorSpace(
        max(width, query_width, 1), max(norm, 1.0), norm * query_norm < 2**52
    )
    sample = bounded_sample(
        data, ["vec_id"], min(math.isqrt(n_rows), MAX_PIVOTS), seed
    ).toArrow()
    pivots = np.unique(space.lift_data(space.matrix(sample["vector"])), axis=0)
    data = _assign_cells(
        data, lambda vectors: space.lift_data(space.matrix(vectors)), pivots
    )
    queries = _assign_cells(
        queries, lambda vectors: space.lift_query(space.matrix(vectors)), pivots
    )
    block_rows = max(block_values // space.width, 1)
    plan = spark.sparkContext.broadcast(
        _JoinPlan(space, pivots, queries, data, k, block_rows)
    )

    query_groups, data_groups = (
        df.groupBy("query_block", "data_block") for df in _tiles(queries, data, plan)
    )
    hits = query_groups.cogroup(data_groups).applyInArrow(
        lambda a, b: plan.value.solve(a, b), _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _VectorSpace:
    """A space of `width` dimensions in which every data vector's norm is at most `radius`."""

    width: int
    radius: float
    exact_in_doubles: bool

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        matrix = np.zeros(
            (len(sizes), self.width), float if self.exact_in_doubles else np.int64
        )
        matrix[np.arange(self.width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return matrix

    def lift_data(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_query(self, matrix: np.ndarray) -> np.ndarray:
        norms = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        return np.column_stack([matrix / norms, np.zeros(len(matrix))])


class _CellLayout:
    """Cell sizes, cell radii and the row-to-block assignment for one side of the join."""

    def __init__(self, df: DataFrame, cells: int, block_rows: int) -> None:
        self.sizes = np.zeros(cells, np.int64)
        self.radii = np.zeros(cells)
        cell_stats = df.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, size, radius in cell_stats.collect():
            self.sizes[cell], self.radii[cell] = size, radius
        self._bounds = sizes_to_offsets(self.sizes)
        self._block_rows = block_rows
        self._first = self._bounds[:-1] // block_rows
        self._last = (self._bounds[1:] - 1) // block_rows
        self.block_count = int(self._last[-1]) + 1

    def block_of(self, batch: pa.RecordBatch) -> np.ndarray:
        cell = batch["cell"].to_numpy()
        offset = (mix64(batch["row"].to_numpy()) >> 1).view(np.int64) % self.sizes[cell]
        return (self._bounds[cell] + offset) // self._block_rows

    def cells_in(self, block: int) -> np.ndarray:
        return (self.sizes > 0) & (self._first <= block) & (block <= self._last)

    def blocks_with(self, cells: np.ndarray) -> np.ndarray:
        cells = cells & (self.sizes > 0)
        return np.unique(
            concat_ranges(self._first[cells], (self._last - self._first + 1)[cells])
        )


class _JoinPlan:
    """Cell metadata broadcast to the tasks. Its size depends only on the number of pivots."""

    def __init__(
        self,
        space: _VectorSpace,
        pivots: np.ndarray,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        block_rows: int,
    ) -> None:
        self._space = space
        self._pivots = pivots
        self._k = k
        self._queries = _CellLayout(queries, len(pivots), block_rows)
        self._data = _CellLayout(data, len(pivots), block_rows)
        pivot_distances = _distances(pivots, pivots)
        # At most one of k + 1 ids is a self-match, so a query has k results within `search_radii`.
        search_radii = self._queries.radii + _enclosing_radii(
            data, pivot_distances, k + 1
        )
        self._least_distance = (
            pivot_distances - (self._queries.radii + search_radii)[:, None] - _TOLERANCE
        )

    def _least_for(self, query_block: int) -> np.ndarray:
        """Return, per data cell, the minimum distance from its pivot of this block's candidates."""
        return self._least_distance[self._queries.cells_in(query_block)].min(axis=0)

    def route_data(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data_blocks = self._data.block_of(batch)
            cell = batch["cell"].to_numpy()
            for query_block in range(self._queries.block_count):
                is_candidate = (
                    batch["distance"].to_numpy() >= self._least_for(query_block)[cell]
                )
                yield _with_block_keys(
                    batch.filter(is_candidate), query_block, data_blocks[is_candidate]
                )

    def route_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_blocks = self._queries.block_of(batch)
            for query_block in np.unique(query_blocks):
                rows = batch.filter(query_blocks == query_block)
                for data_block in self._data.blocks_with(
                    self._data.radii >= self._least_for(query_block)
                ):
                    yield _with_block_keys(rows, query_block, data_block)

    def solve(self, queries: pa.Table, data: pa.Table) -> pa.Table:
        """Return each query's top k matches in one data block, pruning cells by distance."""
        space, k = self._space, self._k
        data = data.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        query_matrix = space.matrix(queries["vector"])
        data_matrix = space.matrix(data["vector"])
        points = space.lift_query(query_matrix)
        scale = np.maximum(np.linalg.norm(query_matrix, axis=1), 1) * space.radius
        best_scores = np.full((len(query_matrix), k), _MIN_SCORE)
        best_ids = np.zeros_like(best_scores)
        cells = data["cell"].to_numpy()
        for start, stop in pairwise([*run_starts(cells), len(cells)]):
            cell = cells[start]
            cell_rows = np.arange(start, stop)
            lower_bound = (
                _distances(points, self._pivots[[cell]])[:, 0] - self._data.radii[cell]
            )
            kth_distance = np.sqrt(np.maximum(2 - 2 * (best_scores[:, -1] / scale), 0))
            active_queries = np.flatnonzero(lower_bound <= kth_distance + _TOLERANCE)
            for query_rows in _iter_row_batches(active_queries):
                for data_rows in _iter_row_batches(cell_rows):
                    scores = (
                        query_matrix[query_rows] @ data_matrix[data_rows].T
                    ).astype(np.int64)
                    scores[query_ids[query_rows, None] == data_ids[data_rows]] = (
                        _MIN_SCORE
                    )
                    _merge_top_k(
                        best_scores, best_ids, query_rows, scores, data_ids[data_rows]
                    )
        query_index, rank = np.nonzero(best_scores != _MIN_SCORE)
        columns = [
            query_ids[query_index],
            best_ids[query_index, rank],
            best_scores[query_index, rank],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _tiles(
    queries: DataFrame, data: DataFrame, plan: Broadcast
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query and data row to every (query block, data block) pair that needs it."""
    schema = (
        "vec_id long, vector array<long>, cell long, query_block long, data_block long"
    )
    return (
        queries.mapInArrow(lambda batches: plan.value.route_queries(batches), schema),
        data.mapInArrow(lambda batches: plan.value.route_data(batches), schema),
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.agg(
        F.count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True) + 1 - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _iter_row_batches(rows: np.ndarray | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    )


def _assign_cells(
    vectors: DataFrame, lift: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add `cell` (the nearest pivot), the `distance` to that pivot, and a unique `row` id."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_row_batches(batch):
                distances = _distances(lift(rows["vector"]), pivots)
                with_cell = rows.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield with_cell.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

    schema = "vec_id long, vector array<long>, cell long, distance double"
    assigned = vectors.mapInArrow(assign_nearest_pivot, schema)
    return store(assigned.withColumn("row", monotonically_increasing_id()))


def _enclosing_radii(
    data: DataFrame, pivot_distances: np.ndarray, count: int
) -> np.ndarray:
    """Return, per pivot, a radius guaranteed to contain vectors with `count` distinct ids."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    ranked = data.select("vec_id", "cell", "distance", rank.alias("place"))
    ids, cells, distances, _ = map(
        np.asarray, ranked.where(f"place <= {count}").toArrow().columns
    )
    unique_indices = np.unique(ids, return_index=True)[1]
    if len(unique_indices) < count:
        return np.full(len(pivot_distances), np.inf)
    cells, distances = cells[unique_indices], distances[unique_indices]
    return np.array(
        [
            np.partition(row[cells] + distances, count - 1)[count - 1]
            for row in pivot_distances
        ]
    )


def _with_block_keys(
    rows: pa.RecordBatch, query_block: int, data_block: int | np.ndarray
) -> pa.RecordBatch:
    rows = rows.select(["vec_id", "vector", "cell"])
    for name, block in (("query_block", query_block), ("data_block", data_block)):
        rows = rows.append_column(name, pa.array(np.full(len(rows), block, np.int64)))
    return rows


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge scores in place into the sorted top k of the queries at `rows`. `ids` must ascend."""
    can_improve = scores.max(axis=1) >= best_scores[rows, -1]
    rows = rows[can_improve]
    scores = scores[can_improve]
    k = best_scores.shape[1]
    top_indices = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    scores = np.hstack(
        [best_scores[rows], np.take_along_axis(scores, top_indices, axis=1)]
    )
    ids = np.hstack([best_ids[rows], ids[top_indices]])
    order = np.lexsort((ids, ~scores))[:, :k]
    best_scores[rows] = np.take_along_axis(scores, order, axis=1)
    best_ids[rows] = np.take_along_axis(ids, order, axis=1)
