"""Set similarity search using dual-tree traversal of signature trees.

Each node summarizes the token sets in its subtree: the OR of their bitmaps, and the ranges of their
sizes, candidate groups and known components. A node pair is expanded only if a set from each could
still meet the threshold. The lower levels of a tree cover one page of sets and are held as arrays
in a single task. The levels above the pages are DataFrames, traversed with joins. Both are pruned
with the same predicate, `may_link`.
"""

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    zip_with,
)

from pinwatch.llm.ragged import Ragged, isin_sorted
from pinwatch.llm.tasks import store

SET_BITS = 1 << 13
PAGE_BITS = 1 << 15
TASK_FANOUT = 4
PAGE_FANOUT = 32
_PAIR_BATCH_SIZE = 128

# `excess` counts bitmap collisions: tokens whose bit was already set by another token in the set.
_MIN_FIELDS = ("min_group", "min_component", "min_size")
_MAX_FIELDS = ("max_group", "max_component", "max_tokens", "max_excess")
_MERGE_FUNCTIONS = {
    **dict.fromkeys(_MIN_FIELDS, np.minimum),
    **dict.fromkeys(_MAX_FIELDS, np.maximum),
    "bitmap": np.bitwise_or,
}

Nodes = dict[str, np.ndarray]
Values = TypeVar("Values", np.ndarray, Column)


def may_link(
    a: Mapping[str, Values],
    b: Mapping[str, Values],
    common_bits: Values,
    threshold: Fraction,
) -> Values:
    """Check whether two nodes may contain similar sets that share a group but not a component."""
    numerator, denominator = threshold.as_integer_ratio()
    scaled_min_overlap = numerator * (a["min_size"] + b["min_size"])
    is_candidate = (a["min_component"] != b["max_component"]) | (
        a["max_component"] != b["min_component"]
    )
    for node, other in ((a, b), (b, a)):
        is_candidate &= node["min_group"] <= other["max_group"]
        is_candidate &= (
            denominator * node["max_tokens"] >= numerator * other["min_size"]
        )
        is_candidate &= (numerator + denominator) * (
            common_bits + node["max_excess"]
        ) >= scaled_min_overlap
    return is_candidate


def link_sets(left: pa.Table, right: pa.Table | None, threshold: Fraction) -> pa.Table:
    """Return component edges (`a`, `b`) that connect all similar sets across two pages.

    If `right` is None, the sets within `left` are compared. A page has one row per set: `group`,
    `component`, `size`, and sorted `tokens`. Tokens unique to one set may be omitted from `tokens`.
    """
    trees = _build_trees(left, right)
    first, second = trees[0], trees[-1]
    for candidates in _traverse(first, second, threshold):
        merged = False
        for a, b in candidates:
            low, high = sorted((first.components[a], second.components[b]))
            if low != high and _similarity(first, a, second, b) >= threshold:
                merged = True
                for tree in trees:
                    tree.components[tree.components == high] = low
        if merged:
            for tree in trees:
                tree.summarize("min_component", "max_component")
    edges = np.hstack([[tree.first_components, tree.components] for tree in trees])
    return pa.table(list(np.unique(edges[:, edges[0] != edges[1]], axis=1)), ["a", "b"])


def pair_sets(left: pa.Table, right: pa.Table | None, threshold: Fraction) -> pa.Table:
    """Return all similar pairs with their `similarity`, not just the edges `link_sets` needs."""
    trees = _build_trees(left, right)
    first, second = trees[0], trees[-1]
    pairs = [
        {
            "a": first.components[a],
            "b": second.components[b],
            "similarity": float(similarity),
        }
        for a, b in chain.from_iterable(_traverse(first, second, threshold))
        if (similarity := _similarity(first, a, second, b)) >= threshold
    ]
    return pa.Table.from_pylist(
        pairs, pa.schema({"a": "i8", "b": "i8", "similarity": "f8"})
    )


def find_candidate_page_pairs(paged_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the page pairs (`a` <= `b`) to compare with `link_sets`.

    Sets must be assigned to pages in `group` order. Two distinct pages then share at most one
    group, which is returned as `common_group`.
    """
    fields = ", ".join(f"{name} long" for name in ("node", *_MIN_FIELDS, *_MAX_FIELDS))
    nodes_df = store(
        paged_df.groupBy("page").applyInArrow(
            _build_page_node, f"{fields}, bitmap array<long>"
        )
    )
    max_node_id = nodes_df.agg(F.max("node")).first()[0] or 0
    levels = [_build_parent_nodes(nodes_df)]
    while max_node_id := max_node_id // PAGE_FANOUT:
        levels[-1] = store(levels[-1])
        levels.append(_build_parent_nodes(levels[-1]))

    x, y = col("x"), col("y")
    bit_counts = zip_with(
        x["bitmap"], y["bitmap"], lambda p, q: bit_count(p.bitwiseAND(q))
    )
    common_bits = aggregate(bit_counts, lit(0), lambda total, count: total + count)
    pairs_df = levels[-1].selectExpr("node as a", "node as b")
    for level in reversed(levels):
        pairs_df = (
            pairs_df.join(level.selectExpr("node as a", "children as xs"), "a")
            .join(level.selectExpr("node as b", "children as ys"), "b")
            .select(explode("xs").alias("x"), "ys")
            .select("x", explode("ys").alias("y"))
            .where((x["node"] <= y["node"]) & (x["max_group"] >= y["min_group"]))
            .where(may_link(x, y, common_bits, threshold))
            .selectExpr("x.node as a", "y.node as b", "x.max_group as common_group")
        )
    return pairs_df


class _SignatureTree:
    """An in-memory signature tree for one page. Level 0 has one leaf node per set."""

    def __init__(self, page: pa.Table, height: int) -> None:
        page = page.sort_by(
            [(name, "ascending") for name in ("group", "component", "size")]
        )
        self.tokens = Ragged.from_binary(page["tokens"], np.uint64)
        self.levels = [_build_leaf_nodes(page, SET_BITS), *({} for _ in range(height))]
        self.sizes = self.levels[0]["min_size"]
        self.components = self.levels[0]["min_component"]
        self.first_components = self.components.copy()
        self.summarize(*_MERGE_FUNCTIONS)

    def summarize(self, *fields: str) -> None:
        """Recompute the given fields for all internal nodes, bottom-up."""
        for children, parents in zip(self.levels, self.levels[1:]):
            starts = np.arange(0, len(children[fields[0]]), TASK_FANOUT)
            parents.update(
                {
                    name: _MERGE_FUNCTIONS[name].reduceat(children[name], starts)
                    for name in fields
                }
            )


def _build_trees(left: pa.Table, right: pa.Table | None) -> list[_SignatureTree]:
    """Build one tree per page, all with the same height."""
    pages = [left] if right is None else [left, right]
    height = 1
    while TASK_FANOUT**height < max(map(len, pages)):
        height += 1
    return [_SignatureTree(page, height) for page in pages]


def _build_leaf_nodes(page: pa.Table, num_bits: int) -> Nodes:
    tokens = Ragged.from_binary(page["tokens"], np.uint64)
    bit_indices = tokens.owners * num_bits + (tokens.values % num_bits).view(np.int64)
    bitmap = np.zeros((len(tokens), num_bits // 64), np.uint64)
    np.bitwise_or.at(
        bitmap.ravel(), bit_indices >> 6, np.uint64(1) << (tokens.values & 63)
    )
    group = page["group"].to_numpy()
    component = page["component"].to_numpy().copy()
    return {
        "min_group": group,
        "min_component": component,
        "min_size": page["size"].to_numpy(),
        "max_group": group,
        "max_component": component,
        "max_tokens": tokens.sizes,
        "max_excess": tokens.sizes - _bit_counts(bitmap),
        "bitmap": bitmap,
    }


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _traverse(
    first: _SignatureTree, second: _SignatureTree, threshold: Fraction
) -> Iterator[Iterable[tuple[int, int]]]:
    """Yield batches of the candidate set pairs that remain after pruning.

    The traversal is depth-first so that components merged between batches prune the remaining work.
    """
    stack = [(len(first.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, *parents = stack.pop()
        a, b = _expand_node_pairs(first, second, level - 1, *parents, threshold)
        if level == 1:
            yield zip(a.tolist(), b.tolist())
        else:
            for start in reversed(range(0, len(a), _PAIR_BATCH_SIZE)):
                batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _expand_node_pairs(
    first: _SignatureTree,
    second: _SignatureTree,
    level: int,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child pairs of nodes `a` and `b` that satisfy `may_link`."""
    child_a, child_b = np.divmod(np.arange(TASK_FANOUT**2), TASK_FANOUT)
    a = (a[:, None] * TASK_FANOUT + child_a).ravel()
    b = (b[:, None] * TASK_FANOUT + child_b).ravel()
    first_nodes = first.levels[level]
    second_nodes = second.levels[level]
    is_valid = (a < len(first_nodes["bitmap"])) & (b < len(second_nodes["bitmap"]))
    if first is second:
        is_valid &= a <= b
    a, b = a[is_valid], b[is_valid]
    x = {name: values[a] for name, values in first_nodes.items()}
    y = {name: values[b] for name, values in second_nodes.items()}
    is_candidate = may_link(x, y, _bit_counts(x["bitmap"] & y["bitmap"]), threshold)
    return a[is_candidate], b[is_candidate]


def _similarity(
    first: _SignatureTree, a: int, second: _SignatureTree, b: int
) -> Fraction:
    overlap = int(np.count_nonzero(isin_sorted(first.tokens[a], second.tokens[b])))
    return Fraction(overlap, int(first.sizes[a] + second.sizes[b]) - overlap)


def _build_page_node(page: pa.Table) -> pa.Table:
    node = {
        name: _MERGE_FUNCTIONS[name].reduce(values)
        for name, values in _build_leaf_nodes(page, PAGE_BITS).items()
    }
    node["bitmap"] = node["bitmap"].view(np.int64)
    return pa.Table.from_pylist([{"node": page["page"][0].as_py(), **node}])


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    """Build the parent level. Each parent merges up to `PAGE_FANOUT` nodes, kept as `children`."""
    parents_df = nodes_df.groupBy(expr(f"node div {PAGE_FANOUT}").alias("parent")).agg(
        collect_list(struct("node", *_MERGE_FUNCTIONS)).alias("children"),
        *(F.min(name).alias(name) for name in _MIN_FIELDS),
        *(F.max(name).alias(name) for name in _MAX_FIELDS),
    )
    bitmap = aggregate(
        "children.bitmap",
        array_repeat(lit(0).cast("long"), PAGE_BITS // 64),
        lambda acc, child: zip_with(acc, child, lambda p, q: p.bitwiseOR(q)),
    )
    return parents_df.withColumnRenamed("parent", "node").withColumn("bitmap", bitmap)
