"""Exact near-duplicate clustering by Jaccard similarity of word shingles.

1. Compute each shingle's document frequency. Prune documents with too many unique shingles to
   reach the threshold, and deduplicate identical shingle sets.
2. Build candidate groups by prefix filtering: similar sets must share one of their rarest shingles.
3. Find edges using signature trees over the groups. The first pass compares each set only with its
   neighbours, which connects nearly all of a large near-duplicate cluster. The second traverses the
   whole tree but skips nodes that are already connected, avoiding all-pairs comparison in a cluster.

Shingles are identified by a 64-bit hash, which is the only approximation.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    length,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from pinwatch.llm.blocks import CompressedBlocks
from pinwatch.llm.components import connected_components
from pinwatch.llm.ragged import Ragged, sizes_to_offsets, run_starts, concat_ranges
from pinwatch.llm.signature_tree import link_sets, find_candidate_page_pairs, pair_sets
from pinwatch.llm.tasks import apply_in_slices, unique_column_name, store
from pinwatch.llm.words import mix64, hash_ngrams, sort_hashes, hash_words
from pinwatch.operators.ranking import with_running_total

# Approximate page size in tokens, counting a fixed overhead of `_SET_TOKENS` per set.
PAGE_TOKENS = 1 << 19
_SET_TOKENS = 256
# Maximum number of dropped document ids to broadcast (about 50 MB of memory).
BROADCAST_IDS = 1_000_000
_LINKS_SCHEMA = "a long, b long"
_PAIRS_SCHEMA = f"{_LINKS_SCHEMA}, similarity double"


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_tokens: int = PAGE_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, its component's minimum id.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    A text shorter than a shingle counts as one shingle, and a text with no words is never linked.
    Rows with null ids are linked as usual; `component_id` is null only if all ids in it are null.
    """
    ratio = _to_fraction(threshold)
    doc_sets = _build_shingle_sets(docs, shingle_words, ratio)
    sets = _deduplicate_sets(doc_sets)
    members = _candidate_groups(sets)
    tokens = sets.select("set_id", "tokens")
    labelled_sets = sets.selectExpr("digest", "doc_id", "set_id as component")
    for find_links in (_link_neighbours, _find_remaining_links):
        roots = connected_components(find_links(members, tokens, ratio, page_tokens))
        members = _relabel_components(members, roots)
        labelled_sets = _relabel_components(labelled_sets, roots)

    labelled_sets = store(labelled_sets)
    min_doc_ids = store(
        labelled_sets.groupBy("component").agg(F.min("doc_id").alias("least"))
    )
    component_by_digest = labelled_sets.join(min_doc_ids, "component").select(
        "digest", "least"
    )
    return doc_sets.join(component_by_digest, "digest", "left").selectExpr(
        "doc_id", "size as n_shingles", "coalesce(least, doc_id) as component_id"
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_tokens: int = PAGE_TOKENS,
) -> DataFrame:
    """Return the edges underlying `similarity_components`: `doc_a` < `doc_b`, with `similarity`.

    Documents with identical sets are paired with the lowest id among them, which represents them in
    all other pairs. The number of pairs is quadratic in the size of a near-duplicate cluster. Pairs
    with a null id or two equal ids are excluded.
    """
    ratio = _to_fraction(threshold)
    doc_sets = _build_shingle_sets(docs, shingle_words, ratio)
    sets = _deduplicate_sets(doc_sets)
    tiles = _tiles(
        _candidate_groups(sets), sets.select("set_id", "tokens"), ratio, page_tokens
    )
    pairs = tiles.applyInArrow(
        lambda tile: pair_sets(*_split_tile_pages(tile), ratio), _PAIRS_SCHEMA
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.selectExpr(f"set_id as {side}", f"doc_id as id_{side}"), side
        )
    identical_pairs = doc_sets.selectExpr(
        "digest", "doc_id as id_a", "1D as similarity"
    ).join(sets.selectExpr("digest", "doc_id as id_b"), "digest")
    return (
        pairs.unionByName(identical_pairs, allowMissingColumns=True)
        .where("id_a != id_b")
        .selectExpr(
            "least(id_a, id_b) as doc_a", "greatest(id_a, id_b) as doc_b", "similarity"
        )
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component from `similarity_components`.

    Documents are selected by id, with null treated as a single id. Rows with the same id and text
    are deduplicated.
    """
    components = similarity_components(docs, shingle_words, threshold)
    ids = components.groupBy("doc_id").agg(
        expr("bool_or(doc_id <=> component_id) as stays"), count("*").alias("copies")
    )
    affected_ids = store(ids.where("not stays or copies > 1 or doc_id is null"))
    if affected_ids.count() > BROADCAST_IDS:
        return _deduplicate_rows(docs, ids.where("stays"))
    # Use a broadcast anti join so that unaffected documents are neither shuffled nor sorted.
    affected_id_col = unique_column_name(docs, "listed_id")
    broadcast_ids = broadcast(affected_ids.select(col("doc_id").alias(affected_id_col)))
    doc_id = col("doc_id").cast("long")
    unaffected_docs = docs.where(doc_id.isNotNull()).join(
        broadcast_ids, doc_id == col(affected_id_col), "anti"
    )
    ids_to_deduplicate = affected_ids.where("stays")
    if ids_to_deduplicate.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(_deduplicate_rows(docs, broadcast(ids_to_deduplicate)))


def _deduplicate_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose `doc_id` is in `ids`, deduplicated by id and text."""
    kept_id_col = unique_column_name(docs, "kept_id")
    digest_col = unique_column_name(docs, "digest")
    ids_to_keep = ids.select(col("doc_id").alias(kept_id_col))
    # The join and the deduplication share a single shuffle on this key.
    join_key = unique_column_name(docs, "key")
    return (
        docs.withColumn(join_key, array("doc_id").cast("array<long>"))
        .join(ids_to_keep, col(join_key) == array(kept_id_col), "semi")
        .withColumn(digest_col, xxhash64("text"))
        .dropDuplicates([join_key, digest_col])
        .drop(join_key, digest_col)
    )


def _to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_postings(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs, sorted by shingle and then text index."""

    def hash_shingles(text_slice: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = hash_words(text_slice)
        pad_sizes = np.where(tokens.sizes > 0, np.maximum(width - tokens.sizes, 0), 0)
        ngrams = hash_ngrams(
            tokens.padded(0, after=pad_sizes) if pad_sizes.any() else tokens, width
        )
        return ngrams.values, ngrams.sizes

    hashes, sizes = apply_in_slices(hash_shingles, texts)
    shingles, order = sort_hashes(hashes)
    doc_idx = np.arange(len(texts), dtype=np.min_scalar_type(len(texts))).repeat(sizes)[
        order
    ]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return shingles[is_first], doc_idx[is_first]


def _set_digests(shingles: np.ndarray, doc_idx: np.ndarray, num_docs: int) -> pa.Array:
    """Compute an order-independent 16-byte digest of each document's shingle set."""
    halves = np.zeros((2, num_docs), np.uint64)
    for half in halves:
        shingles = mix64(shingles)
        np.add.at(half, doc_idx, shingles)
    return Ragged(halves.T.ravel(), 2 * np.arange(num_docs + 1)).to_binary()


def _build_shingle_sets(docs: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Compute the `size` and `digest` of each document's shingle set.

    Documents that could reach the threshold also get `tokens`, the shingles they share with other
    documents, and `rarest`, the lowest-frequency prefix that any similar set must overlap.
    """
    if width < 1:
        raise ValueError("shingle_words must be at least 1")

    def count_doc_frequencies(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _build_shingle_postings(batch["text"], width)
        starts = run_starts(shingles)
        return shingles[starts], np.diff(starts, append=len(shingles))

    def build_block_sets(
        batch: pa.RecordBatch, aggregates: list[np.ndarray]
    ) -> pa.Table:
        (doc_freqs,) = aggregates
        shingles, doc_idx = _build_shingle_postings(batch["text"], width)
        doc_idx = doc_idx.astype(np.int64)
        sizes = np.bincount(doc_idx, minlength=len(batch))
        offsets = np.append(run_starts(shingles), len(shingles))
        shared_idx = np.flatnonzero(doc_freqs > 1)
        run_lengths = offsets[shared_idx + 1] - offsets[shared_idx]
        posting_idx = concat_ranges(offsets[shared_idx], run_lengths)
        posting_freqs = doc_freqs[shared_idx].repeat(run_lengths)
        posting_docs = doc_idx[posting_idx]
        num_shared = np.bincount(posting_docs, minlength=len(batch))
        overlap_slack = num_shared - np.maximum(
            -(-ratio.numerator * sizes // ratio.denominator), 1
        )
        candidate_idx = np.flatnonzero((overlap_slack >= 0)[posting_docs])
        doc_order = (
            np.sort(posting_docs[candidate_idx] << 32 | candidate_idx) & 0xFFFFFFFF
        )
        tokens = Ragged(
            shingles[posting_idx[doc_order]],
            sizes_to_offsets(num_shared * (overlap_slack >= 0)),
        )
        freq_order = np.argsort(
            tokens.owners << 40 | posting_freqs[doc_order], kind="stable"
        )
        prefix_lengths = np.maximum(overlap_slack + 1, 0)
        prefix_tokens = tokens.values[
            freq_order[concat_ranges(tokens.bounds[:-1], prefix_lengths)]
        ]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": _set_digests(shingles, doc_idx, len(batch)),
                "tokens": tokens.to_binary(),
                "rarest": Ragged(
                    prefix_tokens.view(np.int64), sizes_to_offsets(prefix_lengths)
                ).to_lists(),
            }
        )

    blocks = CompressedBlocks(docs.select(col("doc_id").cast("long"), "text"))
    schema = "doc_id long, size long, digest binary, tokens binary, rarest array<long>"
    return store(
        blocks.apply([blocks.combine(count_doc_frequencies)], build_block_sets, schema)
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with a `set_id` and its lowest `doc_id`."""
    return store(
        doc_sets.where(size("rarest") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("size", "tokens", "rarest")),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Assign sets to candidate groups so that any two similar sets share at least one group.

    A prefix shingle's group is keyed by the lowest `set_id` with it in its prefix, so the many
    shingles shared by near duplicates collapse into a few groups.
    """
    weight = (length("tokens") / 8).cast("long") + _SET_TOKENS
    postings = sets.select(
        "set_id", "size", weight.alias("weight"), explode("rarest").alias("token")
    )
    groups = postings.groupBy("token").agg(
        F.min("set_id").alias("group"), count("*").alias("sets")
    )
    joined = postings.join(store(groups.where("sets > 1")), "token")
    members = joined.select("group", "set_id", "size", "weight").distinct()
    return store(members.withColumn("component", col("set_id")))


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "component"), "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _with_cumulative_weight(members: DataFrame) -> DataFrame:
    """Add `end`, the running total of member weights."""
    return with_running_total(
        members, ["group", "component", "size", "set_id"], col("weight"), "end"
    )


def _link_neighbours(
    members: DataFrame, tokens: DataFrame, ratio: Fraction, page_tokens: int
) -> DataFrame:
    """Find edges within pages, using only each set's first group. Pages overlap by one eighth."""
    first_memberships = members.groupBy("set_id", "component", "size", "weight").agg(
        F.min("group").alias("group")
    )
    pages_expr = (
        f"array(end div {page_tokens}, (end + {page_tokens // 8}) div {page_tokens})"
    )
    return (
        _with_cumulative_weight(first_memberships)
        .join(tokens, "set_id")
        .withColumn("page", explode(array_distinct(expr(pages_expr))))
        .groupBy("page")
        .applyInArrow(lambda page: link_sets(page, None, ratio), _LINKS_SCHEMA)
    )


def _find_remaining_links(
    members: DataFrame, tokens: DataFrame, ratio: Fraction, page_tokens: int
) -> DataFrame:
    """Find the remaining edges between components that are not yet connected."""
    tiles = _tiles(store(members), tokens, ratio, page_tokens)
    return tiles.applyInArrow(
        lambda tile: link_sets(*_split_tile_pages(tile), ratio), _LINKS_SCHEMA
    )


def _tiles(
    members: DataFrame, tokens: DataFrame, ratio: Fraction, page_tokens: int
) -> GroupedData:
    """Group sets by candidate page pair, considering only groups that span multiple components."""
    is_mixed = F.min("component") < F.max("component")
    mixed_groups = store(
        members.groupBy("group").agg(is_mixed.alias("mixed")).where("mixed")
    )
    paged_sets = store(
        _with_cumulative_weight(members.join(mixed_groups, "group", "semi"))
        .join(tokens, "set_id")
        .selectExpr(
            "group", "component", "size", "tokens", f"end div {page_tokens} as page"
        )
    )
    page_id = explode(array_distinct(array("a", "b")))
    page_pairs = store(
        find_candidate_page_pairs(paged_sets, ratio).withColumn("page", page_id)
    )
    tiles = paged_sets.join(page_pairs, "page").where("a = b or group = common_group")
    return tiles.groupBy("a", "b")


def _split_tile_pages(tile: pa.Table) -> tuple[pa.Table, pa.Table | None]:
    in_first_page = pc.equal(tile["page"], tile["a"])
    second_page = tile.filter(pc.invert(in_first_page))
    return tile.filter(in_first_page), second_page if len(second_page) else None
