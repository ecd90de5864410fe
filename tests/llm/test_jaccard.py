"""Test signature trees and connected components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name

from pinwatch.llm import jaccard, queries, signature_tree
from pinwatch.llm.components import connected_components
from pinwatch.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from pinwatch.llm.signature_tree import SET_BITS, link_sets, find_candidate_page_pairs
from pinwatch.llm.words import mix64
from tests.builders import frame, tuples
from tests.llm.corpus import (
    make_corpus,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    tokenize_ascii,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)


def compute_component_labels(num_nodes, edges):
    labels = np.arange(num_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def brute_force_component_roots(sets, percent):
    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    pairs = combinations(range(len(sets)), 2)
    return compute_component_labels(
        len(sets), [(a, b) for a, b in pairs if is_similar(sets[a], sets[b])]
    )


def shingles(text, width):
    words = tokenize_ascii(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {b" ".join(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)), map(len, sets), brute_force_component_roots(sets, percent)
        )
    )


def make_token_set_table(sets, start_id=0):
    return pa.table(
        {
            "group": [0] * len(sets),
            "component": range(start_id, start_id + len(sets)),
            "size": [len(tokens) for tokens in sets],
            "tokens": [
                np.array(sorted(tokens), np.uint64).tobytes() for tokens in sets
            ],
        }
    )


COLLIDING_TOKENS = st.sampled_from(
    [bit + multiple * SET_BITS for bit in range(4) for multiple in range(3)]
)
TOKEN_SET_LISTS = st.lists(
    st.sets(COLLIDING_TOKENS, min_size=1), min_size=1, max_size=20
)


@settings(deadline=None, database=None)
@given(TOKEN_SET_LISTS, TOKEN_SET_LISTS, st.sampled_from([50, 80, 100]))
def test_link_sets_matches_brute_force_despite_bit_collisions(left, right, percent):
    left_page = make_token_set_table(left)
    right_page = make_token_set_table(right, len(left))
    threshold = Fraction(percent, 100)
    edge_tables = [
        link_sets(*pages, threshold)
        for pages in [(left_page, None), (right_page, None), (left_page, right_page)]
    ]
    edges = [
        (edge["a"], edge["b"]) for table in edge_tables for edge in table.to_pylist()
    ]
    assert compute_component_labels(
        len(left + right), edges
    ) == brute_force_component_roots(left + right, percent)


def test_link_sets_avoids_all_pairs_comparison_of_disjoint_and_near_duplicate_sets(
    monkeypatch,
):
    similarity_spy = Mock(wraps=signature_tree._similarity)
    monkeypatch.setattr(signature_tree, "_similarity", similarity_spy)
    tokens = mix64(np.arange(30_000)).reshape(-1, 100).tolist()
    sets = [*map(set, tokens[1:]), *({*tokens[0], i} for i in range(300))]
    assert (
        len(link_sets(make_token_set_table(sets), None, Fraction(4, 5)))
        == similarity_spy.call_count
        == 299
    )


def test_prunes_page_pairs_that_cannot_add_an_edge(spark):
    def get_candidate_pairs(sets, components):
        table = make_token_set_table(sets).set_column(
            1, "component", pa.array(components)
        )
        paged_df = spark.createDataFrame(
            table.append_column("page", pa.array(range(len(sets))))
        )
        return tuples(find_candidate_page_pairs(paged_df, Fraction(4, 5)), "a", "b")

    sets = [set(range(10 * (i % 68), 10 * (i % 68) + 10)) for i in range(70)]
    assert get_candidate_pairs(sets, range(70)) == [(0, 68), (1, 69)]
    assert get_candidate_pairs([sets[0]] * 70, [0] * 69 + [1]) == [
        (i, 69) for i in range(69)
    ]


def test_connected_components_labels_chains_stars_and_self_loops_with_min_node(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], n) for n in nodes[60:250])]
    edges += [*zip(nodes[250:275], nodes[275:])] * 2
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    assert tuples(components_df) == list(
        enumerate(compute_component_labels(300, edges))
    )


@pytest.fixture(scope="module")
def families():
    """Return near-duplicates above and below the threshold, an edit chain and templated texts."""
    chain = [make_random_text(100, 1)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 1, step))
    near_duplicates = [
        replace_words(make_random_text(90, 2 + n % 3), n % 4, n) for n in range(180)
    ]
    templated = [
        f"{make_random_text(60, 9)} {make_random_text(n % 14, 100 + n)}"
        for n in range(60)
    ]
    texts = [
        *chain,
        *near_duplicates,
        *templated,
        *(make_random_text(n, 500 + n) for n in range(30)),
    ]
    return random.Random(2).sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "page_tokens"), [(4, 85, 1500), (5, 80, 1 << 19)]
)
def test_components_match_brute_force(spark, families, width, percent, page_tokens):
    docs_df = make_corpus(spark, enumerate(families))
    components_df = similarity_components(docs_df, width, percent / 100, page_tokens)
    assert tuples(components_df) == brute_force_clusters(families, width, percent)


def test_signature_tree_matches_brute_force_without_neighbour_linking(
    spark, families, monkeypatch
):
    empty_edges_df = frame(spark, "a bigint, b bigint", [])
    monkeypatch.setattr(jaccard, "_link_neighbours", lambda *_: empty_edges_df)
    components_df = similarity_components(
        make_corpus(spark, enumerate(families)), 3, 0.9, page_tokens=4000
    )
    assert tuples(components_df) == brute_force_clusters(families, 3, 90)


def test_similar_pairs_are_unique_and_duplicates_pair_with_first_occurrence(
    spark, families
):
    sets = [shingles(text, 5) for text in families]
    first_ids = [sets.index(shingle_set) for shingle_set in sets]
    expected = [
        (first_id, doc_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id
    ]
    for a, b in combinations(sorted(set(first_ids)), 2):
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8:
            expected.append((a, b, similarity))
    pairs_df = similar_pairs(make_corpus(spark, enumerate(families)), page_tokens=4000)
    assert tuples(pairs_df) == sorted(expected)


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    words = make_random_text(23, 1).split()
    texts = [" ".join(words[:count]) for count in (23, 20, 16)] + [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
    ]
    components_df = similarity_components(make_corpus(spark, enumerate(texts)), 4, 0.85)
    sizes = [20, 17, 13, 1, 1, 1, 1, 1]
    component_ids = [0, 0, 2, 3, 3, 5, 6, 7]
    assert tuples(components_df) == list(zip(range(8), sizes, component_ids))


def test_dedup_keeps_one_document_per_cluster_and_preserves_edge_case_rows(spark):
    text = make_random_text(100, 1)
    rows = [
        *make_edge_case_rows(),
        (3, text),
        (2, replace_words(text, 1, 1)),
        (4, text),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows), "component_id", "size", "key", "kept_id", "digest"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert tuples(deduped_df, "doc_id", "text") == sort_rows(
        set(rows) - {(3, text), (4, text)}
    )


def test_dedup_does_not_shuffle_retained_documents(spark, tmp_path):
    rows = [(i, make_random_text(20, i % 30)) for i in range(40)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    deduped_df = drop_near_duplicates(docs_df).select("doc_id", input_file_name())
    assert tuples(deduped_df) == tuples(
        docs_df.where("doc_id < 30").select("doc_id", input_file_name())
    )


def test_dedup_result_is_unchanged_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", 0)
    rows = [
        *make_edge_case_rows(),
        (3, make_random_text(20, 1)),
        (2, make_random_text(20, 1)),
    ]
    assert tuples(drop_near_duplicates(make_corpus(spark, rows))) == sort_rows(
        set(rows) - {rows[-2]}
    )


def test_empty_corpus_has_no_components(spark):
    assert similarity_components(make_corpus(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    )
    clusters_by_index = brute_force_clusters([text for _, text in docs], 4, 85)
    expected = [
        (docs[index][0], size, docs[root][0]) for index, size, root in clusters_by_index
    ]
    assert tuples(queries.jaccard_join(spark, sample_dir)) == expected
