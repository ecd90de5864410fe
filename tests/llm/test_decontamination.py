"""Test greedy string tiling against a reference, and detection of injected benchmark items."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinwatch.llm import queries
from pinwatch.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
    greedy_string_tiling,
)
from pinwatch.llm.words import mix64
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)

BENCHMARK_ITEM_WORDS = make_random_text(40, 1).split()


def make_benchmark(spark, texts):
    return make_corpus(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def compute_reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                ngram = item[item_start : item_start + length]
                if None not in ngram and ngram == doc[doc_start : doc_start + length]:
                    item[item_start : item_start + length] = doc[
                        doc_start : doc_start + length
                    ] = [None] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_reference_implementation(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.int64)) for tokens in (item, doc))
    assert greedy_string_tiling(*hashed, min_match) == compute_reference_tiles(
        item, doc, min_match
    )


@pytest.mark.parametrize("index_bytes", [400, 1 << 20], ids=["in_parts", "at_once"])
def test_matches_reordered_and_reformatted_items_but_not_fragments(spark, index_bytes):
    injected_passages = [
        BENCHMARK_ITEM_WORDS,
        [
            *BENCHMARK_ITEM_WORDS[30:],
            "filler",
            *BENCHMARK_ITEM_WORDS[10:30],
            "filler",
            *BENCHMARK_ITEM_WORDS[:10],
        ],
        [f"“{word.upper()}”," for word in BENCHMARK_ITEM_WORDS],
        BENCHMARK_ITEM_WORDS[:20],
        BENCHMARK_ITEM_WORDS[:19],
        BENCHMARK_ITEM_WORDS[:12] * 5,
        [
            word if index % 4 else "other"
            for index, word in enumerate(BENCHMARK_ITEM_WORDS)
        ],
        ["a", "short", "item", "counts", "whole", *make_random_text(40, 3).split()],
    ]
    texts = [
        " ".join([make_random_text(50, 100 + n), *words, "the end"])
        for n, words in enumerate(injected_passages)
    ]
    items = [
        " ".join(BENCHMARK_ITEM_WORDS),
        make_random_text(40, 2),
        make_random_text(40, 3),
        "A short item counts whole.",
        "the end",
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark(spark, items), index_bytes=index_bytes
    )
    assert tuples(matches_df) == [
        (0, 0, 1.0, [(0, 50, 40)]),
        (1, 0, 1.0, [(10, 61, 20), (0, 82, 10), (30, 50, 10)]),
        (2, 0, 1.0, [(0, 50, 40)]),
        (3, 0, 0.5, [(0, 50, 20)]),
        (7, 2, 1.0, [(0, 55, 40)]),
        (7, 3, 1.0, [(0, 50, 5)]),
    ]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    contaminated_rows = [(None, " ".join(BENCHMARK_ITEM_WORDS))] * 2
    clean_rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_corpus(spark, clean_rows + contaminated_rows),
        "matched_id",
        "item_id",
        "coverage",
    )
    benchmark_df = make_benchmark(
        spark,
        [
            None,
            "",
            "word",
            " ".join(BENCHMARK_ITEM_WORDS),
            " ".join(BENCHMARK_ITEM_WORDS),
        ],
    )
    expected = [(None, True, 3, 1.0)] * 2 + [
        (doc_id, False, None, 0.0) for doc_id, _ in clean_rows
    ]
    assert tuples(flag_contamination(docs_df, benchmark_df)) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize("index_bytes", [300, 1 << 20], ids=["in_parts", "at_once"])
def test_selects_best_match_per_row(spark, index_bytes):
    items = [
        " ".join(BENCHMARK_ITEM_WORDS),
        make_random_text(40, 2),
        make_random_text(40, 3),
    ]
    half_item = " ".join(BENCHMARK_ITEM_WORDS[:20])
    clean_text = make_random_text(40, 4)
    rows = [
        (1, f"{half_item} {items[2]}"),
        (2, f"{items[2]} {items[1]}"),
        (3, half_item),
        (3, clean_text),
    ]
    input_dfs = make_corpus(spark, rows), make_benchmark(spark, items)
    assert tuples(flag_contamination(*input_dfs, index_bytes=index_bytes)) == [
        (1, True, 2, 1.0),
        (2, True, 1, 1.0),
        (3, False, None, 0.0),
        (3, True, 0, 0.5),
    ]
    assert tuples(drop_contaminated(*input_dfs, index_bytes=index_bytes)) == [
        (3, clean_text)
    ]


@pytest.mark.parametrize("operator", [flag_contamination, drop_contaminated])
def test_matches_corpus_in_single_pass_without_shuffle(
    spark, sample_dir, capsys, operator
):
    docs_df, benchmark_df = (
        queries.read(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    operator(docs_df, benchmark_df).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    )


def test_empty_inputs_produce_no_matches(spark):
    docs_df = make_corpus(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    assert tuples(flag_contamination(docs_df, make_benchmark(spark, []))) == [
        (1, False, None, 0.0)
    ]
    assert (
        flag_contamination(
            make_corpus(spark, []),
            make_benchmark(spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
        ).collect()
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_sample_table(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_table(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = queries.decontamination(spark, sample_dir)
    assert (
        any(expected.values())
        and dict(tuples(flagged_df, "doc_id", "contaminated")) == expected
    )
