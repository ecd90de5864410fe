"""Test content-defined chunking and substring deduplication."""

import numpy as np
import pyarrow as pa

from pinwatch.llm import queries, substring_dedup
from pinwatch.llm.ragged import Ragged
from pinwatch.llm.substring_dedup import (
    WINDOW,
    Chunks,
    gear_hashes,
    remove_duplicate_substrings,
)
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)


def find_docs_with_repeated_ngrams(texts: dict[int, str], ngram_size: int) -> set[int]:
    """Return the IDs of documents that repeat a word n-gram from the same or an earlier document."""
    seen_ngrams, matching_ids = set(), set()
    for doc_id in sorted(texts):
        words = texts[doc_id].split()
        for ngram in zip(*(words[n:] for n in range(ngram_size))):
            if ngram in seen_ngrams:
                matching_ids.add(doc_id)
            seen_ngrams.add(ngram)
    return matching_ids


def test_gear_hash_matches_bytewise_reference():
    texts = [make_random_text(30, 1), "", "été"]
    expected = []
    for text in texts:
        state = 0
        for byte in text.encode():
            expected.append(state)
            state = ((state << 2) + int(substring_dedup._GEAR[byte])) % 2**16
    text = Ragged.from_binary(pa.array(texts))
    assert gear_hashes(text, np.arange(len(expected))).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = make_random_text(500, 1)
    suffix = make_random_text(500, 2)
    chunks = Chunks(
        pa.array([f"{prefix} {suffix}", f"x {prefix} an insertion {suffix}"])
    )
    assert (
        len(set(chunks.digests[0]) - set(chunks.digests[1]))
        <= 8
        < chunks.digests.sizes[0] / 20
    )
    assert np.diff(chunks.word_bounds).max() <= WINDOW


def test_removes_repeated_passages_and_preserves_surrounding_text(spark):
    passages = [make_random_text(50, seed) for seed in range(100)]
    parts = [
        (
            f"{make_random_text(20 + n % 9, 1000 + n)} {n}",
            passages[n % 100],
            f"{n} {make_random_text(25, 2000 + n)}",
        )
        for n in range(300)
    ]
    deduped_df = remove_duplicate_substrings(
        make_corpus(spark, enumerate(map(" ".join, parts)))
    ).orderBy("doc_id")
    for row, (prefix, passage, suffix) in zip(deduped_df.collect(), parts, strict=True):
        original = f"{prefix} {passage} {suffix}"
        if row.doc_id < 100:
            assert (row.text, row.removed_bytes, row.removed_spans) == (original, 0, [])
        else:
            [(start, end)] = row.removed_spans
            assert row.text == original[:start] + original[end:]
            assert row.removed_bytes == end - start
            assert row.text.startswith(prefix) and row.text.endswith(suffix)
            assert len(original[start:end].split()) >= 30


def test_removes_duplicates_within_and_across_documents_but_keeps_short_phrases(spark):
    text = make_random_text(200, 1)
    phrase = make_random_text(15, 2)
    repeated_passage = make_random_text(80, 3)
    cjk_text = "".join(chr(0x4E00 + n * n % 9973) for n in range(120))
    texts = [
        *[text] * 2,
        *[
            f"{make_random_text(40, seed)} {phrase} {make_random_text(40, seed + 1)}"
            for seed in (10, 20)
        ],
        f"{repeated_passage} {make_random_text(20, 4)} {repeated_passage}",
        *[f"{prefix}{cjk_text}" for prefix in ("一二三", "四五")],
    ]
    deduped_rows = tuples(
        remove_duplicate_substrings(make_corpus(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert deduped_rows[:4] == [(0, text), (1, ""), (2, texts[2]), (3, texts[3])]
    assert (
        deduped_rows[4][1].startswith(repeated_passage)
        and deduped_rows[4][1].count(repeated_passage) == 1
    )
    assert deduped_rows[5][1] == texts[5] and len(deduped_rows[6][1]) < 20


def test_edge_case_rows_and_other_columns_pass_through_unchanged(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()),
        "row",
        "rank",
        "block",
        "removed_bytes",
    )
    deduped_df = remove_duplicate_substrings(docs_df)
    expected = [(*row, *["mine"] * 4, 0) for row in make_edge_case_rows()]
    assert sort_rows(deduped_df.drop("removed_spans").collect()) == sort_rows(expected)
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []
    assert tuples(remove_duplicate_substrings(make_corpus(spark, [(1, None)]))) == [
        (1, None, 0, [])
    ]


def test_no_long_duplicate_passages_remain_in_sample_corpus(spark, sample_dir):
    before = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    after = dict(tuples(queries.substring_dedup(spark, sample_dir), "doc_id", "text"))
    changed_ids = {doc_id for doc_id, text in before.items() if after[doc_id] != text}
    assert (
        find_docs_with_repeated_ngrams(before, 50)
        <= changed_ids
        <= find_docs_with_repeated_ngrams(before, 8)
    )
    assert changed_ids and not find_docs_with_repeated_ngrams(after, 50)
