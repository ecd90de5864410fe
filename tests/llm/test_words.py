"""Test ragged arrays, word hashing and block-wise aggregation against plain Python results."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pinwatch.llm.blocks import CompressedBlocks
from pinwatch.llm.ragged import Ragged
from pinwatch.llm.tasks import balanced_slices
from pinwatch.llm.words import (
    hash_alphanumeric_words,
    hash_ngrams,
    find_duplicate_hashes,
    span_hashes,
    hash_words,
)
from tests.llm.corpus import make_corpus, tokenize_ascii, make_random_text

TEXTS = st.lists(st.none() | st.text("aAbé語\x00 \n\t", max_size=40), max_size=8)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_match(texts, ngram_size):
    hashes = hash_ngrams(
        hash_words(pa.array(["passed over", *texts], pa.string())[1:]), ngram_size
    )
    expected = [
        list(zip(*(tokenize_ascii(text)[n:] for n in range(ngram_size))))
        for text in texts
    ]
    assert hashes.sizes.tolist() == [len(ngrams) for ngrams in expected]
    assert_same_partition(hashes.values.tolist(), sum(expected, []))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    variants += ["a" * 40, "a" * 41]
    assert len(set(hash_words(pa.array(variants)).values)) == len(variants)


def test_span_hashes_peak_memory_is_bounded():
    data = np.frombuffer(b"short considerably " * 500_000, np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    tracemalloc.start()
    hashes = span_hashes(data, starts, ends)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        hashes.reshape(-1, 2) == hash_words(pa.array(["short considerably"])).values
    ).all()
    assert peak_bytes < 1.5 * (data.nbytes + hashes.nbytes)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1])))
def test_duplicate_hashes_map_to_first_occurrence(hashes):
    duplicate_indices, first_indices = find_duplicate_hashes(
        np.array(hashes, np.uint64)
    )
    index_pairs = [(i, hashes.index(value)) for i, value in enumerate(hashes)]
    assert sorted(zip(duplicate_indices, first_indices)) == [
        (i, first) for i, first in index_pairs if first < i
    ]


def test_alphanumeric_word_hashes_ignore_unicode_case_and_punctuation():
    hashes = hash_alphanumeric_words(pa.array(["“ÉTÉ”—it’s No. 7!", "été it s no 7"]))
    assert hashes[0].tolist() == hashes[1].tolist() and hashes.sizes.tolist() == [5, 5]


def test_ragged_rows_round_trip_through_arrow():
    rows = Ragged(np.arange(5, dtype=np.uint32), np.array([0, 0, 2, 2, 5, 5]))
    restored = Ragged.from_binary(rows.to_binary()[2:], np.uint32)
    assert [restored[row].tolist() for row in range(len(restored))] == [
        [],
        [2, 3, 4],
        [],
    ]
    assert rows.sums(rows.values).tolist() == [0, 1, 0, 9, 0]


def test_balanced_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([10, 5000, 0, 0, 300, 300, 300, 300, 10])
    slices = balanced_slices(sizes, 1000)
    assert (
        np.concatenate([sizes[row_slice] for row_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[row_slice][:-1].sum() <= 1000 for row_slice in slices)
    assert balanced_slices(sizes[:0], 1000) == []


def test_each_block_receives_global_word_counts(spark):
    texts = [f"everywhere {make_random_text(40, seed % 7)}" for seed in range(30)] + [
        None
    ]

    def count_words(batch):
        return np.unique(hash_words(batch["text"]).values, return_counts=True)

    def sum_counts_per_document(batch, global_counts):
        word_hashes = hash_words(batch["text"])
        totals = global_counts[0][np.unique(word_hashes.values, return_inverse=True)[1]]
        return pa.table({"doc_id": batch["doc_id"], "total": word_hashes.sums(totals)})

    blocks = CompressedBlocks(make_corpus(spark, enumerate(texts), partitions=5))
    counts_df = blocks.combine(count_words)
    word_counts = Counter(word for text in texts for word in tokenize_ascii(text))
    expected = {
        n: sum(word_counts[word] for word in tokenize_ascii(text))
        for n, text in enumerate(texts)
    }
    assert (
        dict(
            blocks.apply(
                [counts_df], sum_counts_per_document, "doc_id long, total long"
            ).collect()
        )
        == expected
    )
    assert counts_df.groupBy().sum("keys", "total").first() == (
        len(word_counts),
        word_counts.total(),
    )
