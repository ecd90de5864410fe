"""Test exact round trips for tokenization, bit packing and token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from pinwatch.llm import queries
from pinwatch.llm.bit_packing import pack, unpack
from pinwatch.llm.token_files import TokenFile, read_token_files, write_token_files
from pinwatch.llm.tokenization import Vocabulary, WordEncoder, tokenizer_path
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,!_'1é×÷ßÉİ語Σ\x1c\x85\xa0\u0301\u2003\u3000",
    *("  ", "s", "Word", "<|endoftext|>"),
]


def encode_whole_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, WordEncoder(tokenizer.to_str())


def assert_same_token_ids(tokenizer, encoder, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        assert (
            token_ids[index].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
@example(texts=["ends with\n\n", "blank lines\n\n<|endoftext|>"])
def test_word_level_encoding_matches_whole_text_encoding(encoders, texts):
    assert encoders[1].splits_words
    assert_same_token_ids(*encoders, texts)


def test_cache_collisions_do_not_change_token_ids(encoders):
    tokenizer = encoders[0]
    small_cache_encoder = WordEncoder(tokenizer.to_str(), slot_bits=6)
    for seed in (1, 2, 1):
        assert_same_token_ids(
            tokenizer, small_cache_encoder, [make_random_text(200, seed), "語" * 300]
        )


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer.to_str())
    assert not encoder.splits_words
    assert_same_token_ids(tokenizer, encoder, ["one, two.\nthree", None])


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
@pytest.mark.parametrize("count", [0, 1, 8, 61])
def test_bit_packing_is_little_endian_and_round_trips(bits, count):
    values = (
        np.random.default_rng(count).integers(2**bits, size=count).astype(np.uint32)
    )
    expected_int = sum(int(value) << index * bits for index, value in enumerate(values))
    packed = pack(values, bits)
    assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
    assert unpack(packed, count, bits).tolist() == values.tolist()


def test_pack_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_edge_case_rows_round_trip_in_order_with_17_bit_tokens(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, tokenizer_path(BYTE_BPE), end_id=70_000)
    rows = sort_rows(make_edge_case_rows())
    output_dir = str(tmp_path / "my tokens")
    write_token_files(
        with_conflicting_columns(make_corpus(spark, rows), "ids", "start"),
        output_dir,
        vocabulary,
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        [*token_ids[:-1], 70_000]
        for token_ids in encode_whole_texts(BYTE_BPE, [text for _, text in rows])
    ]
    assert vocabulary.bits == 17 and [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in rows
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(map(len, expected[:-1])),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, rows), output_dir, vocabulary)


def test_supports_random_access_by_token_range_and_document(spark, tmp_path):
    texts = [make_random_text(300, seed) for seed in range(5)] * 500
    expected = encode_whole_texts(BYTE_BPE, texts[:5]) * 500
    vocabulary = Vocabulary.load(spark, tokenizer_path(BYTE_BPE), end_id=2)
    docs_df = make_corpus(spark, enumerate(texts))
    manifest_df = write_token_files(
        docs_df, str(tmp_path), vocabulary, tasks=1, blocks_per_file=2
    )
    first, second = manifest_df.orderBy("start").collect()
    assert second.start == first.n_tokens and first.n_docs + second.n_docs == len(texts)

    path = Path(tmp_path, first.file)
    token_stream = np.concatenate(expected)
    assert 2 * first.n_tokens < path.stat().st_size < 2.05 * first.n_tokens
    with pa.memory_map(str(path)) as source:
        token_file = TokenFile(source)
        for start, stop in [(0, 0), (3, 4), (13, 2000), (5, first.n_tokens)]:
            assert np.array_equal(
                token_file.tokens(start, stop), token_stream[start:stop]
            )
        assert token_file.document(1234).tolist() == expected[1234]
        with pytest.raises(KeyError):
            token_file.document(len(texts) - 1)
        with pytest.raises(IndexError):
            token_file.tokens(0, first.n_tokens + 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, tokenizer_path(BYTE_BPE), end_id=2)
    assert write_token_files(
        make_corpus(spark, []), str(tmp_path), vocabulary
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    )
    encoded = encode_whole_texts(BYTE_BPE, [text for _, text in rows])
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), token_ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert tuples(queries.token_files(spark, sample_dir)) == expected
