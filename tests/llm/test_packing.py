"""Test Hilbert curve ordering and that packed sequences contain every token exactly once."""

import zlib
from itertools import groupby

import numpy as np
import pytest

from pinwatch.llm import queries
from pinwatch.llm.packing import hilbert_keys, pack_documents, assemble_sequences
from pinwatch.llm.tokenization import Vocabulary, tokenizer_path
from tests.llm.corpus import (
    make_corpus,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.test_tokens import WORD_BPE, encode_whole_texts


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, tokenizer_path(WORD_BPE), end_id=2)


def sort_and_assert_contiguous(pieces_df, sequence_length):
    """Return the pieces in sequence order, asserting that there are no gaps or overlaps."""
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary):
    docs_df = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "key", "row", "ids", "end", "offset"
    )
    pieces_df = pack_documents(docs_df, vocabulary, length=100)
    rows = assemble_sequences(pieces_df, 100, pad_id=7).orderBy("sequence_id").collect()
    token_stream = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    unpacked_docs = [
        (
            piece.doc_id,
            token_stream[100 * piece.sequence_id + piece.offset :][: piece.doc_tokens],
        )
        for piece in sort_and_assert_contiguous(pieces_df, 100)
        if piece.start == 0
    ]
    doc_ids, texts = zip(*make_edge_case_rows())
    assert sort_rows(unpacked_docs) == sort_rows(
        zip(doc_ids, encode_whole_texts(WORD_BPE, texts))
    )
    assert len(token_stream) == 100 * len(rows)
    assert set(token_stream[sum(row.n_tokens for row in rows) :]) == {7}


def test_similar_documents_are_packed_together(spark, vocabulary):
    texts = [replace_words(make_random_text(30, i % 10) * 10, 1, i) for i in range(200)]
    pieces = sort_and_assert_contiguous(
        pack_documents(make_corpus(spark, enumerate(texts)), vocabulary), 4096
    )
    assert len(list(groupby(piece.doc_id % 10 for piece in pieces))) <= 30


def test_empty_corpus_has_no_pieces(spark, vocabulary):
    assert pack_documents(make_corpus(spark, []), vocabulary).collect() == []


def test_every_sample_token_is_packed_exactly_once(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    encoded = encode_whole_texts(WORD_BPE, [row["text"] for row in docs])
    tokens_by_doc_id = {
        row["doc_id"]: np.array(token_ids, "<u4")
        for row, token_ids in zip(docs, encoded)
    }
    packed_counts = dict.fromkeys(tokens_by_doc_id, 0)
    for piece in sort_and_assert_contiguous(queries.packing(spark, sample_dir), 4096):
        token_ids = tokens_by_doc_id[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc_id.items()
    }
