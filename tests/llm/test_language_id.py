"""Test the GRU's gradients and its language identification accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from pinwatch.llm import queries
from pinwatch.llm.gru import PADDING, ByteGru
from pinwatch.llm.language_id import fit_language_identifier, identify_languages
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit an identifier on two synthetic languages that differ only in letter order."""
    rows = [(i, make_random_text(80, i)[:: 1 if i % 2 else -1]) for i in range(60)]
    lang = expr("case when doc_id < 50 then if(doc_id % 2 = 1, 'forth', 'back') end")
    docs_df = make_corpus(spark, [*rows, (1, None), (2, "")]).withColumn("lang", lang)
    return fit_language_identifier(docs_df, max_windows=300, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.random(3, 2, rng).weights)
    )
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    windows[4:, 0] = PADDING

    def compute_loss():
        label_probabilities = network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probabilities[windows != PADDING]).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        for _ in range(5):
            delta = rng.normal(0, 1e-7, weight.shape)
            loss_before = compute_loss()
            weight += delta
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * delta).sum(), rel=1e-3, abs=1e-13
            )


def test_predictions_use_bidirectional_context():
    network = ByteGru.random(4, 2, np.random.default_rng(0))
    middle_probabilities = network.probabilities(
        np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1, 0]
    assert len(set(middle_probabilities)) == 3


def test_identifier_learns_byte_order_and_scores_full_text(identifier):
    forward_text = make_random_text(3000, 101)
    reversed_text = make_random_text(9000, 102)[::-1]
    probabilities = identifier.probabilities(
        pa.array([forward_text, reversed_text, f"{forward_text} {reversed_text}"])
    )
    assert identifier.languages == ("back", "forth")
    assert probabilities[:, 0] == pytest.approx([0, 1, 0.75], abs=0.08)


def test_edge_case_rows_are_undetermined_only_without_letters(spark, identifier):
    docs_df = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "prediction", "score", "lang"
    )
    rows = identify_languages(docs_df, identifier).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (identifier.languages if has_letter else ["und"])
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
        assert row.prediction == "mine"


def test_language_is_undetermined_without_training_data_or_usable_text(
    spark, identifier
):
    empty_df = make_corpus(spark, []).withColumn("lang", lit("en"))
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "text")]), fit_language_identifier(empty_df)
    )
    assert tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(empty_df, identifier).collect() == []
    assert (
        identifier.predict(pa.array([None, "1"])).field("lang_pred").to_pylist()
        == ["und"] * 2
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    held_out_rows = queries.language_id(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out_rows])
        > 0.98
    )
