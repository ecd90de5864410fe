"""Test the additive model on known functions and quality scoring on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from pinwatch.llm import queries
from pinwatch.llm.additive_model import fit_additive_model
from pinwatch.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.builders import frame, tuples
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    read_sample_table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality bigint"
FEATURES = np.random.default_rng(0).uniform(-1, 1, (6000, 4))


def train_and_evaluate(labels, **options):
    model = fit_additive_model(FEATURES[:4000], labels[:4000].astype(int), **options)
    return model, np.mean((model.probabilities(FEATURES[4000:]) > 0.5) == labels[4000:])


def test_main_effect_learns_nonlinear_function():
    assert train_and_evaluate(np.abs(FEATURES[:, 2]) < 0.4, pairs=0)[1] > 0.98


def test_interaction_requires_pairwise_term_and_correct_pair_is_selected():
    labels = (FEATURES[:, 1] > 0) != (FEATURES[:, 3] > 0)
    model, accuracy_with_pair = train_and_evaluate(labels, pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert train_and_evaluate(labels, pairs=0)[1] < 0.6 and accuracy_with_pair > 0.95


def test_predicts_base_rate_without_overfitting_noisy_labels():
    labels = np.random.default_rng(1).random(len(FEATURES)) < 0.9
    probabilities = train_and_evaluate(labels)[0].probabilities(FEATURES)
    assert (
        probabilities.mean() == pytest.approx(0.9, abs=0.02)
        and probabilities.min() > 0.6
    )


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array([None, "Go go go go go.\n12 $$\n12 $$"]))
    assert all(values[0] == 0 for values in features.values())
    expected = {
        "digit_bytes": 4 / 27,
        "symbol_bytes": 4 / 27,
        "word_bytes": 19 / 9,
        "words_said_twice": 2 / 9,
        "commonest_word": 3 / 9,
        "repeated_words": 4 / 9,
        "repeated_phrases": 0,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_drops_low_quality_documents_and_handles_edge_case_rows_and_labels(spark):
    texts = [
        (
            make_random_text(30 + n, n)
            if n % 2
            else f"{make_random_text(2, n)}!!! " * (15 + n)
        )
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (777, 0),
        (5, 9),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*enumerate(texts), *make_edge_case_rows()]),
        "quality",
        "score",
    )
    model = fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, labels), max_rows=80)
    filtered_df = drop_low_quality(docs_df.where("doc_id between 100 and 119"), model)
    assert tuples(filtered_df, "doc_id", "score") == [
        (n, "mine") for n in range(101, 120, 2)
    ]
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1


def test_scores_are_constant_with_fewer_than_two_classes(spark):
    docs_df = make_corpus(spark, [(1, "a"), (2, "b")])
    for labels, expected in [([], 0.5), ([(1, 1), (2, 1)], 0.75)]:
        model = fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, labels))
        scores = [row.score for row in score_quality(docs_df, model).collect()]
        assert scores == pytest.approx([expected] * 2)
    assert score_quality(make_corpus(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    held_out_df = queries.quality_classifier(spark, sample_dir).where("held_out")
    predictions = dict(tuples(held_out_df, "doc_id", "predicted"))
    labels = [
        row
        for row in read_sample_table(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for quality, min_recall in [(0, 0.85), (1, 0.98)]:
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall
