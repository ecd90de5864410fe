"""Test deleted interpolation against a dictionary-based reference n-gram model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pinwatch.llm import queries
from pinwatch.llm.language_model import fit_weights, score_documents
from tests.builders import tuples
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    tokenize_ascii,
    with_conflicting_columns,
)


def generate_markov_text(seed: int) -> str:
    """Generate text from a noisy first-order Markov chain."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(rng.randint(1, 60)):
        word = (3 * word + rng.randrange(2 if rng.random() < 0.7 else 40)) % 40
        words.append(f"w{word}")
    return " ".join(words)


def events(text, order):
    """Return each token's (context, token) pairs for context lengths 0 to ``order - 1``."""
    tokens = ["start"] * (order - 1) + [*tokenize_ascii(text), "end"]
    positions = range(order - 1, len(tokens))
    return [
        [(tuple(tokens[pos - n : pos]), tokens[pos]) for n in range(order)]
        for pos in positions
    ]


def count_ngrams_and_contexts(texts, order):
    ngram_counts = Counter(
        ngram for text in texts for ngrams in events(text, order) for ngram in ngrams
    )
    context_counts = Counter()
    for (context, _), count in ngram_counts.items():
        context_counts[context] += count
    return ngram_counts + context_counts


def brute_force_scores(train_texts, texts, order):
    """Compute reference scores, with weights fitted over every individual training token."""
    counts = count_ngrams_and_contexts(train_texts, order)
    uniform = 1 / (
        len({ngrams[0] for text in train_texts for ngrams in events(text, order)}) + 1
    )

    def estimate_probabilities(text, excluded_counts):
        for ngrams in events(text, order):
            context_counts = [
                counts[context] - excluded_counts[context] for context, _ in ngrams
            ]
            bucket = tuple(
                len(np.base_repr(count, 4).lstrip("0")) for count in context_counts[1:]
            )
            probabilities = [
                (counts[ngram] - excluded_counts[ngram]) / max(n, 1)
                for ngram, n in zip(ngrams, context_counts)
            ]
            yield bucket, [uniform, *probabilities]

    leave_one_out = [
        event
        for text in train_texts
        for event in estimate_probabilities(
            text, count_ngrams_and_contexts([text], order)
        )
    ]
    estimates_by_text = [
        list(estimate_probabilities(text, Counter())) for text in texts
    ]
    weights = {}
    for bucket in {
        bucket for estimates in estimates_by_text for bucket, _ in estimates
    }:
        rows = np.reshape(
            [row for row_bucket, row in leave_one_out if row_bucket == bucket],
            (-1, order + 1),
        )
        mixture = prior = np.array([1, 1, *(level > 0 for level in bucket)], float)
        for _ in range(100):
            mixture = prior + (rows * mixture / (rows @ mixture)[:, None]).sum(axis=0)
        weights[bucket] = mixture / mixture.sum()
    return [
        sum(math.log10(weights[bucket] @ row) for bucket, row in estimates)
        for estimates in estimates_by_text
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, order):
    texts = [generate_markov_text(seed) for seed in range(150)] + [
        "W1 unknown w2",
        None,
    ]
    held_out = expr("doc_id >= 120")
    scored_df = score_documents(
        make_corpus(spark, enumerate(texts)), held_out, order, tuning_share=1.0
    )
    scores = [score for _, score in tuples(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(
        brute_force_scores(texts[:120], texts, order), rel=0.02
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    distributions = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    mixture = np.array([0.25, 0.75])
    weights = fit_weights(
        np.zeros(3, int), distributions, 1e6 * mixture @ distributions
    )
    assert weights[:, 0] == pytest.approx(mixture, abs=1e-3)


def test_text_probabilities_sum_to_one(spark):
    texts, longest_texts = [""], [""]
    for _ in range(7):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "unknown")
        ]
        texts += longest_texts
    train_rows = [(-1 - i, "a" if i % 3 else "") for i in range(300)]
    scored_df = score_documents(
        make_corpus(spark, [*train_rows, *enumerate(texts)]), expr("doc_id >= 0")
    )
    assert (
        0.999
        < scored_df.where("held_out").agg(F.sum(F.pow(10.0, "score"))).first()[0]
        <= 1
    )


def test_scores_all_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "held_out", "score", "block"
    )
    scored_df = score_documents(docs_df, queries.in_fold(2, 7))
    expected_lengths = [
        (doc_id, len(tokenize_ascii(text)) + 1)
        for doc_id, text in make_edge_case_rows()
    ]
    rows = scored_df.collect()
    assert sort_rows((row.doc_id, row.n_tokens) for row in rows) == sort_rows(
        expected_lengths
    )
    assert all(-math.inf < row.score < 0 and row.held_out is not None for row in rows)


def test_handles_empty_training_set_and_empty_corpus(spark):
    scored_df = score_documents(make_corpus(spark, [(1, "two words")]), lit(True))
    assert tuples(scored_df.drop("score")) == [(1, True, 3, 0, 0, 0.0)]
    assert score_documents(make_corpus(spark, []), lit(False)).collect() == []


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_dir):
    held_out_pdf = queries.lm_scoring(spark, sample_dir).where("held_out").toPandas()
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
