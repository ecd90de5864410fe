"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The mixture weights depend on the context counts. They are fitted by
expectation-maximisation on tuning documents, each with its own n-grams subtracted from the counts.

The counts cover every training document and stay distributed. Only a histogram of the tuning
tokens is collected to the driver, and its size is bounded by the number of grid cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pinwatch.functions.aggregates import sum_or_zero
from pinwatch.functions.columns import null_as_false
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.llm.blocks import CompressedBlocks
from pinwatch.llm.ragged import Ragged
from pinwatch.llm.tasks import balanced_slices
from pinwatch.llm.words import distinct_hashes, mix64, hash_ngrams, hash_words

MAX_ORDER = 3
EM_STEPS = 100
# Contexts are bucketed by the number of base-4 digits in their count, capped at this many levels.
CONTEXT_LEVELS = 16
# Tuning tokens are binned on a log-scale grid of their normalised estimates. These set the grid's
# range in powers of two, and its cell count per bucket and per possible largest estimate.
_SHARE_OCTAVES, _GRID_CELLS = 9, 1000
_TOKEN_BATCH_SIZE = 1 << 16
_START, _END = mix64(np.arange(2))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning_share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Train on the documents where `held_out` is not true, then score all documents.

    Tokens are the ASCII-lowercased words plus an end token; an empty text has only the end token.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    and two log10 probabilities: `base_score` from an add-one unigram model, and `score`. Unknown
    words share one vocabulary entry, so both scores are 0 if there are no training documents.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    flagged_docs = docs.select(
        col("doc_id").cast("long"), "text", null_as_false(held_out).alias("held_out")
    )
    is_tuning = ~col("held_out") & (
        deterministic_uniform(["doc_id"], seed) < tuning_share
    )
    blocks = CompressedBlocks(
        flagged_docs.where(is_tuning), flagged_docs.where(~is_tuning)
    )
    counts = [blocks.combine(partial(_training_counts, n)) for n in range(1, order + 1)]
    vocabulary_size, train_tokens = (
        counts[0].agg(sum_or_zero("keys"), sum_or_zero("total")).first()
    )

    def build_histogram(batch: pa.RecordBatch, totals: list[np.ndarray]) -> pa.Table:
        tokens = _tokenize(batch)
        leave_one_out_counts = _counts_by_token(tokens, totals, delete_own=True)
        n_other_tokens = train_tokens - tokens.sizes[tokens.owners]
        return _histogram(
            *_estimate_probabilities(
                tokens, leave_one_out_counts, n_other_tokens, vocabulary_size
            )
        )

    sum_columns = ["tokens", *(f"share_{n}" for n in range(order + 1))]
    schema = ", ".join(
        ["bucket long, cell long", *(f"{name} double" for name in sum_columns)]
    )
    histogram = (
        blocks.apply(counts, build_histogram, schema, part=0)
        .groupBy("bucket", "cell")
        .sum(*sum_columns)
    )
    buckets, _, token_counts, *shares = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    weights = fit_weights(buckets, np.array(shares), token_counts)

    def score_batch(batch: pa.RecordBatch, totals: list[np.ndarray]) -> pa.Table:
        tokens = _tokenize(batch)
        doc_sums = []
        for chunk, ngram_counts in _iter_token_batches(
            tokens, _counts_by_token(tokens, totals)
        ):
            bucket, estimates = _estimate_probabilities(
                chunk, ngram_counts, train_tokens, vocabulary_size
            )
            baseline = (ngram_counts[0] + 1) / (train_tokens + vocabulary_size + 1)
            interpolated = (weights.take(bucket, axis=1) * estimates).sum(axis=0)
            doc_sums.append(
                [
                    chunk.sums(x)
                    for x in (
                        ngram_counts[0] > 0,
                        np.log10(baseline),
                        np.log10(interpolated),
                    )
                ]
            )
        n_known, base_scores, scores = map(np.concatenate, zip(*doc_sums))
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": tokens.sizes,
                "n_known": n_known,
                "train_tokens": np.full(len(batch), train_tokens),
                "base_score": base_scores,
                "score": scores,
            }
        )

    return blocks.apply(
        counts,
        score_batch,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double",
    )


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights per order and bucket by EM, weighting observations by `token_counts`.

    An order with an unseen context gets zero weight. Every other order gets a pseudocount of one,
    so its weight stays positive and a bucket with no observations has uniform weights.
    """
    n_contexts = len(estimates) - 2
    all_buckets = np.arange(CONTEXT_LEVELS**n_contexts)
    pseudocounts = np.ones((len(estimates), len(all_buckets)))
    for context in range(n_contexts):
        pseudocounts[context + 2] = (
            all_buckets // CONTEXT_LEVELS**context % CONTEXT_LEVELS > 0
        )
    weights = pseudocounts / pseudocounts.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = weights[:, buckets] * estimates
        responsibilities = joint * (token_counts / joint.sum(axis=0))
        expected_counts = pseudocounts + [
            np.bincount(buckets, row, len(all_buckets)) for row in responsibilities
        ]
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights


def _tokenize(batch: pa.RecordBatch) -> Ragged:
    return hash_words(batch["text"]).padded(_END, after=1)


def _padded_ngrams(tokens: Ragged, order: int) -> np.ndarray:
    return hash_ngrams(tokens.padded(_START, before=order - 1), order).values


def _training_counts(
    order: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _tokenize(batch)
    distinct, inverse = distinct_hashes(_padded_ngrams(tokens, order))
    is_training = np.repeat(
        ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.sizes
    )
    return distinct, np.bincount(inverse[is_training], minlength=len(distinct))


def _counts_by_token(
    tokens: Ragged, totals: list[np.ndarray], delete_own: bool = False
) -> np.ndarray:
    """Return the training count of the n-gram ending at each token, for each order."""
    counts = np.empty((len(totals), len(tokens.values)), np.int64)
    for order, total in enumerate(totals, 1):
        inverse = distinct_hashes(_padded_ngrams(tokens, order))[1]
        counts[order - 1] = total[inverse]
        if delete_own:
            doc_ngram_ids = distinct_hashes(mix64(tokens.owners << 32 | inverse))[1]
            counts[order - 1] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return counts


def _iter_token_batches(
    tokens: Ragged, counts: np.ndarray
) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield tokens and counts in small batches of documents to keep the estimate arrays small."""
    for doc_slice in balanced_slices(tokens.sizes, _TOKEN_BATCH_SIZE):
        bounds = tokens.bounds[doc_slice.start : doc_slice.stop + 1]
        token_slice = slice(bounds[0], bounds[-1])
        yield Ragged(tokens.values[token_slice], bounds - bounds[0]), counts[
            :, token_slice
        ]


def _estimate_probabilities(
    tokens: Ragged,
    counts: np.ndarray,
    train_tokens: int | np.ndarray,
    vocabulary_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and per-order probabilities, with the uniform estimate first."""
    estimates = np.empty((len(counts) + 1, counts.shape[1]))
    estimates[0] = 1 / (vocabulary_size + 1)
    estimates[1] = counts[0] / np.maximum(train_tokens, 1)
    bucket = np.zeros(counts.shape[1], np.int64)
    for order in range(2, len(counts) + 1):
        # The context is the preceding (n-1)-gram. The start context's count equals the end token's.
        context_counts = np.roll(counts[order - 2], 1)
        context_counts[tokens.bounds[:-1]] = counts[0, tokens.bounds[1:] - 1]
        estimates[order] = counts[order - 1] / np.maximum(context_counts, 1)
        level = np.minimum((np.frexp(context_counts)[1] + 1) // 2, CONTEXT_LEVELS - 1)
        bucket += level * CONTEXT_LEVELS ** (order - 2)
    return bucket, estimates


def _histogram(bucket: np.ndarray, estimates: np.ndarray) -> pa.Table:
    """Bin tokens by bucket and normalised estimates, since only the ratios affect the weights."""
    shares = estimates / estimates.sum(axis=0)
    # Shares sum to 1, so one is redundant. Fewer free dimensions allow a finer grid.
    n_bins = round(_GRID_CELLS ** (1 / (len(shares) - 1)))
    levels = -np.log2(np.maximum(shares, 0.5**_SHARE_OCTAVES)) * (
        (n_bins - 1) / _SHARE_OCTAVES
    )
    cell = bucket
    for level in levels.astype(np.int64):
        cell = cell * n_bins + level
    cells, inverse = np.unique(cell, return_inverse=True)
    return pa.table(
        {
            "bucket": cells // n_bins ** len(shares),
            "cell": cells,
            "tokens": np.bincount(inverse).astype(float),
            **{
                f"share_{n}": np.bincount(inverse, share)
                for n, share in enumerate(shares)
            },
        }
    )
