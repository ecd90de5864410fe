"""Score document quality with an additive model over document-level text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from pinwatch.llm.additive_model import AdditiveModel, fit_additive_model
from pinwatch.llm.ragged import Ragged, run_starts
from pinwatch.llm.tasks import bounded_sample, map_text_batches, apply_in_slices, store
from pinwatch.llm.words import (
    between,
    hash_marked_runs,
    is_space,
    hash_ngrams,
    span_hashes,
)

_HASH_BITS = 44


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent features for each text, in the model's feature order."""
    text = Ragged.from_binary(texts)
    data = text.values
    is_whitespace = is_space(data)
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_letter = is_upper | between(data, "a", "z") | (data >= 0x80)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(is_whitespace | is_letter | is_digit | is_period_or_comma)
    byte_classes = {"upper": is_upper, "digit": is_digit, "symbol": is_symbol}

    starts, ends = text.runs(~is_whitespace)
    tokens = Ragged(
        span_hashes(data, starts, ends), np.searchsorted(starts, text.bounds)
    )
    repeats_previous = tokens.values == np.roll(tokens.values, 1)
    repeats_previous[tokens.bounds[:-1][tokens.sizes > 0]] = False
    lengths = ends - starts
    word_features = {
        "word_bytes": lengths,
        "short_words": lengths <= 3,
        "long_words": lengths >= 16,
        "capitalised_words": is_upper[starts],
        "words_without_letter_first": ~is_letter[starts],
        "words_ending_in_pause": is_period_or_comma[ends - 1],
        "words_ending_in_symbol": is_symbol[ends - 1],
        "words_said_twice": repeats_previous,
    }
    lines = hash_marked_runs(text, data != ord("\n"))
    n_bytes = np.maximum(text.sizes, 1)
    n_words = np.maximum(tokens.sizes, 1)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(tokens)
    return {
        "log_words": np.log1p(tokens.sizes),
        "space_bytes": (text.sizes - tokens.sums(lengths)) / n_bytes,
        **{
            f"{name}_bytes": np.diff(np.flatnonzero(mask).searchsorted(text.bounds))
            / n_bytes
            for name, mask in byte_classes.items()
        },
        **{
            name: tokens.sums(values) / n_words
            for name, values in word_features.items()
        },
        "lines_per_word": lines.sizes / n_words,
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "repeated_phrases": _repetition_ratios(hash_ngrams(tokens, 3))[0],
        "repeated_lines": _repetition_ratios(lines)[0],
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 42
) -> AdditiveModel:
    """Fit a model to `labels.quality` (0 or 1, keyed by `doc_id`) on at most `max_rows` documents.

    Null labels and labels with a null or unmatched id are ignored, and duplicates count once.
    With fewer than two classes, the model predicts the smoothed class prior for every text.
    """
    valid_labels = labels.where("quality in (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    key_columns = ["doc_id", "quality"]
    sampled_labels = bounded_sample(
        store(valid_labels.select(*key_columns).distinct()), key_columns, max_rows, seed
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = map_text_batches(
        docs,
        lambda texts: pa.array(list(_build_feature_matrix(texts))),
        "array<double>",
    )
    training_data = store(examples.select(*key_columns, features.alias("features")))
    sample = training_data.orderBy(*key_columns, "features").limit(max_rows).toArrow()
    feature_matrix = np.array(sample["features"].to_numpy().tolist())
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Only `text` is read. A null text is scored as an empty one, whose features are all 0.
    """
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", _score(docs, model)).withColumn(
        "predicted", predicted
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Filter to the rows whose quality score is at least `threshold`, without adding columns."""
    return docs.where(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: AdditiveModel) -> Column:
    return map_text_batches(
        docs,
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(
        apply_in_slices(lambda chunk: list(text_features(chunk).values()), texts)
    )


def _repetition_ratios(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate fraction and the relative frequency of its most common value."""
    keys = np.sort(
        hashes.owners << _HASH_BITS | (hashes.values >> 64 - _HASH_BITS).view(np.int64)
    )
    starts = run_starts(keys)
    counts = Ragged(
        np.diff(starts, append=len(keys)), starts.searchsorted(hashes.bounds)
    )
    max_counts = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_counts, counts.owners, counts.values)
    sizes = np.maximum(hashes.sizes, 1)
    return (hashes.sizes - counts.sizes) / sizes, max_counts / sizes
