"""Identify each document's language with a byte-level bidirectional GRU.

Texts are split into fixed-size windows, so thousands can be batched and the sequence length does
not depend on document length. Per-byte class probabilities are averaged over each document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from pinwatch.functions.columns import lookup
from pinwatch.functions.numbers import deterministic_uniform
from pinwatch.llm import gru
from pinwatch.llm.ragged import Ragged, sizes_to_offsets
from pinwatch.llm.tasks import map_text_batches, unique_column_name

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1000
_WINDOW_BATCH_SIZE = 768


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        text_bytes = Ragged.from_binary(texts)
        windows = _split_windows(text_bytes)
        pooled = np.empty((len(windows.values), len(self.languages)), np.float32)
        for start in range(0, len(pooled), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            time_major_batch = np.ascontiguousarray(
                windows.values[batch_slice].T, np.intp
            )
            pooled[batch_slice] = (
                self.network.probabilities(time_major_batch).sum(axis=0).T
            )
        return windows.sums(pooled) / np.maximum(text_bytes.sizes, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability."""
        label_idx = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            valid_mask = has_letter.to_numpy(zero_copy_only=False)
            probabilities = self.probabilities(texts.filter(has_letter))
            label_idx[valid_mask] = probabilities.argmax(axis=1) + 1
            scores[valid_mask] = np.minimum(probabilities.max(axis=1), 1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_identifier(
    docs: DataFrame,
    max_windows: int = 40_000,
    hidden_size: int = 8,
    steps: int = 500,
    seed: int = 42,
) -> LanguageIdentifier:
    """Train a language identifier on the documents that have a `lang` and a non-empty `text`.

    Training uses at most `max_windows` windows, sampled from all positions of all texts and
    balanced across languages. A language with fewer windows than its quota contributes all of them.
    """
    labelled_docs = docs.where("lang is not null and text != ''").select(
        "lang",
        col("text").cast("binary"),
        ceil(octet_length("text") / WINDOW_BYTES).alias("windows"),
        xxhash64("text").alias("digest"),
    )
    window_counts = dict(
        labelled_docs.groupBy("lang").sum("windows").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not window_counts:
        return LanguageIdentifier((), None)
    rank = deterministic_uniform(["digest", "window"], seed) * lookup(
        col("lang"), window_counts
    )
    window_text = substring(
        "text", col("window").cast("int") * WINDOW_BYTES + 1, WINDOW_BYTES
    )
    sample = (
        labelled_docs.withColumn(
            "window", explode(sequence(lit(0), col("windows") - 1))
        )
        .where(rank < max(max_windows / len(window_counts), 50))
        .select(rank.alias("rank"), "lang", window_text.alias("text"))
        .orderBy("rank", "lang", "text")
        .limit(max_windows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = _split_windows(Ragged.from_binary(sample["text"])).values.T
    network = gru.train_gru(windows, labels, len(languages), hidden_size, steps, seed)
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the identifier
    has no languages. Ties are broken alphabetically.
    """
    temp_col = unique_column_name(docs, "prediction")
    prediction = map_text_batches(
        docs, identifier.predict, "struct<lang_pred: string, score: double>"
    )
    fields = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)


def _split_windows(text_bytes: Ragged) -> Ragged:
    """Split each text into windows of `WINDOW_BYTES` symbols, padding the last window."""
    window_counts = -(-text_bytes.sizes // WINDOW_BYTES)
    run_lengths = np.column_stack(
        [text_bytes.sizes, window_counts * WINDOW_BYTES - text_bytes.sizes]
    ).ravel()
    symbols = np.full(run_lengths.sum(), gru.PADDING, np.uint16)
    symbols[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)] = (
        text_bytes.values
    )
    return Ragged(symbols.reshape(-1, WINDOW_BYTES), sizes_to_offsets(window_counts))
