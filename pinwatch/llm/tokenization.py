"""Tokenize text with a `tokenizers` vocabulary file, caching the ids of each distinct word."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pinwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from pinwatch.llm.words import between, span_hashes

# Each Python worker caches up to 2.6 million words, using about 130 MB.
SLOT_BITS = 22
_ENCODE_BATCH_SIZE = 512
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PROBE_TEXT = "It's  a Test,\n\n of 1,024 words.\nÉté\t— «ΟΔΟΣ»  x.'s WOW!! (a-b_c) 語 ... \n end. "


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Load a vocabulary file on the driver and broadcast it, so executors need no copy."""
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            max(max_token_id, end_id) + 1,
        )

    @property
    def bits(self) -> int:
        """The minimum bit width that can represent every token id."""
        return max((self.size - 1).bit_length(), 1)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without adding special tokens, then append `end_id`."""
        return (
            _get_worker_encoder(self.definition.value)
            .encode(texts)
            .padded(self.end_id, after=1)
        )


class WordEncoder:
    """A tokenizer wrapper that produces the same token ids but caches them per word.

    This is correct for tokenizers that pre-tokenize into words and punctuation before merging, as
    byte-level BPE does. If encoding a probe text word by word changes its ids, the encoder falls
    back to encoding whole texts.
    """

    def __init__(self, definition: str, slot_bits: int = SLOT_BITS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache(slot_bits)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = (
            "|".join(rf"\Q{token.content}\E" for token in added_tokens) or "^$"
        )
        self._spelling = _spelling(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        per_word_ids = self._encode_by_word(probe)
        full_text_ids = self._encode_whole(probe)
        self.splits_words = np.array_equal(per_word_ids.values, full_text_ids.values)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        return (
            self._encode_by_word(texts)
            if self.splits_words
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            _to_string_list(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(sizes)
        )

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode alphabetic words directly, skipping pre-tokenization, which dominates the cost."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        tokens = [tokenize(word.translate(char_map)) for word in _to_string_list(words)]
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        return Ragged(ids, sizes_to_offsets(np.fromiter(map(len, tokens), np.int64)))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        text = Ragged.from_binary(texts)
        # An added token, such as an end marker, changes how the text around it is split.
        boundaries = _find_word_boundaries(
            text, whole=_matches_regex(texts, self._added)
        )
        batch_size = self._known.batch
        batches = (
            boundaries[start : start + batch_size + 1]
            for start in range(0, len(boundaries), batch_size)
        )
        results = [self._look_up(text.values, batch) for batch in batches]
        ids, sizes = map(np.concatenate, zip(*results))
        return Ragged(
            ids, sizes_to_offsets(sizes)[np.searchsorted(boundaries, text.bounds)]
        )

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and per-word token counts, encoding any cache misses."""
        slots = self._known.slots(span_hashes(data, boundaries[:-1], boundaries[1:]))
        misses = self._known.unfilled(slots)
        sizes = boundaries[misses + 1] - boundaries[misses]
        new_words = (
            Ragged(
                data[concat_ranges(boundaries[misses], sizes)], sizes_to_offsets(sizes)
            )
            .to_binary()
            .view("string")
        )
        use_fast_path = _matches_regex(
            new_words, f"^ ?[{_LETTERS}]+$"
        ) & ~_matches_regex(new_words, self._added)
        use_fast_path &= self._spelling is not None
        for mask, encode in (
            (use_fast_path, self._encode_plain),
            (~use_fast_path, self._encode_whole),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _ENCODE_BATCH_SIZE):
                batch_indices = indices[start : start + _ENCODE_BATCH_SIZE]
                self._known.fill(
                    slots[misses[batch_indices]], encode(new_words.take(batch_indices))
                )
        return self._known.ids(slots)


class _WordCache:
    """A vectorized hash table with linear probing that maps 64-bit word hashes to token ids.

    Callers must look up at most `batch` words at a time. The cache is cleared when it is too full.
    """

    def __init__(self, slot_bits: int) -> None:
        self._bits = slot_bits
        self.batch = 1 << slot_bits - 3
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._places = np.zeros((1 << self._bits, 2), np.uint32)
        self._pool = np.empty(4 << self._bits, np.uint32)
        # Pool index 0 is reserved so that a start offset of 0 marks a slot with no token ids.
        self._words, self._used = 0, 1

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each word hash, allocating slots for new words."""
        if self._words > 5 * self.batch or self._used > 4 << self._bits:
            self._clear()
        keys = hashes | 1
        slots = (hashes >> 64 - self._bits).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            insertable = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[insertable]] = keys[insertable]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def unfilled(self, slots: np.ndarray) -> np.ndarray:
        """Return one index into `slots` for each distinct slot with no cached token ids."""
        misses = np.flatnonzero(self._places[slots, 0] == 0)
        return misses[np.unique(slots[misses], return_index=True)[1]]

    def fill(self, slots: np.ndarray, ids: Ragged) -> None:
        """Cache one row of token ids in each slot."""
        end = self._used + len(ids.values)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, 2 * end)
        self._pool[self._used : end] = ids.values
        self._places[slots] = np.column_stack([self._used + ids.bounds[:-1], ids.sizes])
        self._words, self._used = self._words + len(slots), end

    def ids(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `slots` and the token count of each slot."""
        starts, sizes = self._places.take(slots, axis=0).T.astype(np.int64, order="C")
        return self._pool[concat_ranges(starts, sizes)], sizes


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> WordEncoder:
    # Each task has one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_numpy(zero_copy_only=False).tolist()


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map a leading space and each letter to their normalized, pre-tokenized forms.

    Returns None unless a word pre-tokenizes to a single piece that this mapping reproduces.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return None
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    probe_words = (_LETTERS, f" {_LETTERS[::-1]}")
    return (
        char_map
        if all(pre_tokenize(word) == [word.translate(char_map)] for word in probe_words)
        else None
    )


def _find_word_boundaries(text: Ragged, whole: np.ndarray) -> np.ndarray:
    """Find byte offsets that no token spans: at a word's leading space and before its punctuation.

    Texts flagged in the `whole` mask are not split.
    """
    data = text.values
    # Bytes C2 and E1 to E3 may start a Unicode space, which tokenizers merge with a preceding one.
    is_visible = (
        between(data, "!", "~") | between(data, "\xc3", "\xe0") | (data >= 0xE4)
    )
    is_visible[text.bounds[:-1][text.sizes > 0]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_visible[1:]
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & is_visible[1:]
    is_letter = between(data | 0x20, "a", "z")
    # Include the second byte of Latin-1 letters, but not 97 or B7 (multiplication, division signs).
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary[1:-1] |= (
        is_letter[:-1]
        & (between(data, "!", "~") & ~is_letter & ~between(data, "0", "9"))[1:]
    )
    is_boundary[concat_ranges(text.bounds[:-1][whole], text.sizes[whole])] = False
    is_boundary[text.bounds] = True
    return np.flatnonzero(is_boundary)
