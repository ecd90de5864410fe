"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pinwatch.llm.ragged import Ragged, sizes_to_offsets, run_starts, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Small enough for a batch of hashes to stay in the CPU cache between steps.
_HASH_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64, order="C")
    for start in range(0, mixed.size, _HASH_BATCH_SIZE):
        batch = mixed.reshape(-1)[start : start + _HASH_BATCH_SIZE]
        batch += GOLDEN_RATIO_64
        for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
            batch ^= batch >> shift
            batch *= multiplier
        batch ^= batch >> 31
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and their original indices. The sort is stable."""
    # Sorting values is several times faster than argsort, so pack each index into the low bits of
    # its hash. A run-aware stable sort then fixes the few hashes that tie on their high bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return sorted_hashes, order


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate hash and the index of its first occurrence."""
    sorted_hashes, order = sort_hashes(hashes)
    matches = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    starts = run_starts(sorted_hashes[matches])
    return order[matches + 1], order[matches[starts]].repeat(
        np.diff(starts, append=len(matches))
    )


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that reconstruct the input."""
    sorted_hashes, order = sort_hashes(hashes)
    starts = run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    counts = np.diff(starts, append=len(order))
    inverse[order] = np.arange(len(starts), dtype=np.int32).repeat(counts)
    return sorted_hashes[starts], inverse


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes before each offset as a uint64, zero-padding both ends of `data`."""
    padding = np.zeros(8, np.uint8)
    return np.ndarray(
        len(data) + 9, "<u8", np.concatenate([padding, data, padding]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans, eight bytes at a time."""
    windows = sliding_uint64_view(data)[8:]
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        hashes[batch] = _hash_limbs(windows, starts[batch], ends[batch] - starts[batch])
    return hashes


def _hash_limbs(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash spans as 8-byte limbs. Most words fit in one limb, so only longer ones are split."""
    totals = mix64(windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    long_spans = np.flatnonzero(sizes > 8)
    last_byte_offsets = sizes[long_spans] - 1
    extra_limb_counts = last_byte_offsets >> 3
    limb_indices = concat_ranges(1, extra_limb_counts)
    last_limbs = extra_limb_counts.cumsum() - 1
    limbs = windows[starts[long_spans].repeat(extra_limb_counts) + 8 * limb_indices]
    limbs[last_limbs] &= _LOW_BYTE_MASKS[1:][last_byte_offsets & 7]
    prefix_sums = mix64(limbs + GOLDEN_RATIO_64 * limb_indices.view(np.uint64)).cumsum()
    totals[long_spans] += np.diff(prefix_sums[last_limbs], prepend=np.uint64(0))
    return mix64(totals + sizes.view(np.uint64))


def hash_marked_runs(text: Ragged, mask: np.ndarray) -> Ragged:
    """Hash each contiguous run of bytes selected by `mask`, returning one row per text."""
    starts, ends = text.runs(mask)
    return Ragged(
        span_hashes(text.values, starts, ends), np.searchsorted(starts, text.bounds)
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    text = Ragged.from_binary(texts)
    lowercased = text.values + between(text.values, "A", "Z").view(np.uint8) * np.uint8(
        32
    )
    return hash_marked_runs(Ragged(lowercased, text.bounds), ~is_space(lowercased))


def hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of Unicode letters and digits, skipping punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    text = Ragged.from_binary(pc.utf8_lower(cleaned))
    data = text.values
    return hash_marked_runs(
        text, between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    )


def hash_ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash the n-grams of each row. Rows with fewer than `n` tokens yield no hashes."""
    hashes = tokens.values.copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += tokens.values[offset:]
    sizes = np.maximum(tokens.sizes - n + 1, 0)
    incomplete_indices = concat_ranges(tokens.bounds[:-1] + sizes, tokens.sizes - sizes)
    return Ragged(np.delete(hashes, incomplete_indices), sizes_to_offsets(sizes))
