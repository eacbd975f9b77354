"""Sets of word shingles and their SuperMinHash signatures (Ertl, 2017)."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm import arrays

_WHITE_SPACE = b" \t\n\v\f\r"
_MAX_SIGNATURE = 192
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and the per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    words, word_offsets = arrays.lowercase_words(texts, _WHITE_SPACE)
    word_counts = np.diff(word_offsets)
    # Zero-pad between texts so that short texts still produce a full shingle.
    padded_offsets = word_offsets + (shingle_size - 1) * np.arange(len(word_offsets))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[
        np.repeat(padded_offsets[:-1], word_counts) + arrays.local_indices(word_counts)
    ] = arrays.string_hashes(words)
    rolling_hashes = padded_hashes
    for shift in range(1, shingle_size):
        rolling_hashes = (
            rolling_hashes[:-1] * arrays.GOLDEN_GAMMA + padded_hashes[shift:]
        )

    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = rolling_hashes[
        np.repeat(padded_offsets[:-1], counts) + arrays.local_indices(counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = arrays.changes(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute a signature of `length` values (at most 255) per set. Their match rate estimates Jaccard similarity.

    Each element permutes the columns and generates a random value between `r` and `r + 1` for the column
    at rank `r`. This lowers variance, since no element can supply the minimum for many columns by chance.
    All elements advance one Fisher-Yates step at a time, and a set stops early once every column has
    a value, since later ranks cannot produce a smaller one.
    """
    num_sets = len(offsets) - 1
    signatures = np.full((num_sets, length), _EMPTY)
    set_ids = arrays.parent_indices(np.diff(offsets))

    def sample_at_rank(rank: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = arrays.mix64(
            hashes + np.uint64((rank + 1) * int(arrays.GOLDEN_GAMMA) % 2**64)
        )
        return (
            rank + ((bits & 0xFFFFFF) * (length - rank) >> 24).view(np.int64),
            rank << 56 | bits >> 8,
        )

    def update_signatures(
        set_ids: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * length + columns, values)
        run_offsets = arrays.run_offsets(set_ids)
        return np.repeat(
            signatures[set_ids[run_offsets[:-1]]].max(axis=1) == _EMPTY,
            np.diff(run_offsets),
        )

    # Large sets are complete after the first rank, so only the elements of small ones need a permutation.
    swap_indices, values = sample_at_rank(0, elements)
    is_incomplete = update_signatures(set_ids, swap_indices, values)
    elements, set_ids = elements[is_incomplete], set_ids[is_incomplete]
    permutations = np.tile(np.arange(length, dtype=np.uint8), len(elements))
    base_offsets = length * np.arange(len(elements))
    permutations[base_offsets + swap_indices[is_incomplete]] = 0
    for rank in range(1, length):
        if not len(elements):
            break
        swap_indices, values = sample_at_rank(rank, elements)
        columns = permutations[base_offsets + swap_indices]
        permutations[base_offsets + swap_indices] = permutations[base_offsets + rank]
        is_incomplete = update_signatures(set_ids, columns, values)
        elements, set_ids, base_offsets = (
            elements[is_incomplete],
            set_ids[is_incomplete],
            base_offsets[is_incomplete],
        )
    return signatures


def choose_band_layout(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands with a false negative rate <= `miss_rate` at `threshold`."""
    for band_width in range(16, 0, -1):
        collision_prob = threshold**band_width
        num_bands = (
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )
        if num_bands * band_width <= _MAX_SIGNATURE:
            return num_bands, band_width
    raise ValueError(
        f"a threshold of {threshold} is too low for a miss rate of {miss_rate}"
    )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash for each LSH band of each signature."""
    positional_hashes = arrays.mix64(
        signatures
        + np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    return positional_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2)
