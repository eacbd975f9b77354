"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm import arrays


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of the byte array `text`, sorted by their first `depth` bytes (zero-padded).

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the
    tail of the bucket for their first byte. One induced sorting pass then places each L-type suffix
    at the head of its bucket, in the order in which its successor is scanned.
    """
    is_s_type = _s_type_mask(text)
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(text, minlength=256))
    suffixes = np.empty(len(text), np.int64)

    s_positions = np.flatnonzero(is_s_type)
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth),
        len(s_positions),
        [None, pa.py_buffer(_prefixes(text, s_positions, depth))],
    )
    s_counts = np.bincount(text[s_positions], minlength=256)
    s_bucket_starts = bucket_offsets[1:] - s_counts
    suffixes[np.repeat(s_bucket_starts, s_counts) + arrays.local_indices(s_counts)] = (
        s_positions[pc.sort_indices(sort_keys).to_numpy()]
    )

    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        starts = successors[successors > 0] - 1
        starts = starts[~is_s_type[starts]]
        if len(starts):
            first_bytes = text[starts]
            l_counts = np.bincount(first_bytes, minlength=256)
            suffixes[
                np.repeat(bucket_heads, l_counts) + arrays.local_indices(l_counts)
            ] = starts[np.argsort(first_bytes, kind="stable")]
            np.add(bucket_heads, l_counts, out=bucket_heads)

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # A run of this byte appends suffixes to the bucket currently being scanned.
        cursor = bucket_offsets[byte]
        while cursor < (head := bucket_heads[byte]):
            induce_from(suffixes[cursor:head])
            cursor = head
        induce_from(suffixes[s_bucket_starts[byte] : bucket_offsets[byte + 1]])
    return suffixes


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with the previous one, up to `depth` (0 for the first)."""
    prefixes = _prefixes(text, suffixes, depth)
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1),
        len(text) - np.maximum(suffixes, np.roll(suffixes, 1)),
    )


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose first byte is less than the next different byte. End of text sorts lowest."""
    run_offsets = arrays.run_offsets(text)
    run_values = text[run_offsets[:-1]].astype(np.int16)
    return np.repeat(np.diff(run_values, append=-1) > 0, np.diff(run_offsets))


def _prefixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return np.ascontiguousarray(
        sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)[
            starts
        ]
    )
