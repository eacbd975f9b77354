"""Segment texts by minimizer so that identical passages share a key (Roberts et al., 2004).

A window's minimizer is the minimum hash over its substrings of a fixed, shorter length, `core` (its k-mers).
Identical windows have the same minimizer, and so do most adjacent windows, which can therefore
be shuffled together as one segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm import arrays


class Segments(NamedTuple):
    """Runs of `count` windows that share the minimizer `key`, at byte offset `start` in the text with index `text`.

    `periodic` is true for every segment that may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Return the segments selected by `mask`."""
        return Segments(*(column[mask] for column in self))

    def contents(self, data: np.ndarray, offsets: np.ndarray, window: int) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        lengths = self.count + window - 1
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(2 * window, np.uint8)]), 2 * window
        )
        mask = np.arange(2 * window, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        return arrays.to_binary_array(
            rows[offsets[self.text] + self.start][mask],
            arrays.lengths_to_offsets(lengths),
        )


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, core: int
) -> Segments:
    """Split texts into segments so that each window belongs to exactly one segment."""
    kmers_per_window = window - core + 1
    hashes = minimizers = _core_hashes(data, core)
    for step in _doubling_steps(1, kmers_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    ends = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary = np.append(arrays.changes(minimizers), True)
    is_boundary[np.minimum(np.concatenate([offsets, ends]), len(minimizers))] = True
    boundaries = np.flatnonzero(is_boundary)
    # A window can repeat within its run only if the minimizer occurs in the run a second time.
    repeat_positions = np.flatnonzero(hashes[kmers_per_window:] == minimizers[:-1]) + 1
    periodic = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0
    text = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    run_lengths = np.where(boundaries[:-1] < ends[text], np.diff(boundaries), 0)

    # Only periodic text has runs longer than `kmers_per_window`. Split them to bound the segment size.
    segments_per_run = (run_lengths + kmers_per_window - 1) // kmers_per_window
    run = arrays.parent_indices(segments_per_run)
    shifts = kmers_per_window * arrays.local_indices(segments_per_run)
    starts = boundaries[run] + shifts
    counts = np.minimum(run_lengths[run] - shifts, kmers_per_window)
    return Segments(
        text[run],
        starts - offsets[text[run]],
        counts,
        minimizers[starts].view(np.int64),
        periodic[run],
    )


def _core_hashes(data: np.ndarray, core: int) -> np.ndarray:
    prefix_len = min(core, 8)
    hashes = (
        arrays.sliding_uint64(data)[: max(len(data) - prefix_len + 1, 0)]
        & arrays.LOW_BYTE_MASKS[prefix_len]
    )
    hashes *= arrays.GOLDEN_GAMMA
    hashes ^= hashes >> 32
    steps = _doubling_steps(prefix_len, core)
    for step, multiplier in zip(
        steps, arrays.mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _doubling_steps(length: int, target: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from `length` to `target` elements by doubling."""
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps
