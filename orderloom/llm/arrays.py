"""NumPy and Arrow steps that tasks apply to many texts at once.

Lists of different lengths are held as one flat array and their `offsets`: list `i` is
`flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values whose results look random."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, its place in its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and their offsets; a null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_numbers`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one little-endian word, zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def lowercase_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts with A to Z in lower case, and the offsets of each text's words."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_cut = np.append(changes(in_word), True)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    runs = np.flatnonzero(in_word[cuts[:-1]])
    starts = cuts[runs]
    return to_binary_array(
        data[in_word], lengths_to_offsets(cuts[runs + 1] - starts)
    ), np.searchsorted(starts, offsets)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole, non-empty string."""
    data, offsets = flatten_strings(strings)
    pieces = (np.diff(offsets) + 7) // 8
    skipped = 8 * local_indices(pieces)
    starts = np.repeat(offsets[:-1], pieces) + skipped
    sizes = np.minimum(np.repeat(offsets[1:], pieces) - starts, 8)
    placed = (sliding_uint64(data)[starts] & LOW_BYTE_MASKS[sizes]) + (
        skipped + sizes
    ).view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(placed), lengths_to_offsets(pieces)[:-1])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows that hold about `size` bytes of `column`, which keeps temporary arrays small."""
    for batch in batches:
        # Even an empty text takes some room.
        lengths = pc.binary_length(batch[column]).to_numpy() + 64
        for first, last in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(first, last - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the number `key` so that no key spans two of them."""
    held, held_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and keys[-1] != held_key):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
        held_key = keys[-1]
    if held:
        yield pa.concat_batches(held)
