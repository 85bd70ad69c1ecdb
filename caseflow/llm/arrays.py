"""NumPy helpers for ragged arrays, where row ``i`` is stored as ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: each element's range index and its value."""
    sizes = ends - starts
    return np.repeat(np.arange(len(sizes)), sizes), concat_ranges(starts, ends)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the elements of half-open ranges into one array."""
    sizes = ends - starts
    indices = np.repeat(ends - np.cumsum(sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[0::2], edges[1::2]


def mark_key_changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = reduce(or_, (key[1:] != key[:-1] for key in keys))
    return mask


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by the first key, then by the second, and so on.

    Sorting values is several times faster than an argsort, so as many keys as fit are bit-packed into one integer,
    with the element's index in the low bits.
    """
    order = indices = np.arange(len(keys[0]))
    index_bits = len(indices).bit_length()
    pending_keys = [
        (key, (int(key.max()) - int(key.min())).bit_length())
        for key in keys
        if len(key)
    ]
    while pending_keys:
        packed, used_bits = 0, index_bits
        while pending_keys and used_bits + pending_keys[-1][1] < 64:
            key, key_bits = pending_keys.pop()
            packed = packed | (key - key.min()) << used_bits
            used_bits = used_bits + key_bits
        if np.ndim(packed):
            order = order[np.sort(packed[order] | indices) & (1 << index_bits) - 1]
        else:
            order = order[pending_keys.pop()[0][order].argsort(kind="stable")]
    return order


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = mark_key_changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_offsets(is_first)[offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
