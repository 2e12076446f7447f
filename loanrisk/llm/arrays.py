"""NumPy helpers for ragged arrays: many short sequences stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import zstandard
from numpy.typing import DTypeLike

# SplitMix64 generator constants (all odd).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer. Each seed gives an unrelated hash."""
    values = values + np.uint64(seed * GOLDEN_RATIO_64 % 2**64)
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent sequence index for each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    starts = find_run_starts(values).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield int(values[start]), slice(start, end)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays into one binary value, so that many small records fit in one Spark row.

    Bytes are grouped by significance (byte shuffling), so small values in wide types compress well.
    """
    sizes = np.array([len(column) for column in columns], np.int64)
    byte_planes = (
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T
        for c in columns
    )
    return zstandard.compress(
        b"".join(part.tobytes() for part in (sizes, *byte_planes)), 1
    )


def unpack(packed: bytes, *dtypes: DTypeLike) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into arrays of the given dtypes."""
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    offset, columns = 8 * len(dtypes), []
    for size, dtype in zip(raw[:offset].view(np.int64).tolist(), map(np.dtype, dtypes)):
        byte_planes = raw[offset : offset + size * dtype.itemsize].reshape(
            dtype.itemsize, size
        )
        columns.append(np.stack(byte_planes, axis=1).reshape(-1).view(dtype))
        offset += byte_planes.size
    return columns
