"""Multikey quicksort (Bentley and Sedgewick, 1997) for many slices of one byte array."""

import numpy as np

from loanrisk.llm.arrays import sliding_uint64

_DIGIT_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * min(n, _DIGIT_BYTES)) for n in range(9)], np.uint64
)


def rank_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return the zero-based lexicographic rank of each slice of ``data``. Ties get the minimum rank.

    Each unsorted partition is split three ways around a random pivot, comparing one seven-byte digit.
    Only the partition equal to the pivot advances to its next digit. All partitions are split in
    the same pass.
    """
    uint64_windows = sliding_uint64(data)
    rng = np.random.default_rng(0)
    cursors = starts.astype(np.int64)
    ends = starts + sizes

    def read_next_digits(indices: np.ndarray) -> np.ndarray:
        """Pack the next seven bytes with the remaining length, so that prefixes sort first."""
        positions = cursors[indices]
        cursors[indices] = positions + _DIGIT_BYTES
        remaining = np.minimum(ends[indices] - positions, _DIGIT_BYTES + 1)
        return uint64_windows[positions].byteswap() & _HIGH_BYTE_MASKS[
            remaining
        ] | remaining.astype(np.uint64)

    ranks, indices = np.zeros(len(starts), np.int64), np.arange(len(starts))
    digits = read_next_digits(indices)
    partition_sizes = np.array([len(indices)])
    partition_ranks = np.array([0])
    while len(indices):
        partition_starts = np.cumsum(partition_sizes) - partition_sizes
        pivots = digits[
            partition_starts
            + (rng.random(len(partition_starts)) * partition_sizes).astype(np.int64)
        ]
        item_pivots = np.repeat(pivots, partition_sizes)
        pending = []
        for compare in (np.less, np.equal, np.greater):
            mask = compare(digits, item_pivots)
            counts = np.add.reduceat(mask, partition_starts, dtype=np.int64)
            needs_sort = counts > 1
            if compare is np.equal:
                needs_sort &= pivots & 0xFF > _DIGIT_BYTES
            positions, item_needs_sort = np.flatnonzero(mask), np.repeat(
                needs_sort, counts
            )
            finished = np.flatnonzero(~needs_sort)
            unfinished = np.flatnonzero(needs_sort)
            ranks[indices[positions[~item_needs_sort]]] = np.repeat(
                partition_ranks[finished], counts[finished]
            )
            next_indices = indices[positions := positions[item_needs_sort]]
            keys = (
                read_next_digits(next_indices)
                if compare is np.equal
                else digits[positions]
            )
            pending.append(
                (next_indices, keys, counts[unfinished], partition_ranks[unfinished])
            )
            partition_ranks = partition_ranks + counts
        indices, digits, partition_sizes, partition_ranks = map(
            np.concatenate, zip(*pending)
        )
    return ranks
