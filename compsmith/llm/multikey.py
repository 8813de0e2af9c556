"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized over all unsorted ranges."""

import numpy as np

from compsmith.llm.arrays import expand_runs, counts_to_offsets


def bytes_to_symbols(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into zero-padded rows of 64-bit symbols, preserving sort order."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows and their longest common prefix (LCP) array.

    The LCP array counts the leading symbols that each sorted row shares with its predecessor.
    Each range of rows with a common prefix is partitioned around a pivot symbol into smaller,
    equal and larger rows. Only the equal rows advance to the next symbol, so a common prefix is
    never compared again.
    """
    num_rows, width = strings.shape
    order = np.arange(num_rows)
    lcp = np.full(num_rows, width)
    lcp[:1] = 0
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < width)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        range_ids, offsets = expand_runs(sizes)
        positions = starts[range_ids] + offsets
        rows = order[positions]
        symbols = strings[rows, depths[range_ids]]
        pivots = symbols[counts_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (symbols >= pivots) + (symbols > pivots)
        order[positions] = rows[
            np.sort(partition_ids << 32 | np.arange(len(rows))) & 0xFFFFFFFF
        ]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        partition_offsets = np.cumsum(partition_sizes, axis=1) - partition_sizes
        partition_starts = starts[:, None] + partition_offsets
        is_boundary = (partition_sizes > 0) & (partition_offsets > 0)
        lcp[partition_starts[is_boundary]] = depths[np.nonzero(is_boundary)[0]]
        starts = partition_starts.ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
    return order, lcp
