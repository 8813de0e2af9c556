"""A sorted set of 64-bit hashes, stored in six bytes each and searchable without unpacking.

Each hash is split into a two-byte prefix (*head*) and a six-byte suffix (*tail*). A vocabulary
stores the start offset of each head and the concatenated tails. It is plain data, so it can be
broadcast without shipping any code.
"""

from collections.abc import Sequence

import numpy as np

from compsmith.llm.arrays import LOW_BYTE_MASKS, counts_to_offsets

Vocabulary = tuple[np.ndarray, bytes]

_TAIL_BYTES = 6
_TAIL_BITS = 8 * _TAIL_BYTES


def pack_range(sorted_hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Serialise a range of sorted, distinct hashes as (heads with their counts, tails)."""
    heads = np.unique(
        (sorted_hashes >> _TAIL_BITS).astype(np.int64), return_counts=True
    )
    tails = sorted_hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES]
    return np.array(heads, np.int64).tobytes(), tails.tobytes()


def concat_ranges(ranges: Sequence[tuple[bytes, bytes]]) -> Vocabulary:
    """Build a vocabulary from consecutive ranges produced by ``pack_range``."""
    counts = np.zeros(2 ** (64 - _TAIL_BITS), np.int64)
    for packed_heads, _ in ranges:
        heads, range_counts = np.frombuffer(packed_heads, np.int64).reshape(2, -1)
        counts[heads] += range_counts
    # Pad the buffer: tails are read as eight bytes, including at the index one past the end.
    return counts_to_offsets(counts), b"".join(
        [*(tails for _, tails in ranges), bytes(8)]
    )


def size(vocabulary: Vocabulary) -> int:
    """Return the number of hashes in the vocabulary."""
    return int(vocabulary[0][-1])


def find(vocabulary: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each hash; return its index or insertion point, and whether it exists."""
    offsets, _ = vocabulary
    heads = (hashes >> _TAIL_BITS).astype(np.int64)
    tails = hashes & LOW_BYTE_MASKS[_TAIL_BYTES]
    indices, ends = offsets[heads], offsets[heads + 1]
    for bit in reversed(range(int((ends - indices).max(initial=0)).bit_length())):
        probes = np.minimum(indices + (2**bit - 1), ends)
        indices += ((probes < ends) & (_tails_at(vocabulary, probes) < tails)) * 2**bit
    return indices, (indices < ends) & (_tails_at(vocabulary, indices) == tails)


def hashes_at(vocabulary: Vocabulary, indices: np.ndarray) -> np.ndarray:
    """Return the hashes at the given indices."""
    heads = np.searchsorted(vocabulary[0], indices, side="right") - 1
    return heads.astype(np.uint64) << _TAIL_BITS | _tails_at(vocabulary, indices)


def _tails_at(vocabulary: Vocabulary, indices: np.ndarray) -> np.ndarray:
    strided_view = np.ndarray(
        size(vocabulary) + 1, "<u8", vocabulary[1], strides=(_TAIL_BYTES,)
    )
    return strided_view[indices] & LOW_BYTE_MASKS[_TAIL_BYTES]
