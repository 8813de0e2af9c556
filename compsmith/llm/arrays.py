"""Array helpers for the work inside tasks.

Texts are handled in chunks of bounded size, so a task's memory follows the longer of one chunk and
one text, never the size of its partition.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**19
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths: the run of each element, and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first element, and wherever a column differs from the element before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def reduce_over_runs(
    reduce: np.ufunc, values: np.ndarray, begins: np.ndarray
) -> np.ndarray:
    """For each element, ``reduce`` over its whole run; ``begins`` is true where runs begin."""
    return reduce.reduceat(values, np.flatnonzero(begins))[np.cumsum(begins) - 1]


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs in order; ``rows`` must ascend."""
    values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(rows)).tolist(), len(rows)]
    ):
        values[start:end].sort()
    first = run_start_mask(rows, values)
    return rows[first], values[first]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every item in an array of lists."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The strings from each cut to the next, without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one integer, first byte lowest, zeros past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    lengths = ends - starts
    counts = (lengths >> 3) + 1
    ranges, places = expand_runs(counts)
    lasts = np.cumsum(counts) - 1
    pieces = sliding_uint64(data)[starts[ranges] + 8 * places]
    pieces[lasts] &= LOW_BYTE_MASKS[lengths & 7]
    totals = np.cumsum(mix64(pieces + places.view(np.uint64) * ODD_MULTIPLIER))[lasts]
    return mix64(np.diff(totals, prepend=np.uint64(0)) + lengths.view(np.uint64))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    data, offsets = text_bytes(texts)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut the rows into consecutive slices of ``max_bytes`` of text, plus at most one text."""
    starts = text_bytes(texts)[1][:-1]
    firsts = np.flatnonzero(run_start_mask(starts // max_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*firsts, len(texts)]))


def chunk_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into ``chunks`` by their column ``text``."""
    return (
        batch[part]
        for batch in batches
        for part in chunk_slices(batch["text"], max_bytes)
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies ``compute``, one value per text, chunk by chunk."""

    @arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in chunk_slices(texts, max_bytes)]
        )

    return per_text
