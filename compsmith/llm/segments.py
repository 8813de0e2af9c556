"""Split texts into segments so that adjacent suffixes can be shuffled together.

Only the first bytes of a suffix, its *window*, determine whether it is a duplicate, but shuffling
every window would cost the window length times the corpus size. A window's *anchor* is its
minimizer: the substring of about half its length with the smallest hash. Equal windows therefore
have equal anchors. Consecutive suffixes with the same anchor form a *segment*, which stores their
overlapping bytes once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from compsmith.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    run_start_mask,
    sliding_uint64,
    mix64,
    text_bytes,
)
from compsmith.llm.shards import KEY_FIELDS, allocate_keyed_records

_WINDOWS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class SegmentChunk:
    """The segments in a chunk of bytes, with positions relative to the start of ``data``."""

    data: np.ndarray
    rows: np.ndarray
    text_starts: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


class SegmentShape:
    """Segmentation logic and record layouts for a fixed window length.

    A segment's ``context`` holds the bytes starting ``reach`` bytes before its anchor. Its windows
    start at context offsets ``first`` through ``last``, and bytes outside those windows are zeroed.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.anchor = max(1, window // 2 - 1)
        self.reach = window - self.anchor
        self.layout = np.dtype(
            [
                *KEY_FIELDS,
                ("origin", "i4"),
                ("first", "u1"),
                ("last", "u1"),
                ("context", "u1", (self.reach + window,)),
            ]
        )
        # A finding is a text span that is either a confirmed duplicate or unresolved (``open``).
        # Unresolved spans include their window bytes.
        self.finding_layout = np.dtype(
            [
                *KEY_FIELDS,
                ("start", "i4"),
                ("length", "u2"),
                ("open", "?"),
                ("window", "u1", (window,)),
            ]
        )

    def stretches(self, texts: pa.Array) -> Iterator[SegmentChunk]:
        """Yield the texts' segments in chunks of bounded size, splitting long texts if needed."""
        data, offsets = text_bytes(texts)
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk_bytes = data[start : start + _WINDOWS_PER_CHUNK + self.window - 1]
            hashes, anchors = self._anchors(chunk_bytes)
            bounds = offsets - start
            # Also split segments after each text's last full window and at the start of each text.
            breaks = np.concatenate((bounds, bounds - self.window + 1))
            is_segment_start = run_start_mask(anchors)
            is_segment_start[breaks[(breaks >= 0) & (breaks < len(anchors))]] = True
            firsts = np.flatnonzero(is_segment_start)
            lasts = np.append(firsts[1:], len(anchors)) - 1
            rows = np.searchsorted(bounds, firsts, "right") - 1
            in_bounds = lasts + self.window <= bounds[rows + 1]
            rows = rows[in_bounds]
            firsts = firsts[in_bounds]
            lasts = lasts[in_bounds]
            segment_anchors = anchors[firsts]
            yield SegmentChunk(
                chunk_bytes,
                rows,
                bounds[rows],
                mix64(hashes[segment_anchors]),
                segment_anchors,
                firsts,
                lasts,
            )

    def hashed_anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and anchor hash of every segment."""
        rows = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for chunk in self.stretches(texts):
            rows.append(chunk.rows)
            hashes.append(chunk.hashes)
        return np.concatenate(rows), np.concatenate(hashes)

    def records(
        self, keys: pa.StructArray, chunk: SegmentChunk, selected: np.ndarray
    ) -> np.ndarray:
        """Build records for the ``selected`` segments of a chunk."""
        segments = allocate_keyed_records(keys, chunk.rows[selected], self.layout)
        origins = chunk.anchors[selected] - self.reach
        first = chunk.first_windows[selected] - origins
        last = chunk.last_windows[selected] - origins
        columns = np.arange(self.reach + self.window)
        contexts = sliding_window_view(np.pad(chunk.data, self.reach), len(columns))
        window_mask = (columns >= first[:, None]) & (
            columns < last[:, None] + self.window
        )
        segments["context"] = contexts[chunk.anchors[selected]] * window_mask
        segments["origin"] = origins - chunk.text_starts[selected]
        segments["first"], segments["last"] = first, last
        return segments

    def ranks(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's partition key: its anchor bytes, then a hash of its location."""
        salt = mix64(
            mix64(segments["id"] ^ segments["content"]).view(np.int64)
            + segments["origin"]
        )
        partition_keys = np.hstack(
            (self.anchor_bytes(segments), salt.view(np.uint8).reshape(-1, 8))
        )
        return partition_keys.view(f"S{self.anchor + 8}").ravel()

    def findings(
        self, segments: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the span covered by each segment's windows from ``first`` through ``last``."""
        spans = np.zeros(len(segments), self.finding_layout)
        spans["id"], spans["content"] = segments["id"], segments["content"]
        spans["start"] = segments["origin"] + first
        spans["length"] = last.astype(np.int64) - first + self.window
        return spans

    def anchor_bytes(self, segments: np.ndarray) -> np.ndarray:
        """Return the bytes of each segment's anchor."""
        return segments["context"][:, self.reach : self.window]

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every anchor-length substring and each window's anchor position."""
        count = len(data) - self.anchor + 1
        packed_bytes = sliding_uint64(data) & LOW_BYTE_MASKS[min(8, self.anchor)]
        hashes = np.zeros(count, np.uint64)
        for offset in (*range(0, self.anchor - 8, 8), max(0, self.anchor - 8)):
            hashes ^= hashes >> 32
            hashes += packed_bytes[offset : offset + count]
            hashes *= ODD_MULTIPLIER
        sliding_min = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        return hashes, (sliding_min & 0xFFFFFFFF).view(np.int64)
