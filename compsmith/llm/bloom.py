"""Bloom filters for hashes that occur at least once, or at least twice, in a table."""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from compsmith.llm.arrays import (
    run_start_mask,
    chunk_batches,
    hash_texts,
    make_text_udf,
)
from compsmith.llm.shards import BLOCK_SCHEMA, pack_blocks, per_shard
from compsmith.llm.shipping import broadcast_with_code

MAX_FILTER_BYTES = 2**26

_BITS_PER_HASH = 4
_CELLS_PER_SHARD = 2**15
_CELL_DTYPE = np.dtype([("cell", "u4"), ("once", "u8"), ("twice", "u8")])


def filter_size_bytes(num_hashes: float, bytes_per_hash: int) -> int:
    """Return the filter size in bytes for ``num_hashes`` hashes, rounded up to a power of two."""
    return 1 << max(6, (int(num_hashes * bytes_per_hash) - 1).bit_length())


class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes; all bits for a hash are in one 64-bit cell."""

    def __init__(self, size: int) -> None:
        self.cells = np.zeros(size // 8, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.cells, self._cell_of(hashes), _bit_masks(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership; false positives are possible, false negatives are not."""
        cells = self.cells.take(self._cell_of(hashes))
        is_present = cells != 0
        occupied = np.flatnonzero(is_present)
        is_present[occupied] = _bit_masks(hashes[occupied]) & ~cells[occupied] == 0
        return is_present

    def _cell_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).view(np.int64) & (len(self.cells) - 1)


class OccurrenceFilters:
    """Bloom filters tracking the hashes seen at least ``once`` and at least ``twice``."""

    def __init__(self, size: int) -> None:
        self.once = BloomFilter(size)
        self.twice = BloomFilter(size)

    def see(self, hashes: np.ndarray) -> None:
        """Record one occurrence for each element of ``hashes``."""
        hashes = np.sort(hashes)
        self.twice.add(hashes[self.once.holds(hashes) | ~run_start_mask(hashes)])
        self.once.add(hashes)


def broadcast_filter(
    texts_df: DataFrame,
    hash_func: Callable[[pa.Array], np.ndarray],
    size: int,
    min_occurrences: Literal["once", "twice"],
) -> Broadcast:
    """Build and broadcast a Bloom filter of the ``text`` hashes that reach ``min_occurrences``.

    Each task builds its own pair of filters, and their occupied cells are merged per shard: a bit
    set in the ``once`` filters of two tasks is also set in ``twice``. Only the merged filter
    (``size`` bytes) is collected to the driver.
    """

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = OccurrenceFilters(size)
        for batch in chunk_batches(batches):
            filters.see(hash_func(batch["text"]))
        occupied = np.flatnonzero(filters.once.cells)
        columns = (
            occupied,
            filters.once.cells[occupied],
            filters.twice.cells[occupied],
        )
        yield pack_blocks(
            np.rec.fromarrays(columns, _CELL_DTYPE), occupied // shard_size
        )

    def merge_shard(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        merged = np.zeros(shard_size, _CELL_DTYPE)
        for part in parts:
            shard_ids, offsets = np.divmod(part["cell"], shard_size)
            merged["twice"][offsets] |= part["twice"] | (
                part["once"] & merged["once"][offsets]
            )
            merged["once"][offsets] |= part["once"]
        yield pa.record_batch(
            {"shard": [int(shard_ids[0])], "cells": [merged[min_occurrences].tobytes()]}
        )

    bloom_filter = BloomFilter(size)
    shard_size = min(_CELLS_PER_SHARD, len(bloom_filter.cells))
    cells_by_shard = bloom_filter.cells.reshape(-1, shard_size)
    blocks_df = texts_df.select("text").mapInArrow(build_partial_filters, BLOCK_SCHEMA)
    shards_df = per_shard(
        blocks_df,
        len(cells_by_shard),
        _CELL_DTYPE,
        merge_shard,
        "shard bigint, cells binary",
    )
    for shard_id, cell_bytes in shards_df.collect():
        cells_by_shard[shard_id] = np.frombuffer(cell_bytes, np.uint64)
    return broadcast_with_code(texts_df.sparkSession, bloom_filter)


def might_contain_key(keys_df: DataFrame) -> Column:
    """Return a Bloom filter predicate for whether ``key`` is in the materialized ``keys_df``.

    False positives are possible. Use it as a pre-filter to keep non-matching texts out of a join.
    """
    key_string = col("key").cast("string")
    size = min(filter_size_bytes(keys_df.count(), 2), MAX_FILTER_BYTES)
    key_filter = broadcast_filter(
        keys_df.select(key_string.alias("text")), hash_texts, size, "once"
    )

    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(key_filter.value.holds(hash_texts(keys)))

    return make_text_udf(probe_filter, "boolean")(key_string)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes >> (6 * i) & 63)
    return masks
