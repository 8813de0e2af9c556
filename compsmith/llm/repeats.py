"""Find text fragments that occur in multiple documents, using only their hashes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftleft, shiftright, transform

from compsmith.llm.arrays import (
    run_start_mask,
    chunk_batches,
    chunk_slices,
    distinct_per_row,
    flatten_lists,
    reduce_over_runs,
)
from compsmith.llm.keyed import KEY_TYPE
from compsmith.llm.shards import (
    BLOCK_SCHEMA,
    KEY_FIELDS,
    collect_lists_by_key,
    allocate_keyed_records,
    shard_by_key,
    pack_blocks,
    per_shard,
    shard_count,
)

Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps texts to the row index (ascending) and 64-bit hash of each of their fragments."""

_HASHES_PER_SHARD = 2**20
_TEXT_BYTES_PER_BLOCK = 2**23
_OCCURRENCE_DTYPE = np.dtype(
    [*KEY_FIELDS, ("home", "u4"), ("fingerprint", "u4"), ("certain", "?")]
)


def held_by_several(blocks: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the shard's occurrences whose fingerprint also occurs under another key."""
    occurrences = np.concatenate(blocks)
    order = np.argsort(occurrences["fingerprint"])
    run_starts = run_start_mask(occurrences["fingerprint"][order])
    key_changed = (
        run_start_mask(occurrences["id"][order], occurrences["content"][order])
        & ~run_starts
    )
    shared_mask = np.empty(len(order), bool)
    shared_mask[order] = reduce_over_runs(np.logical_or, key_changed, run_starts)
    return shared_mask


def find_shared_hashes(
    texts: DataFrame,
    hasher: Hasher,
    expected_hashes: float,
    is_shared: Callable[[list[np.ndarray]], np.ndarray] = held_by_several,
) -> DataFrame:
    """Return each ``key``'s ``hashes`` that also occur under another key, with rare false positives.

    ``expected_hashes`` is the approximate total number of hashes. Each is reduced to a shard id
    (``home``) and a 32-bit fingerprint, and is checked on that shard by ``is_shared``. Within a
    chunk of texts, only two occurrences of a hash are sent to its shard. The rest are known
    duplicates (``certain``) and are partitioned by key, so frequent hashes do not cause skew.
    """
    n_shards = shard_count(texts.sparkSession, expected_hashes, _HASHES_PER_SHARD)

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _TEXT_BYTES_PER_BLOCK):
            occurrences = _hash_occurrences(batch, hasher, n_shards)
            is_known_duplicate = occurrences["certain"]
            shard_ids = occurrences["home"].copy()
            shard_ids[is_known_duplicate] = shard_by_key(
                occurrences[is_known_duplicate], n_shards
            )
            yield pack_blocks(occurrences, shard_ids)

    def filter_shared(shard_blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        blocks = list(shard_blocks)
        shared_mask = is_shared(blocks)
        occurrences = np.concatenate(blocks)
        duplicates = occurrences[shared_mask | occurrences["certain"]]
        yield pack_blocks(duplicates, shard_by_key(duplicates, n_shards))

    def collect_hashes(shard_blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        duplicates = np.concatenate(list(shard_blocks))
        yield collect_lists_by_key(duplicates, _compact_hashes(duplicates), "hashes")

    blocks = texts.select("key", "text").mapInArrow(partition_occurrences, BLOCK_SCHEMA)
    shared_blocks = per_shard(
        blocks, n_shards, _OCCURRENCE_DTYPE, filter_shared, BLOCK_SCHEMA
    )
    return per_shard(
        shared_blocks,
        n_shards,
        _OCCURRENCE_DTYPE,
        collect_hashes,
        f"key {KEY_TYPE}, hashes array<bigint>",
    )


def with_shared_hashes(texts: DataFrame, shared_hashes: DataFrame) -> DataFrame:
    """Join texts to the output of ``find_shared_hashes``, returning one row per matching key.

    Each value in ``hashes`` is truncated to its low 32 bits.
    """
    low_bits = transform("hashes", lambda value: shiftright(shiftleft(value, 32), 32))
    fingerprints_df = shared_hashes.withColumn("hashes", low_bits.cast("array<int>"))
    return texts.join(fingerprints_df, "key").dropDuplicates(["key"])


def make_shared_hash_predicate(
    hash_lists: pa.Array,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a predicate for whether each fragment's hash is in its row of ``hash_lists``."""
    rows, hashes = flatten_lists(hash_lists)
    sorted_keys = np.append(
        np.sort(rows << 32 | hashes.view(np.uint32)), np.iinfo(np.int64).max
    )

    def is_shared(fragment_rows: np.ndarray, fragment_hashes: np.ndarray) -> np.ndarray:
        lookup_keys = fragment_rows << 32 | fragment_hashes.astype(np.uint32)
        return sorted_keys[np.searchsorted(sorted_keys, lookup_keys)] == lookup_keys

    return is_shared


def _hash_occurrences(
    batch: pa.RecordBatch, hasher: Hasher, n_shards: int
) -> np.ndarray:
    """Return one record per distinct (key, hash) pair in the batch."""
    keys = allocate_keyed_records(
        batch["key"], np.arange(len(batch)), np.dtype(KEY_FIELDS)
    )
    batch = batch.take(np.unique(keys, return_index=True)[1])
    record_chunks = []
    for chunk_slice in chunk_slices(batch["text"]):
        rows, hashes = distinct_per_row(*hasher(batch["text"][chunk_slice]))
        records = allocate_keyed_records(
            batch["key"], rows + chunk_slice.start, _OCCURRENCE_DTYPE
        )
        records["home"] = (hashes >> 32) * n_shards >> 32
        records["fingerprint"] = hashes & 0xFFFFFFFF
        record_chunks.append(records)
    occurrences = np.concatenate(record_chunks)
    compacted = _compact_hashes(occurrences)
    order = np.argsort(compacted)
    occurrences["certain"][
        order[2:][compacted[order[2:]] == compacted[order[:-2]]]
    ] = True
    return occurrences


def _compact_hashes(occurrences: np.ndarray) -> np.ndarray:
    return occurrences["home"].astype(np.int64) << 32 | occurrences["fingerprint"]
