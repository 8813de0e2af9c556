"""Shuffle many small records as a few compressed blocks.

Each Spark row has tens of bytes of overhead. Operators that emit a record for every few words pack
the records for each shard into a single row, and Spark shuffles and groups those rows instead.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from compsmith.llm.arrays import run_start_mask, mix64

BLOCK_SCHEMA = "shard int, block binary"
KEY_FIELDS = [("id", "i8"), ("content", "i8")]


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose cost is not proportional to its input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(spark: SparkSession, n_records: float, records_per_shard: int) -> int:
    """Return the shard count for a target of ``records_per_shard``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_records / records_per_shard)
    )


def allocate_keyed_records(
    keys: pa.StructArray, rows: np.ndarray, layout: np.dtype
) -> np.ndarray:
    """Allocate zeroed records and fill their ``KEY_FIELDS`` from the given rows of ``keys``."""
    records = np.zeros(len(rows), layout)
    for name, _ in KEY_FIELDS:
        records[name] = keys.field(name).to_numpy()[rows]
    return records


def shard_by_key(records: np.ndarray, shards: int) -> np.ndarray:
    """Return each record's shard id, computed by hashing only its key."""
    return mix64(records["id"] ^ records["content"]) % shards


def collect_lists_by_key(
    records: np.ndarray, values: np.ndarray, column_name: str
) -> pa.RecordBatch:
    """Group records by ``key`` and collect their ``values`` into the list column ``column_name``."""
    order = np.lexsort((records["content"], records["id"]))
    group_starts = np.flatnonzero(
        run_start_mask(records["id"][order], records["content"][order])
    )
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    fields = [field for field, _ in KEY_FIELDS]
    keys = pa.StructArray.from_arrays(
        [records[field][order[group_starts]] for field in fields], fields
    )
    return pa.record_batch(
        {"key": keys, column_name: pa.ListArray.from_arrays(offsets, values[order])}
    )


def pack_blocks(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per non-empty shard, using a columnar layout."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(run_start_mask(shards[order]))
    fields = [
        np.split(records[name][order], shard_starts)[1:] for name in records.dtype.names
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(b"".join(map(np.ndarray.tobytes, columns)))
        for columns in zip(*fields)
    ]
    shard_ids = shards[order[shard_starts]].astype(np.int32)
    return pa.record_batch({"shard": shard_ids, "block": pa.array(blocks, pa.binary())})


def per_shard(
    blocks: DataFrame,
    shards: int,
    layout: np.dtype,
    work: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle the blocks and apply ``work`` to each shard's records, streamed block by block."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_blocks = (block.as_py() for batch in batches for block in batch["block"])
        yield from work(_unpack_block(block, layout) for block in packed_blocks)

    n_partitions = min(shards, task_count(blocks.sparkSession))
    return (
        blocks.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _unpack_block(block: bytes, layout: np.dtype) -> np.ndarray:
    raw = zstandard.decompress(block)
    records = np.empty(len(raw) // layout.itemsize, layout)
    for name, (field_dtype, offset) in layout.fields.items():
        records[name] = np.frombuffer(
            raw, field_dtype, len(records), offset * len(records)
        )
    return records
