"""Helpers to read tables as streams and start queries that checkpoint to the lake."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from compsmith.folders import glob
from compsmith.sources.lake import Lake
from compsmith.sources.table import StorageMode, Table

_MAX_BATCH_BYTES = 64 * 2**30


def read_stream(
    source: Lake, table: Table, max_batch_bytes: int = _MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files in a table's directory or export, using the declared schema.

    For a snapshot table, the stream includes every version that jobs publish, with the version
    number in ``revision``; unversioned files have revision 0. A backlog is processed in
    micro-batches of about ``max_batch_bytes``.
    """
    if not glob(source.spark, str(source.root)):
        raise FileNotFoundError(f"No folder {source.root} to stream from.")
    path_glob = posixpath.join(source.root, f"{{{table.name},{table.name}.parquet}}")
    # By default, Spark ignores files that are over a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": max_batch_bytes}
    reader = source.spark.readStream.schema(table.schema).options(**options)
    if table.storage is not StorageMode.SNAPSHOT:
        return reader.parquet(path_glob)
    version = regexp_extract("_metadata.file_path", r"/version=([0-9]+)/[^/]*\z", 1)
    # Prepend a zero so that the cast succeeds for unversioned rows; failed casts are very slow.
    revision = zeroifnull(concat(lit("0"), version).try_cast("bigint"))
    return reader.parquet(path_glob, recursiveFileLookup=True).withColumn(
        "revision", revision
    )


def start(
    writer: DataStreamWriter, lake: Lake, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Start the streaming query that maintains ``table``.

    The query polls for new input every ``trigger_interval``, such as ``"1 minute"``. Without an
    interval, it processes all available input and then stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_path = posixpath.join(lake.root, "checkpoints", table.name)
    return writer.option("checkpointLocation", checkpoint_path).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
