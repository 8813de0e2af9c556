"""Read raw JSON documents from the date-partitioned folders defined in the source registry."""

import errno
import math
from collections.abc import Iterator, Sequence
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    size,
    split,
    substr,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from compsmith.domain import BRACKET_LAYOUT, YEARLY_LAYOUT
from compsmith.folders import glob_exists, qualify_path
from compsmith.operators.joins import with_key_count
from compsmith.operators.rows import literal_rows
from compsmith.scratch import materialize
from compsmith.sources.tables import DELIVERIES

_FILES_PER_TASK = 10_000
_BATCH_BYTES = 2**23
_FILE_COLUMNS = {"path": "string", "modificationTime": "timestamp", "content": "binary"}


def resolve_file_locations(sources_df: DataFrame) -> DataFrame:
    """Return each source's ``target_path`` and ``file_name``, with a ``bad_path`` flag.

    The file name is the last segment of the source URL. A path is flagged if another source shares
    it, or if any segment is null, empty, ``.`` or ``..``, which could escape the root folder.
    """
    base_url = regexp_extract("source_url", r"\A[^?#]*", 0)
    locations_df = sources_df.select(
        "source_name",
        "target_path",
        substring_index(base_url, "/", -1).alias("file_name"),
    )
    path = concat("target_path", lit("/"), "file_name")
    is_bad_path = (
        path.isNull() | path.rlike(r"(\A|/)\.{0,2}(/|\z)") | (col("claims") > 1)
    )
    counted_df = with_key_count(locations_df, ["target_path", "file_name"], "claims")
    return counted_df.withColumn("bad_path", is_bad_path).drop("claims")


def file_path() -> Column:
    """Build the root-relative path for a ``resolve_file_locations`` row and ``ingestion_date``."""
    date_str = col("ingestion_date").cast("string")
    return concat(
        "target_path", lit("/ingestion_date="), date_str, lit("/"), "file_name"
    )


def cross_join_dates(locations_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Repeat each row once per distinct date, adding the date as ``ingestion_date``."""
    exploded_dates = explode(lit(sorted(set(dates))).cast("array<date>"))
    return locations_df.withColumn("ingestion_date", exploded_dates)


def read_json_folders(
    sources_df: DataFrame,
    root: str,
    dates: Sequence[date] | None = None,
    layouts_df: DataFrame | None = None,
) -> DataFrame:
    """Read ``<root>/<target_path>/ingestion_date=YYYY-MM-DD/<file_name>`` as deliveries.

    ``layouts_df`` maps each ``source_name`` to its ``source_file``, per ``ingestion_date`` if that
    column is present. If it is omitted, sources whose names end in ``by_year`` or ``by-year`` use
    the yearly layout and all others use the bracket layout. Payloads are not parsed here. Sources
    flagged as ``bad_path`` are skipped, and empty files are treated as missing.

    When ``dates`` is given, all paths are known, so tasks open the files without a directory
    listing. Otherwise, or if Arrow cannot access ``root``, Spark lists the folders. Listing is much
    slower for large numbers of files and ignores names that start with ``_`` or ``.``.
    """
    root = qualify_path(sources_df.sparkSession, root)
    locations_df = materialize(
        resolve_file_locations(sources_df).filter(~col("bad_path"))
    )
    if dates and _is_arrow_directory(root):
        parallelism = sources_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, math.ceil(locations_df.count() * len(dates) / _FILES_PER_TASK)
        )
        expected_df = _with_layout(cross_join_dates(locations_df, dates), layouts_df)
        files_df = _read_files_by_path(
            expected_df.repartition(num_tasks, "source_name", "ingestion_date"), root
        )
    else:
        files_df = _with_layout(
            _read_files_by_listing(locations_df, root, dates), layouts_df
        )
    delivery_columns = {
        "file_id": xxhash64("path", "modificationTime"),
        "landed_at": col("modificationTime"),
        "payload": col("content"),
    }
    return DELIVERIES.conform(files_df.withColumns(delivery_columns))


def _with_layout(df: DataFrame, layouts_df: DataFrame | None) -> DataFrame:
    if layouts_df is None:
        is_yearly = col("source_name").rlike(r"by[-_]year\z")
        layout = when(is_yearly, YEARLY_LAYOUT).otherwise(BRACKET_LAYOUT)
        return df.withColumn("source_file", layout)
    join_keys = [
        name for name in ("source_name", "ingestion_date") if name in layouts_df.columns
    ]
    return df.join(
        materialize(layouts_df.select(*join_keys, "source_file")), join_keys, "left"
    )


def _as_uri(location: str) -> str:
    return quote(location, safe="/:@")


def _is_arrow_directory(location: str) -> bool:
    try:
        file_system, folder = fs.FileSystem.from_uri(_as_uri(location))
        return file_system.get_file_info(folder).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _read_files_by_path(expected_df: DataFrame, root: str) -> DataFrame:
    """Read the expected paths on executors into ``_FILE_COLUMNS``; skip missing or empty files."""
    uri = _as_uri(root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> tuple[int | None, bytes | None]:
            try:
                if (
                    "\0" not in path
                    and (info := file_system.get_file_info(path)).is_file
                ):
                    with file_system.open_input_file(path) as file:
                        return info.mtime_ns // 10**6, file.read()
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
            return None, None

        for batch in batches:
            mtimes, contents, buffered_bytes = [], [], 0
            for end, relative_path in enumerate(batch["relative"].to_pylist(), 1):
                mtime_ms, content = read_file(f"{folder}/{relative_path}")
                mtimes.append(mtime_ms)
                contents.append(content)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    chunk = batch[end - len(mtimes) : end]
                    chunk = chunk.append_column(
                        "modified", pa.array(mtimes, pa.int64())
                    )
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    mtimes, contents, buffered_bytes = [], [], 0

    key_columns = ["source_name", "source_file", "ingestion_date"]
    paths_df = expected_df.select(*key_columns, file_path().alias("relative"))
    schema_fields = [
        *map(" ".join, paths_df.dtypes),
        "modified bigint",
        "content binary",
    ]
    files_df = paths_df.mapInArrow(read_batches, ", ".join(schema_fields)).filter(
        length("content") > 0
    )
    path = concat(lit(f"{root}/"), "relative")
    return files_df.select(
        *key_columns, path, timestamp_millis("modified"), "content"
    ).toDF(*key_columns, *_FILE_COLUMNS)


def _read_files_by_listing(
    locations_df: DataFrame, root: str, dates: Sequence[date] | None
) -> DataFrame:
    """Read source files via Spark's file listing, with ``ingestion_date`` and ``_FILE_COLUMNS``."""
    spark = locations_df.sparkSession
    depths = locations_df.select(size(split("target_path", "/"))).distinct().collect()
    date_glob = "*" if dates is None else f"{{{','.join(map(str, dates))}}}"
    patterns = [
        f"{root}{'/*' * depth}/ingestion_date={date_glob}" for (depth,) in depths
    ]
    if not (
        patterns := [pattern for pattern in patterns if glob_exists(spark, pattern)]
    ):
        return literal_rows(
            spark, {"source_name": "string", "ingestion_date": "date", **_FILE_COLUMNS}
        )

    relative_path = substr("path", lit(len(root) + 2))
    target_path, date_str, file_name = (
        regexp_extract(
            relative_path, r"(?s)\A(.*)/ingestion_date=([0-9-]{10})/([^/]*)\z", group
        )
        for group in (1, 2, 3)
    )
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(patterns)
    )
    files_df = raw_df.select(
        target_path.alias("target_path"),
        file_name.alias("file_name"),
        date_str.try_cast("date").alias("ingestion_date"),
        *_FILE_COLUMNS,
    )
    return files_df.dropna(subset="ingestion_date").join(
        locations_df, ["target_path", "file_name"]
    )
