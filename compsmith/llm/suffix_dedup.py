"""Exact substring deduplication across documents, using a distributed suffix sort.

Suffixes are shuffled in *segments* that share an *anchor*; see ``segments``.

1. Segments whose anchor occurs in no other document cannot be duplicates and are not shuffled.
2. Sampled splitters range-partition the rest by the suffix starting at the anchor. Ties are broken
   by document, so a passage that occurs in most documents is spread out and does not cause skew.
3. Each bucket sorts its segments with multikey quicksort, then the individual suffixes of segments
   that share an anchor but differ. Among equal neighbours, only the smallest id is kept.
4. The remaining suffixes at bucket boundaries are compared across buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from compsmith.llm.arrays import (
    run_start_mask,
    chunk_batches,
    expand_runs,
    mix64,
    reduce_over_runs,
)
from compsmith.llm.keyed import KEY_TYPE, KeyedTable, make_key
from compsmith.llm.multikey import bytes_to_symbols, multikey_quicksort
from compsmith.llm.repeats import (
    find_shared_hashes,
    make_shared_hash_predicate,
    with_shared_hashes,
)
from compsmith.llm.segments import SegmentShape
from compsmith.llm.shards import (
    BLOCK_SCHEMA,
    collect_lists_by_key,
    shard_by_key,
    pack_blocks,
    per_shard,
    shard_count,
)

_MAX_BUCKETS = 2**20
_SAMPLES_PER_BUCKET = 64
_TEXT_BYTES_PER_BLOCK = 2**22
_SEGMENTS_PER_SORT = 2**14


def drop_repeated_passages(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    bucket_size: int = 2**19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal removed ranges as ``start`` and exclusive ``end`` UTF-8 byte
    offsets, and ``kept_bytes``, the remaining bytes; a span may split a multi-byte character.
    Matches are found in the original input, may overlap and never cross documents. Buckets are
    sized for at most ``bucket_size`` segments, regardless of how much of the corpus is duplicated.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are never truncated. Rows with the same id, such as duplicate rows, are not deduplicated against
    each other. See ``keyed`` for null ids, empty tables and column name conflicts.
    """
    if not 1 <= min_bytes <= 500:
        raise ValueError("min_bytes must be from 1 to 500.")
    table = KeyedTable(documents, id_column, text=text_column)
    shape = SegmentShape(min_bytes)
    df = table.rows
    num_rows, num_ids, total_bytes = df.agg(
        count("*"), count_distinct("key.id"), F.sum(octet_length("text"))
    ).first()
    if num_ids == num_rows:
        # Unique ids already identify the rows, and a constant compresses away in the shuffles.
        df = df.withColumn("key", make_key(col("id"), lit(0)))

    est_segments = (total_bytes or 0) * 2 / (shape.reach + 2)
    num_buckets = min(
        shard_count(df.sparkSession, est_segments, bucket_size), _MAX_BUCKETS
    )
    splitters = _sample_splitters(df, shape, num_buckets, num_rows, est_segments)
    candidates = with_shared_hashes(
        df, find_shared_hashes(df, shape.hashed_anchors, est_segments)
    )
    spans = _find_repeated_spans(
        _partition_segments(candidates, shape, splitters), len(splitters) + 1, shape
    )

    remove_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    deduped = df.join(spans, "key", "left").withColumn(
        "cut", remove_udf("text", "spans")
    )
    return table.restore(
        deduped, removed_spans=col("cut.spans"), kept_bytes=col("cut.kept")
    )


def _sample_splitters(
    df: DataFrame,
    shape: SegmentShape,
    num_buckets: int,
    documents: int,
    est_segments: float,
) -> np.ndarray:
    """Pick evenly spaced sort keys from a sorted sample of segments, roughly one per bucket."""
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    document_fraction = min(1.0, sample_size / max(documents, 1))
    segment_fraction = sample_size / max(est_segments * document_fraction, 1)

    def sample_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in chunk_batches(batches):
            for chunk in shape.stretches(batch["text"]):
                mask = rng.random(len(chunk.rows)) < segment_fraction
                ranks = shape.ranks(shape.records(batch["key"], chunk, mask))
                yield pa.record_batch({"rank": pa.array(ranks.tolist(), pa.binary())})

    sample = (
        df.select("key", "text")
        .sample(document_fraction, 0)
        .mapInArrow(sample_ranks, "rank binary")
    )
    # The sort scans its input twice; the extra shuffle avoids reading the texts a second time.
    ordered = sample.repartition("rank").orderBy("rank")
    numbered = ordered.withColumn("number", monotonically_increasing_id())
    quantiles = numbered.filter(col("number") % _SAMPLES_PER_BUCKET == 0).collect()
    return np.unique(
        np.array([bytes(row.rank) for row in quantiles], f"S{shape.anchor + 8}")
    )[1:]


def _partition_segments(
    candidates: DataFrame, shape: SegmentShape, splitters: np.ndarray
) -> DataFrame:
    """Range-partition the segments with a shared anchor into ``BLOCK_SCHEMA`` blocks by bucket."""
    splitters_bc = candidates.sparkSession.sparkContext.broadcast(splitters)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _TEXT_BYTES_PER_BLOCK):
            is_shared, buffer = make_shared_hash_predicate(batch["hashes"]), []
            for chunk in shape.stretches(batch["text"]):
                mask = is_shared(chunk.rows, chunk.hashes)
                buffer.append(shape.records(batch["key"], chunk, mask))
                if sum(part.nbytes for part in buffer) > 8 * _TEXT_BYTES_PER_BLOCK:
                    yield pack_by_bucket(buffer)
                    buffer = []
            if buffer:
                yield pack_by_bucket(buffer)

    def pack_by_bucket(parts: list[np.ndarray]) -> pa.RecordBatch:
        segments = np.concatenate(parts)
        return pack_blocks(
            segments, np.searchsorted(splitters_bc.value, shape.ranks(segments))
        )

    return candidates.mapInArrow(emit_blocks, BLOCK_SCHEMA)


def _find_repeated_spans(
    blocks: DataFrame, num_buckets: int, shape: SegmentShape
) -> DataFrame:
    """Return the ``spans`` to remove per ``key``: start in the high 32 bits, length in the low.

    Confirmed duplicates are partitioned by document key. Unresolved (``open``) suffixes are
    partitioned by content hash, so equal suffixes from different buckets are co-located.
    """

    def match_within_bucket(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        matches = np.concatenate(list(_sort_bucket(np.concatenate(list(parts)), shape)))
        shard_ids = shard_by_key(matches, num_buckets)
        is_unresolved = matches["open"]
        content_hashes = mix64(bytes_to_symbols(matches["window"][is_unresolved])).sum(
            axis=1
        )
        shard_ids[is_unresolved] = content_hashes % num_buckets
        yield pack_blocks(matches, shard_ids)

    def match_across_buckets(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        matches = np.concatenate(list(parts))
        is_duplicate = ~matches["open"]
        unresolved = matches[matches["open"]]
        is_duplicate[matches["open"]] = _has_earlier_duplicate(
            unresolved["window"], unresolved["id"]
        )
        spans = matches["start"].astype(np.int64) << 32 | matches["length"]
        yield collect_lists_by_key(matches[is_duplicate], spans[is_duplicate], "spans")

    match_blocks = per_shard(
        blocks, num_buckets, shape.layout, match_within_bucket, BLOCK_SCHEMA
    )
    schema = f"key {KEY_TYPE}, spans array<bigint>"
    spans_df = per_shard(
        match_blocks, num_buckets, shape.finding_layout, match_across_buckets, schema
    )
    return spans_df.groupBy("key").agg(flatten(collect_list("spans")).alias("spans"))


def _sort_bucket(segments: np.ndarray, shape: SegmentShape) -> Iterator[np.ndarray]:
    """Sort a bucket and yield its duplicate suffixes and its unresolved boundary suffixes."""
    anchors = bytes_to_symbols(shape.anchor_bytes(segments))
    before, _, after = np.hsplit(segments["context"], [shape.reach, shape.window])
    tiebreakers = bytes_to_symbols(
        np.column_stack((after, before, segments["first"], segments["last"]))
    )
    order, lcp = multikey_quicksort(np.hstack((anchors, tiebreakers)))

    ids = segments["id"][order]
    is_duplicate = ids > reduce_over_runs(
        np.minimum, ids, lcp < anchors.shape[1] + tiebreakers.shape[1]
    )
    duplicates = segments[np.sort(order[is_duplicate])]
    yield shape.findings(duplicates, duplicates["first"], duplicates["last"])

    runs = np.cumsum(lcp < anchors.shape[1])[~is_duplicate]
    ids = ids[~is_duplicate]
    run_starts = run_start_mask(runs)
    has_multiple_ids = reduce_over_runs(np.minimum, ids, run_starts) < reduce_over_runs(
        np.maximum, ids, run_starts
    )
    needs_suffix_sort = has_multiple_ids | (runs == runs[0]) | (runs == runs[-1])
    remaining = order[~is_duplicate][needs_suffix_sort]
    runs = runs[needs_suffix_sort]
    for start in range(0, len(runs), _SEGMENTS_PER_SORT):
        chunk = slice(start, start + _SEGMENTS_PER_SORT)
        yield from _sort_suffixes(segments[remaining[chunk]], runs[chunk], shape)


def _sort_suffixes(
    segments: np.ndarray, runs: np.ndarray, shape: SegmentShape
) -> Iterator[np.ndarray]:
    """Compare all suffixes of the segments; ``runs`` gives their ascending anchor group ids."""
    segment_idx, offsets = expand_runs(
        segments["last"].astype(np.int64) - segments["first"] + 1
    )
    offsets += segments["first"][segment_idx]
    windows = sliding_window_view(segments["context"], shape.window, axis=1)[
        segment_idx, offsets
    ]
    is_duplicate = _has_earlier_duplicate(windows, segments["id"][segment_idx])

    # A segment's windows overlap, so its duplicate windows form a single span.
    first_idx = np.flatnonzero(run_start_mask(segment_idx[is_duplicate]))
    last_offsets = np.maximum.reduceat(offsets[is_duplicate], first_idx)
    yield shape.findings(
        segments[segment_idx[is_duplicate][first_idx]],
        offsets[is_duplicate][first_idx],
        last_offsets,
    )

    at_boundary = ~is_duplicate & np.isin(runs, (runs[0], runs[-1]))[segment_idx]
    unresolved = shape.findings(
        segments[segment_idx[at_boundary]], offsets[at_boundary], offsets[at_boundary]
    )
    unresolved["open"], unresolved["window"] = True, windows[at_boundary]
    yield unresolved


def _has_earlier_duplicate(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur with a smaller id."""
    symbols = bytes_to_symbols(windows)
    order, lcp = multikey_quicksort(symbols)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids[order] > reduce_over_runs(
        np.minimum, ids[order], lcp < symbols.shape[1]
    )
    return is_duplicate


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from its bytes."""
    merged_spans, kept_bytes = [], []
    for text, spans in zip(texts.cast(pa.binary()).fill_null(b""), span_lists):
        data, starts, ends = text.as_py(), [], []
        if spans.is_valid:
            starts, lengths = np.divmod(np.sort(spans.values.to_numpy()), 2**32)
            max_ends = np.maximum.accumulate(starts + lengths)
            has_gap = starts[1:] > max_ends[:-1]
            starts = starts[np.append(True, has_gap)].tolist()
            ends = max_ends[np.append(has_gap, True)].tolist()
        merged_spans.append(list(zip(starts, ends)))
        kept_bytes.append(
            b"".join(data[end:start] for end, start in zip([0, *ends], [*starts, None]))
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    columns = [
        pa.array(merged_spans, pa.list_(span_type)),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
