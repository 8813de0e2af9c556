"""Deduplicate lines across documents, keeping them in the earliest document.

Two Bloom filters track the hashes of lines seen in at least one and at least two documents. Only
candidate lines that match the second filter are shuffled, to compare them exactly and find the
first document that contains them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from compsmith.llm.arrays import (
    chunk_batches,
    distinct_per_row,
    expand_runs,
    hash_ranges,
    mix64,
    text_bytes,
)
from compsmith.llm.bloom import (
    MAX_FILTER_BYTES,
    OccurrenceFilters,
    broadcast_filter,
    filter_size_bytes,
)
from compsmith.llm.keyed import KEY_TYPE, KeyedTable
from compsmith.llm.repeats import (
    find_shared_hashes,
    make_shared_hash_predicate,
    with_shared_hashes,
)
from compsmith.llm.words import WHITESPACE
from compsmith.scratch import materialize

# This size gives a false positive rate of about 1 in 200.
_FILTER_BYTES_PER_LINE = 2
_TEXT_BYTES_PER_COMPARISON = 2**23


def drop_repeated_lines(
    documents: DataFrame,
    *,
    min_length: int = 10,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id.

    Lines are split on ``\\n`` and normalized for comparison by trimming whitespace and lowercasing
    A-Z. Lines shorter than ``min_length`` code points after normalization are always kept, as are
    repeats within the first document that contains the line. Adds ``n_lines`` (the count before
    deduplication) and ``dropped_lines`` (zero-based line numbers).

    Filter size grows with the number of lines. The seen-twice filter is broadcast if it fits in
    ``max_filter_bytes``. Larger filters are sharded, and line fingerprints are shuffled to the
    shards instead.

    A null or empty text counts as one empty line and is left unchanged. Long texts are never
    truncated. Rows with the same id, such as duplicate rows, are not deduplicated against each
    other. See ``keyed`` for the handling of null ids, empty tables and column name collisions.
    """
    table = KeyedTable(documents, id_column, text=text_column)
    lines = split(coalesce("text", lit("")), "\n")
    total_lines = table.rows.agg(F.sum(size(lines))).first()[0] or 0
    candidates = _find_candidate_lines(
        table.rows.select("key", "text"), min_length, total_lines, max_filter_bytes
    )

    annotated = table.rows.join(
        materialize(_find_duplicate_lines(candidates)), "key", "left"
    ).withColumns({"lines": lines, "dropped": coalesce("dropped", array())})
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(kept_line_numbers, lambda i: col("lines")[i]), "\n"
    )
    text = when(size("dropped") > 0, deduplicated_text).otherwise(col("text"))
    return table.restore(
        annotated.withColumn("text", text),
        n_lines=size("lines").cast("bigint"),
        dropped_lines=sort_array("dropped"),
    )


def _find_candidate_lines(
    texts: DataFrame, min_length: int, total_lines: int, max_filter_bytes: int
) -> DataFrame:
    """Return ``key``, ``number`` and normalized ``line`` for lines in the seen-twice filter."""

    def hash_lines(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, _, _, hashes = _extract_long_lines(chunk, min_length)
        return distinct_per_row(rows, hashes)

    filter_bytes = filter_size_bytes(total_lines, _FILTER_BYTES_PER_LINE)
    if filter_bytes <= max_filter_bytes:
        seen_twice_filter = broadcast_filter(
            texts, lambda chunk: hash_lines(chunk)[1], filter_bytes, "twice"
        )
    else:
        seen_twice_filter = None
        texts = with_shared_hashes(
            texts,
            find_shared_hashes(texts, hash_lines, total_lines, _find_repeated_in_shard),
        )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _TEXT_BYTES_PER_COMPARISON):
            rows, line_numbers, lines, hashes = _extract_long_lines(
                batch["text"], min_length
            )
            if seen_twice_filter:
                is_candidate = seen_twice_filter.value.holds(hashes)
            else:
                is_candidate = make_shared_hash_predicate(batch["hashes"])(rows, hashes)
            keys = batch["key"].take(rows[is_candidate])
            yield _deduplicate_locally(
                keys, line_numbers[is_candidate], lines.filter(is_candidate)
            )

    return texts.mapInArrow(
        extract_candidates, f"key {KEY_TYPE}, number int, line string"
    )


def _extract_long_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, line number, normalized text and hash of lines meeting ``min_length``."""
    line_lists = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    rows, line_numbers = expand_runs(line_lists.value_lengths().to_numpy())
    lines = pc.ascii_trim(line_lists.flatten(), WHITESPACE)
    is_long = pc.utf8_length(lines).to_numpy() >= min_length
    lines = lines.filter(is_long)
    data, offsets = text_bytes(lines)
    return (
        rows[is_long],
        line_numbers[is_long],
        lines,
        hash_ranges(data, offsets[:-1], offsets[1:]),
    )


def _find_repeated_in_shard(blocks: list[np.ndarray]) -> np.ndarray:
    """Build both filters for one shard and probe the seen-twice filter with each fingerprint."""
    filters = OccurrenceFilters(
        filter_size_bytes(sum(map(len, blocks)), _FILTER_BYTES_PER_LINE)
    )
    hashes = [mix64(block["fingerprint"]) for block in blocks]
    for block_hashes in hashes:
        filters.see(block_hashes)
    return filters.twice.holds(np.concatenate(hashes))


def _deduplicate_locally(
    keys: pa.StructArray, line_numbers: np.ndarray, lines: pa.Array
) -> pa.RecordBatch:
    """Return candidate rows, with ``line`` set to null if a smaller id in the chunk contains it."""
    ids = keys.field("id").to_numpy()
    codes = lines.dictionary_encode().indices.to_numpy()
    first_ids = np.full(len(lines), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, codes, ids)
    unresolved_lines = pc.if_else(ids == first_ids[codes], lines, None)
    return pa.record_batch(
        {"key": keys, "number": line_numbers.astype(np.int32), "line": unresolved_lines}
    )


def _find_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return, per ``key``, the numbers of lines that also appear under a smaller id.

    However frequent a line is, only its first documents in each chunk are compared by content.
    """
    is_known_duplicate = col("line").isNull()
    line_window = Window.partitionBy("line", when(is_known_duplicate, col("key")))
    return (
        candidates.withColumn("first_id", F.min("key.id").over(line_window))
        .filter(is_known_duplicate | (col("key.id") > col("first_id")))
        .groupBy("key")
        .agg(collect_set("number").alias("dropped"))
    )
