"""Detection of benchmark passages in training documents, tolerating a few word substitutions.

Every window of words is hashed with several fixed masks (*spaced seeds*), each of which ignores
some positions. Benchmark and training windows are joined on these hashes, and each candidate match
is then verified word by word. A Bloom filter of the benchmark's seeds prunes nearly all training
windows before the join.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from compsmith.llm.arrays import chunk_batches, mix64, make_text_udf
from compsmith.llm.bloom import (
    MAX_FILTER_BYTES,
    broadcast_filter,
    filter_size_bytes,
    might_contain_key,
)
from compsmith.llm.keyed import KEY_TYPE, KeyedTable, id_from_key
from compsmith.llm.words import Words, split_normalized_words
from compsmith.scratch import materialize, materialized

# Keeps the filter sparse, for a false positive rate of about one in a million.
_FILTER_BYTES_PER_SEED = 64
_WINDOWS_SCHEMA = f"key {KEY_TYPE}, start bigint, seed bigint, words array<string>"


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    substitutions: int = 2,
    min_item_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a benchmark item.

    Up to ``substitutions`` words may differ. Matching ignores case and ASCII punctuation. An item
    shorter than the window must match in full, with one fewer substitution allowed per missing
    word. Items shorter than ``min_item_words`` are ignored because they could match by chance.
    Adds ``contaminated``, ``overlaps`` (merged word ranges with zero-based ``start`` and exclusive
    ``end``) and ``item_ids`` (every item containing any of the matched benchmark windows).

    Null and empty texts on either side never match, and an empty benchmark flags nothing. Texts
    are never truncated. Duplicate rows get identical results. See ``keyed`` for how null IDs,
    empty tables and column name collisions are handled.
    """
    if not (0 <= substitutions <= window - 2 and 1 <= min_item_words <= window):
        raise ValueError(
            "A window must hold two unchanged words, and at least min_item_words."
        )
    table = KeyedTable(documents, id_column, text=text_column)
    items_df = KeyedTable(benchmark, item_id_column, text=item_text_column).rows.select(
        "key", "text"
    )

    word_count = make_text_udf(_word_counts, "bigint")("text")
    word_totals_df = (
        items_df.select(word_count.alias("words"))
        .groupBy(least("words", lit(window)))
        .sum()
    )
    words_by_length = {
        length: total
        for length, total in word_totals_df.collect()
        if length >= min_item_words
    }
    substitution_limits = {
        length: max(0, substitutions - (window - length)) for length in words_by_length
    }
    seed_count = sum(words_by_length.values()) * len(seed_masks(window, substitutions))

    def hash_item_seeds(texts: pa.Array) -> np.ndarray:
        seeds = _hash_seeds(
            split_normalized_words(texts), substitution_limits, whole_under=window
        )
        return np.concatenate(
            [np.empty(0, np.uint64), *(hashes for _, _, hashes in seeds)]
        )

    filter_size = min(
        filter_size_bytes(seed_count, _FILTER_BYTES_PER_SEED), MAX_FILTER_BYTES
    )
    seed_filter = broadcast_filter(items_df, hash_item_seeds, filter_size, "once")
    # Deduplicate windows shared by several items so that each is compared only once. The first
    # occurrence, ``origin``, identifies the window.
    item_windows_df = materialize(
        _candidate_windows(
            items_df, substitution_limits, seed_filter, whole_under=window
        )
        .groupBy(col("words").alias("item_words"))
        .agg(
            F.min(struct("key", "start")).alias("origin"),
            collect_set("seed").alias("seeds"),
            collect_set(id_from_key(col("key"))).alias("items"),
        )
    )
    item_seeds_df = item_windows_df.select(
        explode("seeds").alias("seed"), "item_words", "origin"
    )
    word_matches = F.filter(
        zip_with("words", "item_words", lambda a, b: a == b), lambda is_equal: is_equal
    )
    candidates_df = _candidate_windows(
        table.rows.select("key", "text"), substitution_limits, seed_filter
    ).join(materialize(item_seeds_df), "seed")
    verified_df = candidates_df.filter(
        (size("words") == size("item_words"))
        & (size(word_matches) >= least(size("words"), lit(window - substitutions)))
    )
    end = (col("start") + size("words")).alias("end")
    with materialized(
        verified_df.select("key", "start", end, "origin").distinct()
    ) as matches_df:
        matched_items_df = _matched_benchmark_items(matches_df, item_windows_df)
        overlaps_df = materialize(
            _merge_overlaps(matches_df).join(matched_items_df, "key", "left")
        )
    might_overlap = might_contain_key(overlaps_df)
    # Nearly all documents are clean, so they bypass the join to avoid a shuffle.
    joined_df = table.rows.filter(might_overlap).join(overlaps_df, "key", "left")
    return table.restore(
        joined_df.unionByName(
            table.rows.filter(~might_overlap), allowMissingColumns=True
        ),
        contaminated=col("overlaps").isNotNull(),
        overlaps=coalesce("overlaps", array()),
        item_ids=coalesce("item_ids", array()),
    )


def seed_masks(window: int, substitutions: int) -> list[list[int]]:
    """Return the positions each seed hashes, such that at least one seed avoids all substitutions.

    Positions are assigned round-robin to ``substitutions + 2`` groups, so at least two groups
    contain no substitution. Every pair of groups forms a mask.
    """
    num_groups = substitutions + 2
    pairs = combinations(range(num_groups), 2)
    return [
        [position for position in range(window) if position % num_groups in pair]
        for pair in pairs
    ]


def _hash_seeds(
    words: Words, substitution_limits: Mapping[int, int], whole_under: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, window start indices, seed hashes) for each window length and mask.

    A window shorter than ``whole_under`` words must span its entire text.
    """
    for length, substitutions in substitution_limits.items():
        starts = words.openings(length)
        if length < whole_under:
            starts = starts[np.bincount(words.rows)[words.rows[starts]] == length]
        num_windows = max(0, len(words.hashes) - length + 1)
        multipliers = mix64(np.arange(length) + (length << 32)) | 1
        terms = [
            words.hashes[i : i + num_windows] * multipliers[i] for i in range(length)
        ]
        for mask in seed_masks(length, substitutions):
            yield length, starts, sum(terms[position] for position in mask)[starts]


def _candidate_windows(
    texts: DataFrame,
    substitution_limits: Mapping[int, int],
    seed_filter: Broadcast,
    whole_under: int = 0,
) -> DataFrame:
    """Return one row per (window, seed) pair whose seed passes ``seed_filter``."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = split_normalized_words(batch["text"])
            candidates = list(probe_seeds(batch["key"], words))
            if candidates:
                yield pa.concat_batches(candidates)

    def probe_seeds(keys: pa.Array, words: Words) -> Iterator[pa.RecordBatch]:
        for length, starts, seeds in _hash_seeds(
            words, substitution_limits, whole_under
        ):
            hit_indices = np.flatnonzero(seed_filter.value.holds(seeds))
            hit_starts = starts[hit_indices]
            rows = words.rows[hit_starts]
            window_words = words.spelled(
                (hit_starts[:, None] + np.arange(length)).ravel()
            )
            offsets = np.arange(len(hit_indices) + 1, dtype=np.int32) * length
            yield pa.record_batch(
                {
                    "key": keys.take(rows),
                    "start": hit_starts - np.searchsorted(words.rows, rows),
                    "seed": seeds[hit_indices].view(np.int64),
                    "words": pa.ListArray.from_arrays(offsets, window_words),
                }
            )

    return texts.mapInArrow(find_candidates, _WINDOWS_SCHEMA)


def _merge_overlaps(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent verified windows into ranges."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        matches_df.select("key", "start", "end")
        .distinct()
        .withColumn("opening", range_start)
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("key", col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("overlaps"))
    )


def _matched_benchmark_items(
    matches_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Collect, per document, the IDs of all benchmark items that contain a matched window."""
    return (
        matches_df.select("key", "origin")
        .distinct()
        .join(item_windows_df.select("origin", "items"), "origin")
        .select("key", explode("items").alias("item"))
        .groupBy("key")
        .agg(sort_array(collect_set("item")).alias("item_ids"))
    )


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.bincount(split_normalized_words(texts).rows, minlength=len(texts))
    )
