"""Toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Features are a text's hashed unigrams, bigrams and skip-grams. Word stems are also included, so the
model generalises to inflections of an insult that are absent from the training data. Each feature
has its own learning rate, and L1 regularisation keeps nearly all weights at exactly zero, so the
model is small enough to broadcast.
"""

import math
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from compsmith.llm import vocabulary
from compsmith.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    run_start_mask,
    chunk_batches,
    chunk_slices,
    distinct_per_row,
    sliding_uint64,
    mix64,
    sigmoid,
    make_text_udf,
)
from compsmith.llm.bloom import BloomFilter, filter_size_bytes
from compsmith.llm.keyed import KeyedTable
from compsmith.llm.shards import BLOCK_SCHEMA, pack_blocks, per_shard
from compsmith.llm.shipping import broadcast_with_code
from compsmith.llm.words import split_normalized_words
from compsmith.scratch import materialized

_MAX_SKIPPED_WORDS = 2
# Truncating words to fixed lengths gives language-independent stemming.
_STEM_BYTES = (4, 6, 8)
_PIECES_PER_SHARD = 16
# The feature counts are larger than the texts, so each pass shuffles only a subset of the counts.
_COUNTING_PASSES = 2
# Per feature: whether it occurs more than once, and its document frequency in each class.
_TALLY = np.dtype([("feature", "u8"), ("again", "?"), ("clean", "u4"), ("toxic", "u4")])
# Shuffle counts as byte planes for compression: sorted hashes and small counts share high bytes.
_TALLY_BYTES = np.dtype([(f"byte{i}", "u1") for i in range(_TALLY.itemsize)])
_RANGE = {"piece": "bigint", "heads": "binary", "tails": "binary", "holders": "binary"}
_EXAMPLE = np.dtype([("draw", "i8"), ("label", "?"), ("start", "i8"), ("length", "i8")])


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + gradient norm)``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: "np.ndarray | _Ratios",
    ) -> np.ndarray:
        """Return fitted weights. Each example lists distinct indices into ``feature_values``."""
        z, n = np.zeros((2, len(feature_values)))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices = examples[i]
                n_old, x = n[indices], feature_values[indices]
                weights = self._weights(z[indices], n_old)
                gradient = (sigmoid(weights @ x) - labels[i]) * x
                n[indices] = n_new = n_old + gradient**2
                z[indices] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        nonzero = np.append(np.flatnonzero(z > self.l1), np.flatnonzero(z < -self.l1))
        weights = self._weights(z[nonzero], n[nonzero])
        del z, n
        dense_weights = np.zeros(len(feature_values))
        dense_weights[nonzero] = weights
        return dense_weights

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    learner: FtrlParams = FtrlParams(),
    max_examples: int = 200_000,
    max_weights: int = 100_000,
    shard_bytes: int = 12_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the labelled documents, where 1 is toxic and 0 is clean.

    At most ``max_examples`` labelled ids are sampled by hash and broadcast. Features are counted
    over all their texts in chunks of ``shard_bytes``, which does not affect the model. A single
    task then trains on all examples, so that evidence for rare words accumulates. It spills the
    examples to a temporary file and needs about 20 bytes of memory per recurring feature. The
    materialised texts and the broadcast vocabulary are released before training starts. The model
    keeps the ``max_weights`` weights of largest magnitude.

    Null and empty texts are examples with no features, and long texts are never truncated. Null ids
    and null labels are ignored, and an id with conflicting labels is treated as toxic. If there are
    no labelled documents, the model scores every text 0.
    """
    valid_labels = KeyedTable(labels, id_column, label=label_column).rows.dropna(
        subset=["id", "label"]
    )
    sample = (
        valid_labels.groupBy("id")
        .agg(F.max(col("label").cast("boolean")).alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = KeyedTable(documents, id_column, text=text_column).rows.join(
        broadcast(sample), "id"
    )

    sort_key = xxhash64("key").alias("draw")
    with ExitStack() as stack:
        with materialized(labelled.select(sort_key, "text", "label")) as examples:
            num_examples, total_bytes = examples.agg(
                count("*"), F.sum(octet_length("text"))
            ).first()
            num_shards = math.ceil((total_bytes or 1) / shard_bytes)
            recurring, doc_freq_blocks = _find_recurring_features(
                examples, num_shards, shard_bytes
            )
            encoded = stack.enter_context(_encode_examples(examples, recurring))
        doc_freqs_bc = documents.sparkSession.sparkContext.broadcast(doc_freq_blocks)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with tempfile.TemporaryFile() as file:
                yield _fit_weights(
                    _EncodedExamples(batches, file),
                    _LogCountRatios(doc_freqs_bc.value),
                    learner,
                )

        # Sort the bias first, and break ties between weights by signed feature hash.
        feature_idx = col("place")
        is_feature = feature_idx != vocabulary.size(recurring)
        (first_negative,), _ = vocabulary.find(recurring, np.array([2**63], np.uint64))
        weights = (
            encoded.coalesce(1)
            .mapInArrow(train, "place bigint, weight double")
            .withColumn("weight", F.round("weight", 9))
            .orderBy(
                is_feature,
                F.abs("weight").desc(),
                feature_idx < int(first_negative),
                feature_idx,
            )
            .limit(max_weights + 1)
            .toArrow()
        )
        doc_freqs_bc.destroy()
    features = vocabulary.hashes_at(recurring, weights["place"].to_numpy()[1:])
    coefficients = weights["weight"].to_numpy()
    order = np.argsort(features)
    bias = float(coefficients[0]) if num_examples else -math.inf
    return ToxicityModel(features[order], coefficients[1:][order], bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, based only on that row's full text.

    Null and empty texts are scored from the bias alone, and duplicate rows get the same score. See
    ``keyed`` for null ids, empty tables and column name conflicts.
    """
    model_bc = broadcast_with_code(
        documents.sparkSession, (model, _FeatureLookup(model.features))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        fitted_model, lookup = model_bc.value
        rows, indices = lookup.find(texts)
        weight_sums = np.bincount(rows, fitted_model.weights[indices], len(texts))
        return pa.array(sigmoid(weight_sums + fitted_model.bias))

    table = KeyedTable(documents, id_column, text=text_column)
    return table.restore(table.rows, score=make_text_udf(score_batch, "double")("text"))


def hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for the words, their stems, and word pairs at each distance."""
    words = split_normalized_words(texts)
    yield words.rows, words.hashes
    prefixes = sliding_uint64(words.data)[words.starts]
    for stem_bytes in _STEM_BYTES:
        long_enough = words.ends - words.starts >= stem_bytes
        yield words.rows[long_enough], mix64(
            prefixes[long_enough] & LOW_BYTE_MASKS[stem_bytes]
        )
    for distance in range(1, _MAX_SKIPPED_WORDS + 2):
        starts = words.openings(distance + 1)
        pair_hashes = (
            words.hashes[starts] * ODD_MULTIPLIER + words.hashes[starts + distance]
        )
        yield words.rows[starts], mix64(pair_hashes + distance)


class _FeatureLookup:
    """Looks up text features in a sorted array, using a Bloom filter to skip most searches."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = features
        self._likely = BloomFilter(filter_size_bytes(len(features), 32))
        self._likely.add(features)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, feature index) pairs for the known features in the texts."""
        rows, hashes = _feature_occurrences(texts)
        candidates = np.flatnonzero(self._likely.holds(hashes))
        candidates = candidates[np.argsort(rows[candidates], kind="stable")]
        indices = np.searchsorted(self._features[:-1], hashes[candidates])
        found = self._features[indices] == hashes[candidates]
        return distinct_per_row(rows[candidates[found]], indices[found])


class _EncodedExamples(Sequence):
    """``_encode_features`` output, spilled to ``file``, ordered by ``draw`` and read on demand."""

    def __init__(self, batches: Iterator[pa.RecordBatch], file: BinaryIO) -> None:
        entries = (
            (sort_key.as_py(), label.as_py(), file.tell(), file.write(encoded.as_py()))
            for batch in batches
            for sort_key, label, encoded in zip(
                batch["draw"], batch["label"], batch["held"]
            )
        )
        index = np.fromiter(entries, _EXAMPLE)
        self._file = file
        self._index = index[np.argsort(index["draw"])]
        self.labels = self._index["label"]

    def __len__(self) -> int:
        return len(self._index)

    def __getitem__(self, number: int) -> np.ndarray:
        *_, start, length = self._index.item(number)
        self._file.seek(start)
        return _delta_decode(self._file.read(length))


class _LogCountRatios:
    """The absolute log-count ratio of each feature (Wang and Manning, 2012), and 1 for the bias.

    This scaling stops common words from outweighing the few discriminative ones. Most features
    share the same few (clean, toxic) count pairs, so the pairs are dictionary-encoded.
    """

    def __init__(self, blocks: list[bytes]) -> None:
        def decompress_blocks() -> Iterator[np.ndarray]:
            return (
                np.frombuffer(zstandard.decompress(block), "u8") for block in blocks
            )

        def unpack_counts(pairs: np.ndarray) -> np.ndarray:
            return pairs.view("u4").reshape(-1, 2)

        totals = sum(
            (unpack_counts(pairs).sum(axis=0) for pairs in decompress_blocks()),
            np.zeros(2),
        )
        class_fractions = (totals + 1) / (totals.sum() + 2)
        distinct = np.unique(
            np.concatenate([np.empty(0, "u8"), *map(np.unique, decompress_blocks())])
        )
        log_clean, log_toxic = np.log(unpack_counts(distinct) / class_fractions + 2).T
        self._values = np.append(np.abs(log_toxic - log_clean), 1.0)

        num_features = sum(map(len, decompress_blocks()))
        start = 0
        self._numbers = np.full(
            num_features + 1, len(distinct), np.min_scalar_type(len(distinct))
        )
        for pairs in decompress_blocks():
            self._numbers[start : start + len(pairs)] = np.searchsorted(distinct, pairs)
            start += len(pairs)

    def __len__(self) -> int:
        return len(self._numbers)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._values.take(self._numbers[indices])


@contextmanager
def _encode_examples(
    examples: DataFrame, recurring: vocabulary.Vocabulary
) -> Iterator[DataFrame]:
    """Encode texts with ``_encode_features`` and materialise, so both inputs can be released."""
    vocabulary_bc = examples.sparkSession.sparkContext.broadcast(recurring)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            features = _encode_features(batch["text"], vocabulary_bc.value)
            yield batch.drop_columns("text").append_column("held", features)

    encoded_df = examples.mapInArrow(encode, "draw bigint, label boolean, held binary")
    with materialized(encoded_df) as materialized_df:
        vocabulary_bc.destroy(blocking=True)
        yield materialized_df


def _encode_features(texts: pa.Array, recurring: vocabulary.Vocabulary) -> pa.Array:
    """Delta-encode the vocabulary indices of each text's features, followed by the bias index."""
    features, _, rows, local_idx = _index_features(*_feature_occurrences(texts))
    vocab_idx, in_vocab = vocabulary.find(recurring, features)
    rows = rows[in_vocab[local_idx]]
    local_idx = local_idx[in_vocab[local_idx]]
    by_text = np.split(
        vocab_idx[local_idx], np.searchsorted(rows, np.arange(1, len(texts)))
    )
    return pa.array(
        [
            _delta_encode(np.append(indices, vocabulary.size(recurring)))
            for indices in by_text
        ]
    )


def _fit_weights(
    examples: _EncodedExamples, feature_values: _LogCountRatios, learner: FtrlParams
) -> pa.RecordBatch:
    """Train on all encoded examples and return the non-zero weights and the bias, by index."""
    weights = learner.fit(examples, examples.labels, feature_values)
    indices = np.append(np.flatnonzero(weights[:-1]), len(weights) - 1)
    return pa.record_batch(
        {"place": indices, "weight": weights[indices] * feature_values[indices]}
    )


def _find_recurring_features(
    examples: DataFrame, num_shards: int, shard_bytes: int
) -> tuple[vocabulary.Vocabulary, list[bytes]]:
    """Return the features that occur more than once overall; singletons carry no useful signal.

    Also returns their clean and toxic document frequencies, in the same order, compressed by range.
    """
    ranges, shards_per_pass = [], math.ceil(num_shards / _COUNTING_PASSES)
    for start in range(0, num_shards, shards_per_pass):
        shard_range = range(start, min(start + shards_per_pass, num_shards))
        ranges += _collect_recurring_ranges(
            examples, shard_range, num_shards, shard_bytes
        )
    recurring = vocabulary.concat_ranges([(row.heads, row.tails) for row in ranges])
    return recurring, [row.holders for row in ranges]


def _collect_recurring_ranges(
    examples: DataFrame, shard_range: range, num_shards: int, shard_bytes: int
) -> list[Row]:
    """Collect the recurring features in ``shard_range`` as sorted rows with schema ``_RANGE``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, shard_bytes):
            parts = (
                _count_features(batch[chunk], shard_range, num_shards)
                for chunk in chunk_slices(batch["text"])
            )
            for counts in _merge_counts_in_chunks(parts, 1):
                yield pack_blocks(
                    counts.view(_TALLY_BYTES),
                    _assign_hash_ranges(counts["feature"], num_shards),
                )

    def merge_shard(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for counts in _merge_counts_in_chunks(
            (part.view(_TALLY) for part in parts), num_shards
        ):
            if len(counts := counts[counts["again"]]):
                doc_freqs = np.column_stack(
                    (counts["clean"], counts["toxic"])
                ).tobytes()
                range_id = int(
                    _assign_hash_ranges(
                        counts["feature"][:1], num_shards * _PIECES_PER_SHARD
                    )[0]
                )
                row = (
                    range_id,
                    *vocabulary.pack_range(counts["feature"]),
                    zstandard.compress(doc_freqs),
                )
                yield pa.record_batch([[value] for value in row], list(_RANGE))

    blocks = examples.select("text", "label").mapInArrow(count_partition, BLOCK_SCHEMA)
    schema = ", ".join(map(" ".join, _RANGE.items()))
    merged_rdd = per_shard(
        blocks, len(shard_range), _TALLY_BYTES, merge_shard, schema
    ).rdd
    ranges = sorted(merged_rdd.collect(), key=lambda row: row.piece)
    # Shuffle files would otherwise stay on disk until the next garbage collection.
    merged_rdd.cleanShuffleDependencies(blocking=True)
    return ranges


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and compress sorted 32-bit integers; the deltas' high bytes are mostly zero."""
    deltas = np.diff(sorted_values, prepend=0).astype("<u4")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _delta_decode(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").cumsum(dtype=np.int64)


def _feature_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row indices and hashes from ``hash_features``."""
    rows, hashes = map(np.concatenate, zip(*hash_features(texts)))
    return rows, hashes


def _index_features(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique features, their counts, and the distinct (row, index) pairs."""
    features, indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    order = np.argsort(rows, kind="stable")
    return features, counts, *distinct_per_row(rows[order], indices[order])


def _count_features(
    examples: pa.RecordBatch, shard_range: range, num_shards: int
) -> np.ndarray:
    rows, hashes = _feature_occurrences(examples["text"])
    shard_ids = _assign_hash_ranges(hashes, num_shards)
    in_range = np.flatnonzero(
        (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
    )
    features, counts, rows, indices = _index_features(rows[in_range], hashes[in_range])
    is_toxic = examples["label"].to_numpy(zero_copy_only=False)[rows]
    doc_freqs = (
        np.bincount(indices[mask], minlength=len(features))
        for mask in (~is_toxic, is_toxic)
    )
    return np.rec.fromarrays([features, counts > 1, *doc_freqs], _TALLY)


def _assign_hash_ranges(features: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each feature to one of ``num_ranges`` equal-width ranges of the hash space."""
    return (features >> 32) * num_ranges >> 32


def _merge_counts_in_chunks(
    partial_counts: Iterator[np.ndarray], num_shards: int
) -> Iterator[np.ndarray]:
    """Apply ``_merge_counts`` to one shard's sorted counts, copying only one chunk at a time."""

    def split_into_chunks(counts: np.ndarray) -> list[np.ndarray]:
        chunk_ids = (
            _assign_hash_ranges(counts["feature"], num_shards * _PIECES_PER_SHARD)
            % _PIECES_PER_SHARD
        )
        offsets = np.searchsorted(
            chunk_ids, np.arange(_PIECES_PER_SHARD + 1, dtype=np.uint64)
        )
        return [counts[start:end] for start, end in pairwise(offsets)]

    return (
        _merge_counts(parts)
        for parts in zip(*map(split_into_chunks, partial_counts))
        if any(map(len, parts))
    )


def _merge_counts(partial_counts: Sequence[np.ndarray]) -> np.ndarray:
    """Aggregate partial counts into one record per feature, sorted by feature hash."""
    records = np.concatenate(partial_counts)
    order = np.argsort(records["feature"], kind="stable")
    run_starts = np.flatnonzero(run_start_mask(records["feature"][order]))
    merged = records.take(order[run_starts])
    merged["again"] |= np.diff(run_starts, append=len(order)) > 1
    for field in ("clean", "toxic"):
        merged[field] = np.add.reduceat(records[field][order], run_starts)
    return merged
