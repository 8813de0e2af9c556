"""A text quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled corpus is a mixture of good (positive) and bad (negative) text. Given the fraction of
positives, the *class prior*, the negative risk can be estimated without negative labels: it is the
risk on the corpus minus the positives' contribution. That estimate is constrained to be
non-negative (Kiryo et al., 2017), which prevents overfitting to the trusted documents. The model is
linear in surface-level text features.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from compsmith.llm.arrays import (
    ODD_MULTIPLIER,
    distinct_per_row,
    sigmoid,
    text_bytes,
    make_text_udf,
)
from compsmith.llm.keyed import KeyedTable
from compsmith.llm.words import split_words
from compsmith.scratch import materialized

# Byte classes whose relative frequencies are used as features; all other bytes count as letters.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\r\n",
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]-",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
SIGNALS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "lone_symbols",
    "stuttered_words",
    "repeated_pairs",
    "length",
)

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature in ``SIGNALS``, a bias and the class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    max_positives: int = 20_000,
    shard_size: int = 50_000,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model with the ids in ``trusted`` as positives and all documents as unlabelled.

    At most ``max_positives`` trusted documents are sampled by hash and broadcast. The full corpus
    is hash-partitioned into shards of about ``shard_size`` rows. Each shard estimates the prior,
    unless one is given, and minimises the risk in its own task. The shard models are then averaged.

    Null and empty texts are ordinary training examples, and texts are never truncated. Null ids are
    never treated as positives, and duplicate ids in ``trusted`` count once. If there are no trusted
    documents, the returned model scores every text 0.5.
    """
    keyed_df = KeyedTable(documents, id_column, text=text_column).rows
    signals_udf = make_text_udf(_compute_signal_lists, "array<double>")
    key_hash = xxhash64("key").alias("draw")
    with materialized(
        keyed_df.select("id", key_hash, signals_udf("text").alias("signals"))
    ) as corpus:
        positive_df = corpus.join(
            KeyedTable(trusted, id_column).rows.select("id"), "id", "semi"
        )
        sample = (
            positive_df.select("draw", "signals")
            .orderBy("draw")
            .limit(max_positives)
            .toArrow()
        )
        if not len(sample):
            return QualityModel((0.0,) * len(SIGNALS), bias=0.0, prior=prior or 0.5)
        positives = documents.sparkSession.sparkContext.broadcast(
            _to_signal_matrix(sample)
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            params = _fit_weights_and_prior(
                positives.value, _to_signal_matrix(shard), prior
            )
            indices = np.arange(len(params))
            sizes = np.full(len(params), len(shard))
            return pa.table({"place": indices, "value": params, "size": sizes})

        shard_id = pmod("draw", lit(math.ceil(corpus.count() / shard_size)))
        avg_params_df = (
            corpus.select(shard_id.alias("shard"), "draw", "signals")
            .groupBy("shard")
            .applyInArrow(fit_shard, "place bigint, value double, size bigint")
            .groupBy("place")
            .agg(F.round(F.sum(col("value") * col("size")) / F.sum("size"), 9))
        )
        *weights, bias, avg_prior = (
            value for _, value in sorted(avg_params_df.collect())
        )
    return QualityModel(tuple(weights), bias, avg_prior)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 (higher is better), computed from the full text only.

    Null text is scored as an empty string, and duplicate rows get identical scores. See ``keyed``
    for the handling of null ids, empty tables and column name collisions.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid((compute_signals(texts) * model.weights).sum(axis=1) + model.bias)
        )

    table = KeyedTable(documents, id_column, text=text_column)
    return table.restore(table.rows, score=make_text_udf(score_texts, "double")("text"))


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text, with ratios square-root transformed."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    width = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * width, sizes) + byte_to_class.take(
        data
    )
    class_counts = np.bincount(flat_indices, minlength=len(texts) * width).reshape(
        -1, width
    )[:, 1:]

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    words = split_words(texts)
    lengths = words.ends - words.starts
    bigram_starts = words.openings(2)
    first = words.hashes[bigram_starts]
    second = words.hashes[bigram_starts + 1]
    distinct_bigram_rows, _ = distinct_per_row(
        words.rows[bigram_starts], first * ODD_MULTIPLIER + second
    )
    is_symbol = byte_to_class[data[words.starts]] == len(_BYTE_CLASSES)
    signal_counts = (
        count_per_text(words.rows[(lengths <= 3) & ~is_symbol]),
        count_per_text(words.rows[lengths > 15]),
        count_per_text(words.rows[is_symbol]),
        count_per_text(words.rows[bigram_starts[first == second]]),
        count_per_text(words.rows[bigram_starts])
        - count_per_text(distinct_bigram_rows),
    )
    n_words = count_per_text(words.rows)[:, None]
    ratios = (
        class_counts / np.maximum(sizes, 1)[:, None],
        np.column_stack(signal_counts) / np.maximum(n_words, 1),
    )
    return np.hstack((*map(np.sqrt, ratios), np.log1p(n_words) / 10))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior of the unlabelled data by best-bin estimation (Garg et al., 2021).

    Rows are scored with a linear discriminant. Above a threshold that only positives reach, the
    ratio of the unlabelled tail fraction to the positive tail fraction equals the prior. The
    threshold with the lowest upper confidence bound on that ratio is used.
    """
    covariance = np.cov(unlabelled, rowvar=False, bias=True) + 1e-2 * np.eye(
        unlabelled.shape[1]
    )
    direction = np.linalg.solve(
        covariance, positives.mean(axis=0) - unlabelled.mean(axis=0)
    )
    thresholds = np.sort(positives @ direction)
    unlabelled_scores = np.sort(unlabelled @ direction)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, thresholds - 1e-9) / len(
        unlabelled_scores
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * len(scores)))
        for scores in (thresholds, unlabelled_scores)
    )
    best = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(1.0, float(unlabelled_tail[best] / positive_tail[best]))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam; return weights, then bias."""
    feature_means = unlabelled.mean(axis=0)
    positives, unlabelled = (
        np.column_stack((rows - feature_means, np.ones(len(rows))))
        for rows in (positives, unlabelled)
    )
    weights, moment1, moment2 = np.zeros((3, positives.shape[1]))

    def compute_loss_and_grad(rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient when all rows are labelled negative."""
        scores = sigmoid(rows @ weights)
        return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)

    for step in range(1, _TRAINING_STEPS + 1):
        positive_loss, positive_grad = compute_loss_and_grad(positives)
        unlabelled_loss, unlabelled_grad = compute_loss_and_grad(unlabelled)
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_loss >= prior * positive_loss:
            grad = negative_grad - prior * positive_grad
        else:
            grad = -negative_grad
        grad = grad + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        grad_rms = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12
        weights = weights - _LEARNING_RATE * moment1 / (1 - 0.9**step) / grad_rms
    return np.append(weights[:-1], weights[-1] - weights[:-1] @ feature_means)


def _fit_weights_and_prior(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> np.ndarray:
    prior = prior or estimate_prior(positives, unlabelled)
    return np.append(minimise_risk(positives, unlabelled, prior), prior)


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(SIGNALS)
    return pa.ListArray.from_arrays(offsets, compute_signals(texts).ravel())


def _to_signal_matrix(table: pa.Table) -> np.ndarray:
    values = table.sort_by("draw")["signals"].combine_chunks().flatten()
    return values.to_numpy().reshape(-1, len(SIGNALS))
