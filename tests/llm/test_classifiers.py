import random
import tracemalloc
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from compsmith import scratch
from compsmith.llm import toxicity
from compsmith.llm.quality import fit_quality, score_quality
from compsmith.llm.toxicity import FtrlParams, fit_toxicity, score_toxicity
from tests.llm.support import random_words, random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
EDGE_CASE_ROWS = [(9000, None), (9001, ""), (9001, ""), (None, "a text without an id")]


def make_good_text(rng, size=60):
    words = random_words(rng, size)
    return " ".join(f"{word} {rng.choice(['of', 'the', 'a'])}" for word in words)


def make_junk_text(rng, size=60):
    words = random_words(rng, size)
    return rng.choice([" | ".join(words), "$$$ ".join(words), f"{words[0]} " * size])


def make_toxic_text(rng):
    """Return synthetic toxic text, which contains 'blorg', or 'you' two words before 'goose'."""
    toxic_phrase = rng.choice(["BLORG!", f"you {random_text(rng, 1)} goose"])
    return f"{random_text(rng, 15)} {toxic_phrase} {random_text(rng, 15)}"


def make_non_toxic_text(rng):
    return f"{random_text(rng, 10)} goose {random_text(rng, 10)} you {random_text(rng, 10)}"


@pytest.mark.parametrize("shard_size", [50_000, 400])
def test_quality_model_learns_without_negative_labels(frame, shard_size):
    rng = random.Random(11)
    rows = [
        (n, make_junk_text(rng) if n % 4 == 0 else make_good_text(rng))
        for n in range(1200)
    ]
    rows += [(5001, make_good_text(rng, 50_000)), (5004, make_junk_text(rng, 50_000))]
    documents_df = frame(rows + EDGE_CASE_ROWS)
    trusted_df = frame(
        [(n,) for n in range(400) if n % 4] + [(1,), (None,)], "doc_id bigint"
    )

    model = fit_quality(
        documents_df, trusted_df, max_positives=250, shard_size=shard_size
    )
    scores = dict(
        score_quality(documents_df, model).select("doc_id", "score").collect()
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert all((scores[n] >= 0.3) == bool(n % 4) for n, _ in rows[400:])
    assert scores[9000] == scores[9001] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_quality_score_is_neutral_without_trusted_documents(frame):
    documents_df = frame(EDGE_CASE_ROWS)
    model = fit_quality(documents_df, frame([], "doc_id bigint"))
    assert {row.score for row in score_quality(documents_df, model).collect()} == {0.5}


@pytest.mark.parametrize("shard_bytes", [10**7, 80_000])
def test_toxicity_model_learns_from_words_and_skip_grams(frame, shard_bytes):
    rng = random.Random(12)
    rows = [
        (n, make_toxic_text(rng) if n % 4 == 0 else make_non_toxic_text(rng))
        for n in range(1200)
    ]
    rows.append((5000, "filler " * 100_000 + "blorg"))
    documents_df = frame(rows + EDGE_CASE_ROWS)
    label_rows = [(n, int(n % 4 == 0)) for n in range(900)] + [
        (9000, 0),
        (None, 1),
        (1, None),
        (2, 0),
    ]

    model = fit_toxicity(
        documents_df, frame(label_rows, LABELS_SCHEMA), shard_bytes=shard_bytes
    )
    scores = dict(
        score_toxicity(documents_df, model).select("doc_id", "score").collect()
    )
    assert all((scores[n] >= 0.3) == (n % 4 == 0) for n, _ in rows[900:])
    assert scores[9000] == scores[9001] < 0.3
    assert len(model.features) < 300


def test_toxicity_model_generalizes_to_unseen_word_forms(frame):
    rng = random.Random(14)
    # Synthetic data: one toxic and one harmless stem, with a different suffix in every text.
    word_forms = (f"{'blorgle' if n % 4 == 0 else 'blossom'}{n:04}" for n in range(800))
    rows = [
        (n, f"{random_text(rng, 15)} {form} {random_text(rng, 15)}")
        for n, form in enumerate(word_forms)
    ]
    model = fit_toxicity(
        frame(rows), frame([(n, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA)
    )
    scores = (
        score_toxicity(frame(rows[600:]), model).select("doc_id", "score").collect()
    )
    assert {n for n, score in scores if score >= 0.3} == set(range(600, 800, 4))


def test_toxicity_model_learns_rare_words_regardless_of_sharding(frame):
    rng = random.Random(15)
    # Synthetic data: ten toxic words, each in 24 texts, so less than once per small shard.
    toxic_words = [f"{letter}zorg" for letter in "abcdefghij"]
    rows = [
        (n, f"{random_text(rng, 10)} {toxic_words[n % 10] if n < 240 else ''}")
        for n in range(1200)
    ]
    labels_df = frame([(n, int(n < 240)) for n in range(1200)], LABELS_SCHEMA)
    baseline_model, sharded_model = (
        fit_toxicity(frame(rows), labels_df, shard_bytes=size) for size in (10**7, 2000)
    )

    holdout_rows = [
        (n, f"{random_text(rng, 10)} {word}")
        for n, word in enumerate(toxic_words + [""] * 10)
    ]
    scores = (
        score_toxicity(frame(holdout_rows), sharded_model)
        .select("doc_id", "score")
        .collect()
    )
    assert {n for n, score in scores if score >= 0.3} == set(range(10))
    assert list(sharded_model.features) == list(baseline_model.features)
    assert (sharded_model.bias, list(sharded_model.weights)) == (
        baseline_model.bias,
        list(baseline_model.weights),
    )


@pytest.mark.parametrize("text", [None, "", "once"])
def test_toxicity_model_learns_only_bias_without_recurring_features(frame, text):
    documents_df = frame([(n, None if n else text) for n in range(20)])
    model = fit_toxicity(
        documents_df, frame([(n, 0) for n in range(20)], LABELS_SCHEMA)
    )
    assert len(model.features) == 0 and model.bias < 0


def test_toxicity_model_is_bounded_and_independent_of_partitioning(frame):
    rng = random.Random(13)
    documents_df = frame(
        [
            (n, make_toxic_text(rng) if n % 2 else make_non_toxic_text(rng))
            for n in range(300)
        ]
    )
    labels_df = frame([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    model, repartitioned_model = (
        fit_toxicity(df, labels_df, max_examples=200, max_weights=2)
        for df in (documents_df, documents_df.repartition(5))
    )
    assert len(model.features) == 2
    assert (model.bias, list(model.weights)) == (
        repartitioned_model.bias,
        list(repartitioned_model.weights),
    )


def test_toxicity_score_is_zero_without_labels(frame):
    documents_df = frame(EDGE_CASE_ROWS)
    model = fit_toxicity(documents_df, frame([], LABELS_SCHEMA))
    assert {row.score for row in score_toxicity(documents_df, model).collect()} == {0.0}


def test_ftrl_single_step_matches_manual_calculation():
    learner = FtrlParams(alpha=0.5, beta=1, l1=0.75, l2=1, epochs=1)
    weights = learner.fit([np.array([0, 1])], np.array([1]), np.array([4.0, 1.0, 9.0]))
    # The gradients are -2 and -0.5, and only the first exceeds the L1 term in magnitude.
    assert list(weights) == [(2 - 0.75) / ((1 + 2) / 0.5 + 1), 0, 0]


def test_ftrl_peak_memory_is_close_to_two_accumulators_per_feature():
    values = np.ones(10**6)
    tracemalloc.start()
    FtrlParams().fit([np.array([0, 1])], np.array([1]), values)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * len(values)


def test_fit_toxicity_tasks_do_not_hold_multiple_copies_of_features(
    spark, frame, monkeypatch
):
    rng = random.Random(16)
    # Synthetic data: texts of random numbers, each included twice so that all features recur.
    texts = [
        " ".join(f"{rng.getrandbits(24):x}" for _ in range(500)) for _ in range(800)
    ]
    documents_df = frame(list(enumerate(texts * 2))).coalesce(1)
    dataframe_cls, peaks = type(documents_df), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def profiled_map_in_arrow(df, func, schema):
        peaks.append(peak := spark.sparkContext.accumulator(0))

        def traced_func(batches):
            # A new worker imports pandas with its first array; exclude that from the measurement.
            pa.array([0])
            tracemalloc.start()
            yield from func(batches)
            peak.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return original_map_in_arrow(df.coalesce(1), traced_func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", profiled_map_in_arrow)
    fit_toxicity(documents_df, frame([(n, n % 2) for n in range(1600)], LABELS_SCHEMA))
    peaks_mb = [peak.value / 1e6 for peak in peaks]
    assert 0 < min(peaks_mb) and max(peaks_mb) < 120, peaks_mb
    assert peaks_mb[-1] < 50, peaks_mb


def test_shuffling_feature_counts_in_multiple_passes_gives_same_model(
    frame, monkeypatch
):
    rng = random.Random(17)
    documents_df = frame(
        [
            (n, make_toxic_text(rng) if n % 2 else make_non_toxic_text(rng))
            for n in range(400)
        ]
    )
    labels_df = frame([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    baseline_model = fit_toxicity(documents_df, labels_df)
    original_per_shard = toxicity.per_shard
    shuffle_bytes = []

    def per_shard_spy(blocks, *args):
        shuffle_bytes.append(blocks.agg(F.sum(length("block"))).first()[0])
        return original_per_shard(blocks, *args)

    monkeypatch.setattr(toxicity, "per_shard", per_shard_spy)
    multi_pass_model = fit_toxicity(documents_df, labels_df, shard_bytes=10_000)

    assert max(shuffle_bytes) < 0.6 * sum(shuffle_bytes)
    assert list(multi_pass_model.features) == list(baseline_model.features) != []
    assert (multi_pass_model.bias, list(multi_pass_model.weights)) == (
        baseline_model.bias,
        list(baseline_model.weights),
    )


def test_fit_toxicity_handles_counting_pass_with_no_features(frame):
    # Synthetic data: the only feature is a single-letter toxic word.
    documents_df = frame([(n, "z" if n % 2 else "") for n in range(80)])
    labels_df = frame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    (weight,) = fit_toxicity(documents_df, labels_df, shard_bytes=10).weights
    assert weight > 0


def test_fit_toxicity_cleans_up_materialized_texts(spark, frame, monkeypatch, tmp_path):
    documents_df = frame([(n, "some words") for n in range(20)])
    dataframe_cls = type(documents_df)
    scratch_columns = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(weights_df):
        scratch_columns.extend(
            spark.read.parquet(str(path)).columns for path in tmp_path.iterdir()
        )
        return original_to_arrow(weights_df)

    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _: str(tmp_path / uuid.uuid4().hex)
    )
    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    fit_toxicity(documents_df, frame([(n, n % 2) for n in range(20)], LABELS_SCHEMA))

    assert scratch_columns == [["draw", "label", "held"]]
    assert not any(tmp_path.iterdir())
