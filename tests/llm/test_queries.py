"""Tests for the predefined queries and the corpus pipeline."""

import html
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from compsmith.llm import queries, statements
from compsmith.scratch import materialize
from tests.llm.support import (
    random_text,
    brute_force_removed_spans,
    as_multiset,
    words_of,
)
from tests.support import assert_same_rows, database

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "a footer that two documents share"


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "jaccard_components", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = (
        database(sample_dir).sql(getattr(statements, name.upper())).to_arrow_table()
    )
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_repeated_passages_match_brute_force(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_removed_spans(rows, 50)
        )
    ]
    assert as_multiset(
        queries.repeated_passages(spark, data_dir).collect()
    ) == as_multiset(expected)


def test_only_documents_containing_a_benchmark_item_are_flagged(spark, sample_dir):
    items = [
        " ".join(words_of(item["text"]))
        for item in read_stored_rows(sample_dir, "benchmark")
    ]
    documents = read_stored_rows(sample_dir, "documents")
    texts = {row["doc_id"]: " ".join(words_of(row["text"])) for row in documents}
    flagged_rows = (
        queries.benchmark_overlaps(spark, sample_dir).filter("contaminated").collect()
    )
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {row.doc_id for row in flagged_rows} == expected_ids != set()
    assert all(row.n_overlap_words >= 13 and row.item_ids for row in flagged_rows)


def test_source_mix_allocates_corpus_size_by_weight(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert all(abs(words_by_source[row.source] - row.target) <= 0.5 for row in rows)
    assert words_by_source.total() == pytest.approx(
        sum(row.size for row in rows), abs=len(words_by_source)
    )
    assert words_by_source["src1"] / words_by_source["src10"] == pytest.approx(
        2, abs=0.01
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, least_accuracy",
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.9),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, label, folds, fold, least_accuracy
):
    rows = query(spark, sample_dir).collect()
    true_labels = {
        row["doc_id"]: row[label] for row in read_stored_rows(sample_dir, "labels")
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(is_correct) / len(is_correct) >= least_accuracy


def test_page_texts_match_article_blocks(spark, sample_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_stored_rows(sample_dir, "pages")
    }
    actual_df = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(actual_df.collect()) == expected


@pytest.fixture(scope="module")
def corpus_dir(frame, tmp_path_factory):
    """Write a synthetic corpus: 'blorg' is the only toxic word, and IDs from 100 are special cases."""
    rng = random.Random(14)
    texts = {n: random_text(rng, 80) + " blorg" * (n % 4 == 0) for n in range(100)}
    benchmark_text = random_text(rng, 20)
    texts |= {
        100: f"{random_text(rng, 30)}\n{FOOTER}",
        101: f"its own words\n{FOOTER}",
        102: f"{texts[1]} again",
        103: f"{random_text(rng, 30)} {benchmark_text}",
        104: "filler " * 50_000,
        105: None,
        106: "",
        None: "a document without an id",
    }
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), -1) for n, text in texts.items()
    ]
    tables = {
        "documents": frame([*rows, rows[2]], DOCUMENTS_SCHEMA),
        "labels": frame(
            [(n, int(n % 4 == 0)) for n in range(80)], "doc_id bigint, toxic int"
        ),
        "benchmark": frame([(1, benchmark_text)], "item_id bigint, text string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, corpus_dir):
    colliding_columns = dict.fromkeys(
        ["score", "n_lines", "kept", "contaminated", "size"], lit("mine")
    )
    documents_df = queries.read_table(spark, corpus_dir, "documents").withColumns(
        colliding_columns
    )
    input_dtypes = documents_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        stage_outputs[name] = documents_df.collect()
        assert documents_df.dtypes[: len(input_dtypes)] == input_dtypes
        assert {
            row[column] for row in stage_outputs[name] for column in colliding_columns
        } == {"mine"}

    def get_doc_ids(stage_name):
        return sorted((row.doc_id for row in stage_outputs[stage_name]), key=str)

    non_toxic_ids = {n for n in range(107) if n % 4 or n >= 100} | {None}
    assert (
        get_doc_ids("toxicity")
        == get_doc_ids("line_dedup")
        == sorted([*non_toxic_ids, 2], key=str)
    )
    assert [
        row[:2] + row[4:5] for row in stage_outputs["line_dedup"] if row.n_chars != -1
    ] == [(101, "its own words", 13)]
    assert get_doc_ids("jaccard_join") == sorted(non_toxic_ids - {102}, key=str)
    assert get_doc_ids("decontamination") == sorted(non_toxic_ids - {102, 103}, key=str)
    word_count = sum(
        len((row.text or "").split()) for row in stage_outputs["decontamination"]
    )
    assert sum(
        len(row.text.split()) for row in stage_outputs["source_mix"]
    ) == pytest.approx(word_count, abs=2)
    pipeline_df = corpus_pipeline.run(spark, corpus_dir)
    assert as_multiset(pipeline_df.collect()) == as_multiset(
        documents_df.drop(*colliding_columns).collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, frame, corpus_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, frame([], DOCUMENTS_SCHEMA), corpus_dir
        ).count()
        == 0
    )
