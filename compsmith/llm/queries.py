"""Predefined ``(spark, data_dir)`` queries that run each operator on its full input table.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. The classifiers hold out one fold of the ids so that their accuracy can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from compsmith.llm.decontamination import flag_contamination
from compsmith.llm.embedding_dedup import link_similar_vectors
from compsmith.llm.jaccard_join import link_similar_documents
from compsmith.llm.line_dedup import drop_repeated_lines
from compsmith.llm.mixing import assign_cyclic_weights, plan_mix
from compsmith.llm.quality import fit_quality, score_quality
from compsmith.llm.site_templates import extract_main_text
from compsmith.llm.suffix_dedup import drop_repeated_passages
from compsmith.llm.token_counts import UnigramVocabulary, count_tokens
from compsmith.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component.

    Two vectors are linked if they have the same label and a cosine similarity of at least 0.93.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    linked = link_similar_vectors(vectors, threshold=0.93, label_column="label")
    return linked.select("vec_id", "n_links", "component_id", "kept")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count.

    Two documents are linked if their 3-word shingles have a Jaccard similarity of at least 0.9.
    """
    linked = link_similar_documents(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap word count and benchmark item ids."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_overlap_words = _total_span_length("overlaps").alias("n_overlap_words")
    return flagged.select("doc_id", "contaminated", n_overlap_words, "item_ids")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts_df = count_tokens(
        _read_texts(spark, data_dir), UnigramVocabulary.from_sentencepiece(path)
    )
    return counts_df.select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one of 5 folds held out."""
    held_out = _assign_fold(5) == 0
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    documents = _read_texts(spark, data_dir)
    return _select_predictions(
        score_quality(documents, fit_quality(documents, trusted)), held_out
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's SHA-256."""
    return drop_repeated_lines(_read_texts(spark, data_dir), min_length=10).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages seen in earlier documents; return byte counts and the remainder's SHA-256."""
    n_removed = _total_span_length("removed_spans")
    return drop_repeated_passages(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of site template blocks removed from it."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix of the corpus's size."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels with one of 4 folds held out."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_toxicity_holdout())


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model used by ``toxicity_scores``."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(_read_texts(spark, data_dir), labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Return the document's fold index, or -1 if its id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
