"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight them.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``. Every stage but the last preserves its input columns, including any
whose names collide with operator output columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from compsmith.llm.decontamination import flag_contamination
from compsmith.llm.jaccard_join import link_similar_documents
from compsmith.llm.line_dedup import drop_repeated_lines
from compsmith.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from compsmith.llm.queries import (
    SCORE_THRESHOLD,
    SOURCE_WEIGHTS,
    read_table,
    toxicity_model,
)
from compsmith.llm.toxicity import score_toxicity
from compsmith.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_KNOWN_COLUMNS = ("doc_id", "text", "source", "n_chars")
_MIX_COLUMNS = ("epoch", "n_words")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Scores depend only on the text. Null and empty texts are scored by the model's bias alone, and
    duplicate rows get the same result.
    """
    scored_df = score_toxicity(
        _alias_extra_columns(docs), toxicity_model(spark, sf_dir)
    )
    return _restore_columns(docs, scored_df.filter(col("score") < SCORE_THRESHOLD))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and update ``n_chars``.

    ``n_chars`` is recomputed only where lines were removed. Every row is kept, even if no lines
    remain. Null texts stay null, and duplicate rows get the same result.
    """
    deduped_df = drop_repeated_lines(_alias_extra_columns(docs))
    return _restore_columns(
        docs, _update_char_counts(deduped_df, "size(dropped_lines) > 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    Documents are linked by the Jaccard similarity of their five-word shingles, at a threshold of
    0.8. Duplicate rows share a cluster. Documents without words are not clustered and are kept.
    """
    clustered_df = link_similar_documents(
        _alias_extra_columns(docs), shingle_words=5, threshold=0.8
    )
    return _restore_columns(docs, clustered_df.filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    flagged_df = flag_contamination(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(docs, flagged_df.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight, targeting the input's word count with at most three epochs.

    A document appears once per ``epoch`` that samples it, with the number of words used in
    ``n_words``; these two columns overwrite any of the same names. A null source is treated as its
    own source, duplicate rows count as separate documents, and documents without words are dropped.
    """
    mixed_df = apply_mix(
        plan_mix(
            _alias_extra_columns(docs),
            assign_cyclic_weights(_alias_extra_columns(docs), SOURCE_WEIGHTS),
        )
    )
    return _restore_columns(
        docs, _update_char_counts(mixed_df, "n_words < size"), *_MIX_COLUMNS
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _get_internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _KNOWN_COLUMNS else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_get_internal_column_names(docs))


def _restore_columns(
    docs: DataFrame, result_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo ``_alias_extra_columns``: select the columns of ``docs``, plus ``added_columns``."""
    name_pairs = zip(_get_internal_column_names(docs), docs.columns)
    original_columns = (
        col(internal).alias(name)
        for internal, name in name_pairs
        if name.lower() not in added_columns
    )
    return result_df.select(*original_columns, *added_columns)


def _update_char_counts(docs: DataFrame, changed_condition: str) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    n_chars = when(expr(changed_condition), length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars)
