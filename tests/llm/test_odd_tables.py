"""Test every operator against empty tables, all-null rows and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from compsmith.llm.decontamination import flag_contamination
from compsmith.llm.embedding_dedup import link_similar_vectors
from compsmith.llm.jaccard_join import link_similar_documents
from compsmith.llm.line_dedup import drop_repeated_lines
from compsmith.llm.mixing import assign_cyclic_weights, plan_mix
from compsmith.llm.quality import fit_quality, score_quality
from compsmith.llm.site_templates import extract_main_text
from compsmith.llm.suffix_dedup import drop_repeated_passages
from compsmith.llm.token_counts import UnigramVocabulary, count_tokens
from compsmith.llm.toxicity import fit_toxicity, score_toxicity

TABLE_SCHEMA = (
    "doc_id bigint, text string, source string, embedding array<float>, toxic int"
)
TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"

# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "kept": lambda df: link_similar_vectors(
        df, id_column="doc_id", label_column="source"
    ),
    "n_shingles": link_similar_documents,
    "contaminated": lambda df: flag_contamination(df, df, item_id_column="doc_id"),
    "n_tokens": lambda df: count_tokens(df, UnigramVocabulary({"▁one": -1.0})),
    "score": lambda df: score_quality(df, fit_quality(df, df)),
    "n_lines": drop_repeated_lines,
    "kept_bytes": drop_repeated_passages,
    "n_template_blocks": lambda df: extract_main_text(
        df, id_column="doc_id", url_column="source", html_column="text"
    ),
    "taken": lambda df: plan_mix(df, assign_cyclic_weights(df, [1])),
    "SCORE": lambda df: score_toxicity(df, fit_toxicity(df, df)),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "ID",
    "_0",
    "places",
    "hashes",
    "count",
    "label",
    "range",
    "a.b",
    "`",
]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(frame, result):
    assert OPERATORS[result](frame([], TABLE_SCHEMA)).select(result).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_all_null_rows_get_non_null_results(frame, result):
    actual = (
        OPERATORS[result](frame([(None,) * 5] * 2, TABLE_SCHEMA))
        .select(result)
        .collect()
    )
    assert len(actual) == 2 and actual[0] == actual[1] != (None,)


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_and_output_columns_are_overwritten(frame, result):
    df = frame([(n, TEXT, "//a.test", [1.0, 2.0], 0) for n in (1, 2)], TABLE_SCHEMA)
    extra_columns = [
        lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, result)
    ]
    first_row, second_row = OPERATORS[result](df.select("*", *extra_columns)).collect()
    assert {first_row.doc_id, second_row.doc_id} == {1, 2}
    assert [
        name for name, value in first_row.asDict().items() if value == "mine"
    ] == INTERNAL_COLUMN_NAMES
