"""Compare both JSON parsers with Python's ``json`` module on systematically corrupted documents."""

import json

import pytest
from pyspark.sql.functions import col, concat, current_date, lit, repeat

from compsmith.functions.json_text import parse_conforming_json, parse_json
from compsmith.plans.documents import flatten, with_parse_status
from tests.support import to_arrow, values

DOCUMENT_SCHEMA = "struct<data: map<string, struct<n: string>>>"
# Synthetic test data.
DOCUMENT = (
    '{"skip": [1.5, "a\\"b", true], "data": {"caf\\u00e9": {"n": "7"}, "b": null}}\n'
)
INSERTIONS = (
    *"{}[],:\"'\\0 \t\n\x00﻿",
    "NaN",
    "//",
    "{}",
    ",{}",
    ',"x":1',
    '],"x":[',
    '],"x":[1',
)
WRONG_TYPE_VALUES = ("5", '""', '"{}"', "[]", '[{"n": "1"}]', "true")


def generate_corrupted_documents():
    for offset in range(len(DOCUMENT) + 1):
        head, tail = DOCUMENT[:offset], DOCUMENT[offset:]
        yield from (head, tail, head + tail[1:])
        yield from (head + insertion + tail for insertion in INSERTIONS)
    yield from ('{"data": {1: null}}', '{"data": {}, "x": 01}', '{"data": {}, "x": -}')
    for value in WRONG_TYPE_VALUES:
        yield from (value, DOCUMENT.replace("null", value), f'{{"data": {value}}}')


def expected_data(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        cells = json.loads(text, parse_constant=reject_constant)["data"].items()
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    return {
        name: (cell.get("n"),) if isinstance(cell, dict) else None
        for name, cell in cells
    }


@pytest.mark.parametrize("parse", [parse_json, parse_conforming_json])
def test_rejects_invalid_syntax_and_tolerates_type_mismatches(spark, parse):
    documents = to_arrow(
        {"text": "string"}, ({"text": text} for text in generate_corrupted_documents())
    )

    parsed_df = spark.createDataFrame(documents).select(
        "text", parse(col("text"), DOCUMENT_SCHEMA)["data"]
    )

    assert [
        (text, data)
        for text, data in parsed_df.collect()
        if data != expected_data(text)
    ] == []


@pytest.mark.parametrize("mebibytes", [0, 130])
def test_mistyped_value_is_skipped_regardless_of_document_size(spark, mebibytes):
    data = '"data": {"saas": {"under_5m_ev": {"ev_revenue": "n/a", "ev_ebitda": {"n": 12}}}}'
    padding = repeat(
        lit('"' + "x" * 1021 + '",'), col("id").cast("int") + mebibytes * 1024
    )
    documents_df = spark.range(0, 1, numPartitions=1).select(
        concat(lit('{"notes": ['), padding, lit(f"0], {data}}}")).alias("payload"),
        lit("ma_multiples").alias("source_file"),
        current_date().alias("ingestion_date"),
    )

    status_df = with_parse_status(documents_df)
    assert values(status_df, "parse_status", "top_level_fields", "sub_verticals") == [
        ("ok", 2, 1)
    ]
    assert values(flatten(documents_df), "metric_type", "deal_count") == [
        ("ev_ebitda", 12)
    ]
