"""Parsing delivered JSON documents and flattening them into cells.

Object keys contain data (``data.<industry>.<bracket or year>.<metric>``), so the schemas are
nested maps. Leaf values are read as strings and cast later, as publishers sometimes quote numbers.
A document is *readable* if it is a single JSON object with an object under ``data``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    create_map,
    explode,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    transform_values,
    when,
)

from compsmith.domain import BRACKET_LAYOUT, EBITDA, REVENUE, YEARLY_LAYOUT
from compsmith.functions.industries import is_catch_all
from compsmith.functions.json_text import parse_conforming_json, parse_json
from compsmith.functions.numbers import parse_count, parse_integer, parse_number

_CELL_SCHEMA = "struct<n: string, p25: string, p50: string, p75: string>"
_YEAR_SCHEMA = f"struct<ev_ebitda: {_CELL_SCHEMA}, ev_revenue: {_CELL_SCHEMA}, n_deals: string, median_deal_value_m: string>"
BRACKET_DOCUMENT_SCHEMA = (
    f"struct<data: map<string, map<string, map<string, {_CELL_SCHEMA}>>>>"
)
YEARLY_DOCUMENT_SCHEMA = f"struct<data: map<string, map<string, {_YEAR_SCHEMA}>>>"

# Parses the keys of a JSON object and ignores its values.
KEYS_ONLY_SCHEMA = "map<string, struct<>>"


def parse_documents(
    documents: DataFrame, schema: str, conforming: bool = True
) -> DataFrame:
    """Return readable documents with ``payload`` replaced by ``document``, parsed as ``schema``.

    ``conforming`` enables a fast path for documents that fully match the schema. Disable it if
    few do, or if unquoted numbers must keep their original formatting.
    """
    parse = parse_conforming_json if conforming else parse_json
    parsed = array(parse(col("payload"), schema))
    # Predicate pushdown would make a row filter parse the payload twice; explode parses it once.
    readable_document = explode(
        F.filter(parsed, lambda document: document["data"].isNotNull())
    )
    return documents.withColumn("document", readable_document).drop("payload")


def extract_industry_names() -> Column:
    """Return the keys of the payload's ``data`` object, or null if the document is not readable."""
    return map_keys(
        parse_conforming_json(col("payload"), f"struct<data: {KEYS_ONLY_SCHEMA}>")[
            "data"
        ]
    )


def with_parse_status(documents: DataFrame) -> DataFrame:
    """Add ``parse_status`` (empty, malformed, no_data or ok) and field and industry counts."""
    payload = col("payload")

    def build_parse_summary(document: Column) -> Column:
        status = (
            when(payload.isNull() | (payload == ""), "empty")
            .when(document.isNull(), "malformed")
            .when(document["data"].isNull(), "no_data")
            .otherwise("ok")
        )
        return struct(
            status.alias("parse_status"),
            array_size(map_keys(document)).alias("top_level_fields"),
            array_size(map_keys(document["data"])).alias("sub_verticals"),
        )

    parsed = array(parse_json(payload, f"map<string, {KEYS_ONLY_SCHEMA}>"))
    return documents.select("*", inline(transform(parsed, build_parse_summary)))


def flatten(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten readable documents of both layouts into one typed row per cell, in a single pass.

    Bracket documents yield all their metrics, yearly documents only the two known ones. Catch-all
    industries are dropped. All other cells are kept for validation, with non-numeric measures and
    years set to null. Document columns in ``carry`` are passed through. Supports streaming input.
    """
    passthrough_columns = ("source_file", "ingestion_date", *carry)
    is_bracket_layout = col("source_file") == BRACKET_LAYOUT
    segment, cell = col("segment"), col("cell")
    return (
        documents.select(
            *passthrough_columns,
            explode(_parse_cell_map()).alias("sub_vertical", "segments"),
        )
        .filter(~is_catch_all(col("sub_vertical")))
        .select("*", explode("segments").alias("segment", "cells"))
        .select("*", explode("cells").alias("metric_type", "cell"))
        .filter(cell.isNotNull())
        .select(
            "sub_vertical",
            when(is_bracket_layout, segment).alias("ev_bracket"),
            "metric_type",
            parse_number(cell["p25"]).alias("p25"),
            parse_number(cell["p50"]).alias("median_multiple"),
            parse_number(cell["p75"]).alias("p75"),
            parse_count(cell["n"]).alias("deal_count"),
            when(~is_bracket_layout, parse_integer(segment)).alias("source_year"),
            *passthrough_columns,
        )
    )


def _parse_cell_map() -> Column:
    """Parse the payload into a nested industry/segment/metric map; null for unknown layouts."""
    payload = col("payload")
    layout = col("source_file")

    def to_metric_map(_: Column, entry: Column) -> Column:
        return create_map(lit(EBITDA), entry[EBITDA], lit(REVENUE), entry[REVENUE])

    bracket_cells = parse_conforming_json(payload, BRACKET_DOCUMENT_SCHEMA)["data"]
    yearly_cells = transform_values(
        parse_conforming_json(payload, YEARLY_DOCUMENT_SCHEMA)["data"],
        lambda _, years: transform_values(years, to_metric_map),
    )
    return when(layout == BRACKET_LAYOUT, bracket_cells).when(
        layout == YEARLY_LAYOUT, yearly_cells
    )
