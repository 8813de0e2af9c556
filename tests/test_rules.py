"""Test edge cases in quality rules, quality scoring, number parsing and keyword classification."""

import pytest
from pyspark.sql.functions import col

from compsmith.functions.industries import first_matching_group
from compsmith.functions.numbers import parse_count, parse_integer, parse_number
from compsmith.operators.rows import literal_rows
from compsmith.operators.rules import filter_failed_rows
from compsmith.plans import quality
from compsmith.sources.tables import STAGED_CELLS
from tests.support import make_cell, make_df, march, values, make_yearly_cell

FAILED_RULE_CASES = [
    (make_cell(), None),
    (make_cell(ev_bracket=""), None),
    (make_cell(ev_bracket=None), "required"),
    (make_cell(source_file="csv"), "required"),
    (make_cell(source_file=None), "required"),
    (make_cell(p25=0.0), "positive"),
    (make_cell(p25=5.5), "percentile"),
    (make_cell(p25=None), "positive,percentile"),
    (make_cell(median_multiple=None), "positive,percentile,range"),
    (make_cell(deal_count=9), "deal_count"),
    (make_cell(metric_type="ev_ebit"), "range"),
    (make_yearly_cell(None, 5), "required"),
    (make_yearly_cell(2020, 0.5), None),
    (make_yearly_cell(2020, 60), None),
    (make_yearly_cell(2020, 0.49), "range"),
    (make_yearly_cell(2020, 60.01), "range"),
    (make_yearly_cell(2020, 0.05, metric_type="ev_revenue"), None),
    (make_yearly_cell(2020, 25.01, metric_type="ev_revenue"), "range"),
]


def test_rejected_rows_list_their_failed_rules(spark):
    rows = [
        row | {"sub_vertical": str(n)} for n, (row, _) in enumerate(FAILED_RULE_CASES)
    ]
    staged_df = make_df(spark, STAGED_CELLS, rows)

    reject_reasons = dict(
        values(
            quality.filter_rejected(quality.flag_cells(staged_df)),
            "sub_vertical",
            "failed_rules",
        )
    )
    valid_names = {
        name for (name,) in values(quality.get_valid_cells(staged_df), "sub_vertical")
    }

    assert [reject_reasons.get(row["sub_vertical"]) for row in rows] == [
        reason for _, reason in FAILED_RULE_CASES
    ]
    assert valid_names == {row["sub_vertical"] for row in rows} - reject_reasons.keys()


def test_invalid_duplicate_also_rejects_valid_row_in_same_batch(spark):
    staged_df = make_df(
        spark,
        STAGED_CELLS,
        [make_cell(), make_cell(p25=None), make_cell(ingestion_date=march(2))],
    )
    assert values(quality.get_valid_cells(staged_df), "ingestion_date") == [(march(2),)]
    assert (
        filter_failed_rows(quality.flag_cells(staged_df), "is_unique_valid").count()
        == 2
    )
    assert (
        filter_failed_rows(quality.flag_cells(staged_df), "is_positive_valid").count()
        == 1
    )


def test_custom_policy_overrides_thresholds(spark):
    policy = quality.QualityPolicy(min_deals=5, median_bounds={"ev_ebit": (1, 9)})
    staged_df = make_df(
        spark,
        STAGED_CELLS,
        [make_cell(), make_cell(metric_type="ev_ebit", deal_count=5)],
    )
    assert values(quality.get_valid_cells(staged_df, policy), "metric_type") == [
        ("ev_ebit",)
    ]


@pytest.mark.parametrize(
    ("valid", "total", "score", "status"),
    [
        (19, 20, 95.0, "PASSED"),
        (29, 32, 90.62, "FAILED"),
        (31, 32, 96.88, "PASSED"),
        (18_999, 20_000, 95.0, "PASSED"),
        (18_997, 20_000, 94.98, "FAILED"),
        (9_498_500_000_001, 10**13, 94.99, "FAILED"),
        (0, 0, None, "FAILED"),
    ],
)
def test_quality_score_rounds_half_to_even(spark, valid, total, score, status):
    counts_df = literal_rows(
        spark, {"valid_records": "bigint", "total_records": "bigint"}, [(valid, total)]
    )
    assert values(
        quality.with_quality_score(counts_df), "quality_score", "quality_status"
    ) == [(score, status)]


def test_only_plain_numbers_are_parsed(spark):
    invalid_inputs = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1.5f",
        "0x10",
        "12\n",
        "true",
    ]
    expected = {
        "12": (12.0, 12, 12),
        "-3": (-3.0, -3, -3),
        "12.0": (12.0, None, 12),
        "10.5": (10.5, None, None),
        "1e2": (100.0, None, 100),
        "3000000000": (3e9, None, None),
        **dict.fromkeys(invalid_inputs, (None, None, None)),
    }
    text = col("text")
    parsed_df = literal_rows(spark, {"text": "string"}, zip(expected)).select(
        text, parse_number(text), parse_integer(text), parse_count(text)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_assigns_first_group_with_matching_keyword(spark):
    expected = {
        "healthtech": "Technology",
        "restaurant-italian": "Technology",
        "environmental-services": "Healthcare",
        "health-insurance": "Healthcare",
        "oil-gas-services": "Energy",
        "food-packaging": "Industrial",
        "food-bank": "Consumer",
        "it-consulting": "Professional Services",
        "insurance-agency": "Financial",
        "SaaS": "Other",
        "": "Other",
    }
    names_df = literal_rows(spark, {"name": "string"}, zip(expected))
    assert dict(values(names_df, "name", first_matching_group(col("name")))) == expected
    assert ("Food",) in values(
        names_df, first_matching_group(col("name"), {"Food": ["food"]})
    )
