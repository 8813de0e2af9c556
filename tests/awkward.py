"""A small synthetic dataset that is dense with edge cases.

Values are sampled from short lists, so nulls, ties, duplicates and boundary values often coincide.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

from compsmith.sources import tables
from tests.support import make_cell, utc_timestamp, march

NAMES = (
    "saas",
    "SaaS",
    "saas ",
    "",
    "café-food",
    "café-food",
    'dental-"b.2", misc',
    "health-insurance-東区",
    "environmental-services",
    "back\\slash\nbank",
    "otherland",
    "Other-x",
    "😀" * 100,
    "x" * 101,
)
GROUPS = ("Technology", "Healthcare", "Other", "other")
BRACKETS = ("under_5m_ev", "5m_25m_ev", "100m_500m_ev", "over_500m_ev", "", "b" * 51)
YEARS = (2016, 2017, 2018, 2019, 2021, 2026)
METRICS = ("ev_ebitda", "ev_revenue")
MEDIANS = (0.5, 1.00005, 2.5, 2.5, 4.0, 5.0, 5.0, 7.12345, 12.5, 25.0)
DAYS = (march(1), march(2), march(4), march(5), march(6), march(9))
MARTS = (
    tables.BENCHMARK_MART,
    tables.TREND_MART,
    tables.RANKING_MART,
    tables.SIZE_MART,
)

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = (
    None,
    "",
    " \n",
    "null",
    "[]",
    '[{"data": {}}]',
    "<html>Come back later.</html>",
    '{"data": {"saas": {"under_5m_ev": {"ev_ebitda": {"n": 12',
    '{"data": {}} trailing words',
    '{"data": {}}{"data": {}}',
    '{"data": {}},{"data": {}}',
    '{"data": {}}]',
    "{'data': {}}",
    "{}",
    '{"data": null, "license": null}',
    '{"data": []}',
    '{"data": "{}"}',
    '{"Data": {}}',
    ' {"data": {}}\r\n',
    '{"data": {"saas": {}}, "year_range": [], "min_cell_n": "many", "min_n_per_cell": 5}',
)


def generate_edge_case_tables(seed):
    """Generate rows for all twelve input tables."""
    rng = random.Random(seed)
    industries = _generate_industry_versions(rng)
    return {
        tables.SOURCE_REGISTRY: _generate_registry(rng),
        tables.DELIVERIES: _generate_deliveries(rng),
        tables.STAGED_CELLS: _generate_staged_cells(rng),
        tables.CANONICAL_CELLS: _generate_canonical_cells(rng),
        tables.STAGED_INDUSTRIES: _generate_staged_industries(rng),
        tables.DIM_INDUSTRY: industries,
        tables.DIM_BRACKET: _to_row_dicts(
            tables.DIM_BRACKET,
            (7, "under_5m_ev", Decimal(1), None, 2),
            (3, "5m_25m_ev", None, Decimal("9.99"), 2),
            (4, "over_500m_ev", Decimal(5), Decimal(6), 1),
            (-1, "", None, None, 9),
        ),
        tables.DIM_YEAR: _to_row_dicts(
            tables.DIM_YEAR, (1, 2019), (2, 2018), (9, 2017), (4, 2021), (5, 1999)
        ),
        tables.DIM_METRIC: _to_row_dicts(
            tables.DIM_METRIC,
            (2, "EV/EBITDA", "ev_ebitda"),
            (1, "EV/Revenue", "ev_revenue"),
        ),
        tables.FACT: _generate_facts(rng, [row["industry_key"] for row in industries]),
        tables.RUN_EVENTS: _generate_events(rng),
        tables.QUALITY_REPORTS: _generate_reports(rng),
    }


def _to_row_dicts(table, *rows):
    return [dict(zip(table.columns, row, strict=True)) for row in rows]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _generate_registry(rng):
    return [
        {
            "metadata_id": i,
            "source_name": f"feed {rng.randrange(12)}",
            "source_url": "u" * rng.choice((9, 500, 501)),
            "target_path": f"bronze/{i}",
            "file_type": "JSON",
            "load_type": rng.choice(
                ("FULL", "INCREMENTAL", "INCREMENTAL", "incremental", None)
            ),
            "is_active": rng.choice((True, True, None, False)),
            "created_date": utc_timestamp(march(1)),
            "modified_date": utc_timestamp(march(1)),
        }
        for i in range(16)
    ]


def _generate_document(rng, layout):
    def make_metric_stats():
        median = rng.choice(MEDIANS)
        fields = {
            "n": rng.choice((9, 10, "12", 40)),
            "p25": median,
            "p50": str(median),
            "p75": 30,
        }
        edge_case_field = {
            rng.choice((*fields, "mean")): rng.choice(
                (None, "n/a", "NaN", "", True, 10.5, "1e1")
            )
        }
        return rng.choice((fields, fields, fields, fields | edge_case_field, {}, None))

    def make_segment_entry():
        entry = {
            metric: make_metric_stats()
            for metric in (*METRICS, "EV_EBITDA")
            if rng.random() < 0.7
        }
        if layout == "ma_multiples_by_year":
            entry["n_deals"] = rng.choice((12, "7", 0, -3, None, "n/a"))
            entry["median_deal_value_m"] = rng.choice((7.5, "20.25", None, "n/a"))
        return entry

    segments = (
        BRACKETS
        if layout == "ma_multiples"
        else (*YEARS, "unknown", "2026-ytd", "2018.0")
    )
    data = {
        name: {
            str(segment): make_segment_entry()
            for segment in rng.sample(segments, rng.randrange(5))
        }
        for name in rng.sample((*NAMES, "other", "other-x"), 4)
    }
    metadata = {
        "license": 'a "b"\té',
        "schema_version": "1.10",
        "min_cell_n": 10,
        "year_range": [1, 2, 3],
    }
    metadata = dict(rng.sample(sorted(metadata.items()), 2))
    return json.dumps(
        metadata | {"data": data},
        indent=rng.choice((None, 1)),
        ensure_ascii=rng.random() < 0.5,
    )


def _generate_deliveries(rng):
    def make_delivery(source, day, layout, payload):
        offset = rng.choice(
            (timedelta(hours=1), timedelta(days=1, microseconds=-1), timedelta(days=1))
        )
        return {
            "source_name": source,
            "source_file": layout,
            "ingestion_date": day,
            "landed_at": utc_timestamp(day) + offset,
            "payload": payload,
        }

    rows = [
        make_delivery(f"feed {i}", march(12), "ma_multiples", payload)
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    rows.append(
        make_delivery(
            "unregistered",
            march(13),
            "ma_multiples",
            _generate_document(rng, "ma_multiples"),
        )
    )
    for _ in range(70):
        layout = rng.choices(
            ("ma_multiples", "ma_multiples_by_year", "csv"), (5, 5, 1)
        )[0]
        payload = (
            _generate_document(rng, layout)
            if rng.random() < 0.85
            else rng.choice(EDGE_CASE_PAYLOADS)
        )
        day = march(rng.choice((10, 11, 15, 17)))
        rows.append(make_delivery(f"feed {rng.randrange(1, 13)}", day, layout, payload))
    return [row | {"file_id": i} for i, row in enumerate(rows)]


def _generate_cell(rng, name, segment, metric, day):
    median = rng.choice(MEDIANS)
    grain = {"ev_bracket": segment}
    if isinstance(segment, int):
        grain = {
            "ev_bracket": None,
            "source_year": segment,
            "source_file": "ma_multiples_by_year",
        }
    return make_cell(
        valuation_id=rng.randrange(50),
        sub_vertical=name,
        metric_type=metric,
        p25=min(median, 2.0),
        median_multiple=median,
        p75=rng.choices((30.0, 999_999.99994, 999_999.99995), (10, 1, 1))[0],
        deal_count=rng.choices((10, 19, 20, 49, 50, 99, 100), (12, 1, 1, 1, 1, 1, 1))[
            0
        ],
        ingestion_date=day,
        **grain,
    )


def _generate_staged_cells(rng):
    edge_case_overrides = (
        *(
            {name: None}
            for name in ("sub_vertical", "ev_bracket", "metric_type", "source_year")
        ),
        *(
            {name: None}
            for name in ("p25", "median_multiple", "p75", "deal_count", "source_file")
        ),
        {"p25": 0.0},
        {"p25": -0.0},
        {"p25": None, "p75": -1.0},
        {"p25": 29.0},
        {"deal_count": 9},
        {"metric_type": "ev_ebit"},
        {"source_file": "csv"},
        *(
            {"p25": 0.01, "median_multiple": boundary, "p75": 99.0}
            for boundary in (0.049, 0.05, 0.49, 60.0, 60.01)
        ),
    )
    keys = rng.sample(list(product(NAMES, (*BRACKETS, *YEARS), METRICS)), 130)
    rows = [
        _generate_cell(rng, *key, day)
        | (rng.choice(edge_case_overrides) if rng.random() < 0.25 else {})
        for key, day in product(keys, DAYS)
        if rng.random() < 0.7
    ]
    rows += [
        _generate_cell(rng, *rng.choice(keys), rng.choice(DAYS)) for _ in range(30)
    ]
    clean_batch = [_generate_cell(rng, *key, march(3)) for key in keys[:40]]
    invalid_batch = [make_cell(ev_bracket=None, ingestion_date=march(7))]
    for row in rng.sample(rows, 60):
        row["staged_at"] = utc_timestamp(
            row["ingestion_date"], days=1, microseconds=rng.choice((-1, 0))
        )
    return _with_duplicates(rng, rows) + clean_batch + invalid_batch


def _generate_canonical_cells(rng):
    keys = rng.sample(list(product(NAMES, (*BRACKETS, *YEARS), METRICS)), 220)
    days = (date(2026, 2, 1), march(4), march(9), march(20))
    rows = [_generate_cell(rng, *key, rng.choice(days)) for key in keys]
    return [{name: row[name] for name in tables.CELL_COLUMNS} for row in rows]


def _generate_staged_industries(rng):
    rows = [
        (rng.choice((*NAMES, "new")), rng.choice(GROUPS), rng.choice(DAYS))
        for _ in range(70)
    ]
    return _with_duplicates(rng, _to_row_dicts(tables.STAGED_INDUSTRIES, *rows))


def _generate_industry_versions(rng):
    days = (
        date(2025, 1, 1),
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 12, 31),
        march(5),
    )
    rows = []
    for name in NAMES[:-1]:
        for _ in range(rng.randrange(4)):
            start, end = sorted(rng.choices(days, k=2))
            rows.append((name, rng.choice(GROUPS), start, end, False))
        if rng.random() < 0.85:
            rows.append((name, rng.choice(GROUPS[:2]), rng.choice(days), None, True))
    keys = rng.sample(range(1, 500), len(rows))
    columns = [name for name in tables.DIM_INDUSTRY.columns if name != "load_date"]
    return [
        dict(zip(columns, (key, *row), strict=True))
        for key, row in zip(keys, rows, strict=True)
    ]


def _generate_facts(rng, industry_keys):
    medians = (None, *map(Decimal, ("0", "0", "0.1", "0.2", "0.3", "5", "5", "7.1234")))
    return [
        {
            "valuation_key": i,
            "industry_key": rng.choice((*industry_keys, 999)),
            "ev_bracket_key": rng.choice((7, 3, 4, -1, 99, None, None)),
            "year_key": rng.choice((1, 2, 9, 4, 99, None, None)),
            "metric_key": rng.choice((2, 2, 2, 1, 1, 99)),
            "p25": rng.choice(medians),
            "median_value": rng.choice(medians),
            "p75": None,
            "deal_count": rng.choice((None, 10, 10, 25, 2**31 - 1)),
            "source_gold_table": rng.choice(MARTS).name,
            "load_date": march(1),
        }
        for i in range(900)
    ]


def _generate_timestamp(rng):
    hours = rng.choice((0, 1, 5, 168, 169, 336))
    return utc_timestamp(march(1), hours=hours, microseconds=rng.choice((-1, 0, 0, 1)))


def _generate_events(rng):
    rows = [
        {
            "event_id": i,
            "run_id": rng.choice(
                (f"run {rng.randrange(40)}", f"run {rng.randrange(40)}", "r" * 51)
            ),
            "job_name": rng.choice(("job", "Job", "job ", f"job {i}")),
            "event_time": _generate_timestamp(rng),
            "run_status": rng.choice(
                ("RUNNING", "RUNNING", "SUCCEEDED", "FAILED", "failed")
            ),
            "records_read": rng.choice((None, 0, 2**31 - 1)),
            "records_written": rng.choice((None, 5)),
            "records_rejected": rng.choice((None, 3)),
            "error_message": rng.choice((None, "first line\nsecond line")),
        }
        for i in range(110)
    ]
    return _with_duplicates(rng, rows)


def _generate_reports(rng):
    def make_report(total, valid):
        return {
            "run_id": f"run {rng.randrange(50)}",
            "dataset_name": rng.choice(
                ("cells", "cells", "Cells", f"rare {rng.randrange(9)}")
            ),
            "execution_timestamp": _generate_timestamp(rng),
            "total_records": total,
            "valid_records": valid,
            "invalid_records": total - valid,
            "duplicate_records": rng.randrange(2),
            "null_records": 0,
            "quality_score": 100 * valid / total if total else None,
            "quality_status": "PASSED" if total and total == valid else "FAILED",
        }

    return _with_duplicates(
        rng, [make_report(*rng.choice(((0, 0), (8, 8), (32, 29)))) for _ in range(90)]
    )
