"""Two synthetic test documents, small enough to verify by hand at every pipeline layer."""

import json

from compsmith.sources.tables import DELIVERIES, SOURCE_REGISTRY
from tests.support import utc_timestamp, march


def make_quartiles(n, p25, p50, p75):
    return {"n": n, "p25": p25, "p50": p50, "p75": p75}


DATA_BY_BRACKET = {
    "saas": {
        "under_5m_ev": {
            "ev_ebitda": make_quartiles(12, 6, 8, 10),
            "ev_revenue": make_quartiles(20, 1.5, 2, 3),
        },
        "5m_25m_ev": {"ev_ebitda": make_quartiles(15, 9, 12, 15)},
    },
    "dental-practice": {
        "under_5m_ev": {"ev_revenue": make_quartiles(10, 0.6, 0.8, 1.1)}
    },
    "trucking": {"over_500m_ev": {"ev_ebitda": make_quartiles(9, 5, 6, 7)}},
}
DATA_BY_YEAR = {
    "saas": {
        "2018": {
            "ev_ebitda": make_quartiles(10, 8, 10, 12),
            "n_deals": 10,
            "median_deal_value_m": 7.5,
        },
        "2019": {"ev_ebitda": make_quartiles(11, 10, 12.5, 14)},
        "2020": {"ev_revenue": make_quartiles(14, 2, 2.5, 3)},
        "2021": {"n_deals": 4},
        "2022": {"ev_ebitda": make_quartiles(13, 12, 15, 18)},
    },
    "dental-practice": {"2019": {"ev_ebitda": make_quartiles(10, 11, 12.5, 13)}},
    "trucking": {"2019": {"ev_ebitda": make_quartiles(16, 4, 5, 6)}},
    "other": {"2019": {"ev_ebitda": make_quartiles(30, 4, 5, 6)}},
    "other-services": {"2019": {"ev_ebitda": make_quartiles(30, 4, 5, 6)}},
}


def make_json_document(data):
    return json.dumps({"schema_version": "1", "data": data}, indent=1)


def make_delivery(file_id, source_name, payload, ingestion_date=None, hours=1):
    """Build a delivery row whose source name also identifies its document layout."""
    ingestion_date = ingestion_date or march(1)
    return {
        "file_id": file_id,
        "source_name": source_name,
        "source_file": source_name,
        "ingestion_date": ingestion_date,
        "landed_at": utc_timestamp(ingestion_date, hours=hours),
        "payload": payload,
    }


def build_example_tables(*extra_deliveries):
    """Build input tables for a FULL bracket and an INCREMENTAL yearly source delivered March 1."""
    return {
        SOURCE_REGISTRY: [
            {"metadata_id": 1, "source_name": "ma_multiples", "load_type": "FULL"},
            {
                "metadata_id": 2,
                "source_name": "ma_multiples_by_year",
                "load_type": "INCREMENTAL",
            },
        ],
        DELIVERIES: [
            make_delivery(1, "ma_multiples", make_json_document(DATA_BY_BRACKET)),
            make_delivery(2, "ma_multiples_by_year", make_json_document(DATA_BY_YEAR)),
            *extra_deliveries,
        ],
    }
