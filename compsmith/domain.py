"""Domain terms and constants for valuation benchmarks.

A *cell* holds a deal count and the quartiles of one multiple (the *metric*) for one industry (the
*sub-vertical*) and either one enterprise-value (EV) bracket or one year. A *batch* is all the cells
staged under one ingestion date.
"""

BUSINESS_KEY = ("sub_vertical", "ev_bracket", "metric_type", "source_year")
BATCH_KEY = ("ingestion_date", *BUSINESS_KEY)
QUARTILES = ("p25", "median_multiple", "p75")
MEASURES = (*QUARTILES, "deal_count")

EBITDA = "ev_ebitda"
REVENUE = "ev_revenue"
METRIC_NAMES = {EBITDA: "EV/EBITDA", REVENUE: "EV/Revenue"}

# The two document layouts, as named in the source_file column.
BRACKET_LAYOUT = "ma_multiples"
YEARLY_LAYOUT = "ma_multiples_by_year"

# Size brackets: code, label, lower and upper EV bound in dollars, and sort order.
BRACKETS = (
    ("under_5m_ev", "<$5M", 0, 5_000_000, 1),
    ("5m_25m_ev", "$5M-$25M", 5_000_000, 25_000_000, 2),
    ("25m_100m_ev", "$25M-$100M", 25_000_000, 100_000_000, 3),
    ("100m_500m_ev", "$100M-$500M", 100_000_000, 500_000_000, 4),
    ("over_500m_ev", ">$500M", 500_000_000, None, 5),
)

# Baseline year for trends and indexes.
BASE_YEAR = 2018

# Source load types.
FULL = "FULL"
INCREMENTAL = "INCREMENTAL"

# Run and check statuses.
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
PASSED = "PASSED"
RUN_STATUSES = (RUNNING, SUCCEEDED, FAILED)
