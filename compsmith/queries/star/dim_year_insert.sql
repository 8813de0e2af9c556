-- The dimension without its keys.
SELECT calendar_year, false AS is_new FROM dim_year
UNION
SELECT source_year, true
FROM valuation_cells ANTI JOIN dim_year ON source_year = calendar_year
WHERE source_year IS NOT NULL
