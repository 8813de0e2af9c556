WITH losses (dimension_name, missing_value, effect, sub_vertical) AS (
    SELECT 'industry', sub_vertical, 'dropped', sub_vertical FROM valuation_cells
    WHERE sub_vertical NOT IN (SELECT sub_vertical FROM dim_industry WHERE is_current)
    UNION ALL
    SELECT 'metric', metric_type, 'dropped', sub_vertical FROM valuation_cells
    WHERE metric_type NOT IN (SELECT metric_code FROM dim_metric)
    UNION ALL
    SELECT 'bracket', ev_bracket, 'null_key', sub_vertical FROM valuation_cells
    WHERE ev_bracket NOT IN (SELECT ev_bracket FROM dim_ev_bracket)
    UNION ALL
    SELECT 'year', source_year::VARCHAR, 'null_key', sub_vertical FROM valuation_cells
    WHERE source_year NOT IN (SELECT calendar_year FROM dim_year)
)
SELECT dimension_name, missing_value, effect, count(*) AS cells,
       count(DISTINCT sub_vertical) AS sub_verticals
FROM losses
WHERE missing_value IS NOT NULL
GROUP BY ALL
