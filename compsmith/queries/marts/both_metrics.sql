-- One row per industry and bracket or year, with the two metrics side by side.
SELECT sub_vertical, ev_bracket, source_year AS year,
       any_value(median_multiple) FILTER (metric_type = 'ev_ebitda') AS median_ev_ebitda,
       any_value(median_multiple) FILTER (metric_type = 'ev_revenue') AS median_ev_revenue,
       any_value(p25) FILTER (metric_type = 'ev_ebitda') AS p25_ev_ebitda,
       any_value(p75) FILTER (metric_type = 'ev_ebitda') AS p75_ev_ebitda,
       first(deal_count ORDER BY metric_type) AS deal_count
FROM valuation_cells
GROUP BY sub_vertical, ev_bracket, source_year
