SELECT sub_vertical, metric_type, source_year AS year, median_multiple, prior_year_median,
       (median_multiple - prior_year_median) / prior_year_median * 100 AS yoy_change_pct,
       median_multiple / base * 100 AS index_2018
FROM valuation_cells
LEFT JOIN (
    SELECT sub_vertical, metric_type, source_year + 1 AS source_year,
           median_multiple AS prior_year_median
    FROM valuation_cells
) USING (sub_vertical, metric_type, source_year)
LEFT JOIN (
    SELECT sub_vertical, metric_type, median_multiple AS base
    FROM valuation_cells WHERE source_year = 2018
) USING (sub_vertical, metric_type)
WHERE source_year IS NOT NULL
