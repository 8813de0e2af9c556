-- Doubles are rounded by way of their decimal text, as Spark rounds them.
SELECT source_year AS year, sub_vertical AS industry, median_multiple AS median_ev_ebitda,
       (rank() OVER by_median)::INTEGER AS rank,
       round((100 - percent_rank() OVER by_median * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS percentile,
       deal_count
FROM valuation_cells
WHERE metric_type = 'ev_ebitda' AND source_year IS NOT NULL
WINDOW by_median AS (PARTITION BY source_year ORDER BY median_multiple DESC)
