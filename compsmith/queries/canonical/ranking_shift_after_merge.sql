-- uses: silver_merge
SELECT source_year AS year, sub_vertical, median_before, median_after, rank_before, rank_after,
       rank_before - rank_after AS places_gained
FROM (
    SELECT source_year, sub_vertical, median_multiple AS median_after,
           (rank() OVER (PARTITION BY source_year ORDER BY median_multiple DESC))::INTEGER
               AS rank_after
    FROM silver_merge WHERE metric_type = 'ev_ebitda' AND source_year IS NOT NULL
)
LEFT JOIN (
    SELECT source_year, sub_vertical, median_multiple AS median_before,
           (rank() OVER (PARTITION BY source_year ORDER BY median_multiple DESC))::INTEGER
               AS rank_before
    FROM valuation_cells WHERE metric_type = 'ev_ebitda' AND source_year IS NOT NULL
) USING (source_year, sub_vertical)
