-- Doubles are rounded by way of their decimal text, as Spark rounds them.
-- uses: both_metrics
SELECT year, sub_vertical, median_ev_ebitda, median_ev_revenue, deal_count,
       round((
           (coalesce(median_ev_ebitda, median_ev_revenue) - previous) / previous * 100
       )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS yoy_change
FROM both_metrics
LEFT JOIN (
    SELECT sub_vertical, year + 1 AS year, coalesce(median_ev_ebitda, median_ev_revenue) AS previous
    FROM both_metrics
) USING (sub_vertical, year)
WHERE year IS NOT NULL
