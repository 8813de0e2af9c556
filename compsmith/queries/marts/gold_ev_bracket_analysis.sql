-- Doubles are rounded by way of their decimal text, as Spark rounds them.
-- uses: gold_industry_valuation
SELECT ev_bracket, sub_vertical, median_ev_ebitda, median_ev_revenue, deal_count,
       round(((median_ev_ebitda - mean) / mean * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS valuation_premium
FROM (
    SELECT *, avg(median_ev_ebitda) OVER (PARTITION BY sub_vertical) AS mean
    FROM gold_industry_valuation
)
