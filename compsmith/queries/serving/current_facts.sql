-- The facts of current industries and known metrics, with the columns of all four dimensions.
SELECT *, calendar_year AS year
FROM fact_valuation
JOIN dim_industry USING (industry_key)
JOIN dim_metric USING (metric_key)
LEFT JOIN dim_ev_bracket USING (ev_bracket_key)
LEFT JOIN dim_year USING (year_key)
WHERE is_current
