-- The fact without its generated key.
-- uses: fact_staging_unpivot
SELECT industry_key, ev_bracket_key, year_key, metric_key, p25, median_value, p75, deal_count,
       source_gold_table, DATE '2026-03-01' AS load_date
FROM fact_staging_unpivot
JOIN dim_industry USING (sub_vertical)
JOIN dim_metric USING (metric_code)
LEFT JOIN dim_ev_bracket USING (ev_bracket)
LEFT JOIN dim_year ON year = calendar_year
WHERE is_current
