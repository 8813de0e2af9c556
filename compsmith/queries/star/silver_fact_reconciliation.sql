-- uses: keyed_stored_cells
WITH served AS (
    SELECT sub_vertical, ev_bracket, metric_code, calendar_year,
           json_array(sub_vertical, ev_bracket, metric_code, calendar_year)::VARCHAR AS cell,
           max(median_value) AS fact_median, count(*) AS facts
    FROM fact_valuation
    JOIN dim_industry USING (industry_key)
    JOIN dim_metric USING (metric_key)
    LEFT JOIN dim_ev_bracket USING (ev_bracket_key)
    LEFT JOIN dim_year USING (year_key)
    WHERE source_gold_table IN ('gold_industry_valuation', 'gold_valuation_trend')
    GROUP BY ALL
)
SELECT coalesce(held.sub_vertical, served.sub_vertical) AS sub_vertical,
       coalesce(held.ev_bracket, served.ev_bracket) AS ev_bracket,
       coalesce(metric_type, metric_code) AS metric_type,
       coalesce(source_year, calendar_year) AS source_year,
       median_multiple AS cell_median, fact_median, coalesce(facts, 0) AS fact_rows,
       CASE WHEN facts IS NULL THEN 'missing_in_fact'
            WHEN median_multiple IS NULL THEN 'missing_in_cells'
            WHEN round(median_multiple::VARCHAR::DECIMAL(38, 20), 4) = fact_median THEN 'equal'
            ELSE 'different' END AS status
FROM keyed_stored_cells AS held FULL JOIN served USING (cell)
