-- uses: fact_staging_unpivot, dim_bracket_scd1
WITH loads AS (
    SELECT sub_vertical, any_value(industry_group) AS industry_group, load_date AS effective_from,
           load_date
    FROM staged_industries
    WHERE length(sub_vertical) <= 100 AND length(staged_industries.industry_group) <= 50
    GROUP BY sub_vertical, load_date
    HAVING count(DISTINCT staged_industries.industry_group) = 1
    UNION ALL
    SELECT sub_vertical, industry_group, effective_from, '-infinity'::DATE
    FROM dim_industry WHERE is_current
), opened AS (
    SELECT * FROM loads
    QUALIFY industry_group IS DISTINCT FROM
        lag(industry_group) OVER (PARTITION BY sub_vertical ORDER BY load_date)
), current_versions AS (
    SELECT * FROM opened QUALIFY load_date = max(load_date) OVER (PARTITION BY sub_vertical)
)
SELECT sub_vertical, industry_group, effective_from, bracket.ev_bracket, bracket_order, year,
       coalesce(metric_name, if(metric_code = 'ev_ebitda', 'EV/EBITDA', 'EV/Revenue'))
           AS metric_name,
       p25, median_value, p75, deal_count, source_gold_table,
       (SELECT max(load_date) FROM staged_industries) AS load_date
FROM fact_staging_unpivot AS staged
JOIN current_versions USING (sub_vertical)
LEFT JOIN dim_metric USING (metric_code)
LEFT JOIN dim_bracket_scd1 AS bracket ON bracket.ev_bracket = staged.ev_bracket
