WITH must_be_unique (table_name, column_name, check_type, value) AS (
    SELECT 'fact_valuation', 'valuation_key', 'unique', valuation_key::VARCHAR FROM fact_valuation
    UNION ALL SELECT 'dim_industry', 'industry_key', 'unique', industry_key FROM dim_industry
    UNION ALL SELECT 'dim_industry', 'sub_vertical', 'one_current',
                     if(is_current, sub_vertical, NULL)
              FROM dim_industry
    UNION ALL SELECT 'dim_ev_bracket', 'ev_bracket_key', 'unique', ev_bracket_key
              FROM dim_ev_bracket
    UNION ALL SELECT 'dim_ev_bracket', 'ev_bracket', 'unique', ev_bracket FROM dim_ev_bracket
    UNION ALL SELECT 'dim_year', 'year_key', 'unique', year_key FROM dim_year
    UNION ALL SELECT 'dim_year', 'calendar_year', 'unique', calendar_year FROM dim_year
    UNION ALL SELECT 'dim_metric', 'metric_key', 'unique', metric_key FROM dim_metric
    UNION ALL SELECT 'dim_metric', 'metric_name', 'unique', metric_name FROM dim_metric
    UNION ALL SELECT 'dim_metric', 'metric_code', 'unique', metric_code FROM dim_metric
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) > 1 AS broken
    FROM must_be_unique
    UNION ALL SELECT 'fact_valuation', 'industry_key', 'foreign_key', industry_key,
                     industry_key NOT IN (SELECT industry_key FROM dim_industry) FROM fact_valuation
    UNION ALL SELECT 'fact_valuation', 'ev_bracket_key', 'foreign_key', ev_bracket_key,
                     ev_bracket_key NOT IN (SELECT ev_bracket_key FROM dim_ev_bracket)
                     FROM fact_valuation
    UNION ALL SELECT 'fact_valuation', 'year_key', 'foreign_key', year_key,
                     year_key NOT IN (SELECT year_key FROM dim_year) FROM fact_valuation
    UNION ALL SELECT 'fact_valuation', 'metric_key', 'foreign_key', metric_key,
                     metric_key NOT IN (SELECT metric_key FROM dim_metric) FROM fact_valuation
    UNION ALL SELECT 'fact_valuation', 'industry_key', 'current_version', industry_key,
                     industry_key IN (SELECT industry_key FROM dim_industry WHERE NOT is_current)
              FROM fact_valuation
)
SELECT table_name, column_name, check_type, count(value) FILTER (broken) AS violating_rows,
       count(DISTINCT value) FILTER (broken) AS violating_values
FROM judged
GROUP BY ALL
