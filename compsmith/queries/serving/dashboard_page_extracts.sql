-- uses: current_facts
WITH cells AS (
    SELECT * FROM current_facts
    WHERE median_value IS NOT NULL
      AND source_gold_table IN ('gold_industry_valuation', 'gold_valuation_trend')
), paged AS (
    SELECT *, unnest(['overview', 'overview_total', 'industry_benchmarking', 'deal_market']) AS part
    FROM cells WHERE ev_bracket IS NOT NULL
    UNION ALL
    SELECT *, 'valuation_trends' FROM cells WHERE year IS NOT NULL
), figures AS (
    SELECT 'dashboard_' || replace(part, '_total', '') AS page, metric_name,
           if(part = 'overview_total', NULL, paged.industry_group) AS industry_group,
           if(part = 'industry_benchmarking', paged.sub_vertical, NULL) AS sub_vertical,
           if(part = 'valuation_trends', paged.year, NULL) AS year,
           if(part = 'deal_market', paged.ev_bracket, NULL) AS ev_bracket,
           if(part = 'deal_market', paged.bracket_order, NULL) AS bracket_order,
           count(*) AS benchmarks, coalesce(sum(deal_count), 0)::BIGINT AS deals,
           sum(median_value)::DOUBLE / count(*) AS avg_multiple,
           sum(median_value * deal_count)::DOUBLE / nullif(sum(deal_count), 0) AS weighted_multiple,
           count(DISTINCT paged.sub_vertical) AS names
    FROM paged
    GROUP BY ALL
)
SELECT page, metric_name, industry_group, benchmarks, deals, avg_multiple, weighted_multiple,
       if(page = 'dashboard_overview', names, NULL) AS industries,
       sub_vertical,
       if(sub_vertical IS NULL, NULL, rank() OVER (peers ORDER BY round(avg_multiple, 9) DESC))
           AS rank,
       year,
       if(
           lag(year) OVER by_year = year - 1,
           (avg_multiple - lag(avg_multiple) OVER by_year)
               / nullif(lag(avg_multiple) OVER by_year, 0) * 100,
           NULL
       ) AS yoy_change_pct,
       ev_bracket, bracket_order,
       if(ev_bracket IS NULL, NULL, deals / nullif(sum(deals) OVER peers, 0) * 100)
           AS deal_share_pct
FROM figures
WINDOW peers AS (PARTITION BY page, metric_name, industry_group),
       by_year AS (PARTITION BY page, metric_name, industry_group ORDER BY year)
