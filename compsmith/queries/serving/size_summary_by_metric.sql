-- uses: current_facts
SELECT *,
       avg(avg_median) OVER (PARTITION BY metric_code, sub_vertical, industry_group)
           AS cross_bracket_avg,
       (avg_median - cross_bracket_avg) / nullif(cross_bracket_avg, 0) * 100 AS premium_pct
FROM (
    SELECT metric_code, sub_vertical, industry_group, ev_bracket, bracket_order,
           sum(median_value)::DOUBLE / count(*) AS avg_median
    FROM current_facts
    WHERE median_value IS NOT NULL AND ev_bracket IS NOT NULL
      AND source_gold_table = 'gold_industry_valuation'
    GROUP BY ALL
)
