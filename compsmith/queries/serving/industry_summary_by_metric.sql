-- uses: current_facts
SELECT metric_code, sub_vertical, industry_group,
       sum(median_value)::DOUBLE / count(*) AS avg_median,
       min(median_value) AS min_median, max(median_value) AS max_median,
       max_median - min_median AS valuation_spread,
       coalesce(sum(deal_count) FILTER (source_gold_table = 'gold_industry_valuation'), 0)::BIGINT
           AS bracket_deal_count,
       coalesce(sum(deal_count) FILTER (source_gold_table = 'gold_valuation_trend'), 0)::BIGINT
           AS yearly_deal_count
FROM current_facts
WHERE median_value IS NOT NULL
  AND source_gold_table IN ('gold_industry_valuation', 'gold_valuation_trend')
GROUP BY metric_code, sub_vertical, industry_group
