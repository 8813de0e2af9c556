-- uses: current_facts
SELECT sub_vertical, industry_group, ev_bracket, year, metric_name, deal_count, p25, median_value,
       p75, source_gold_table
FROM current_facts
WHERE deal_count IS NOT NULL
