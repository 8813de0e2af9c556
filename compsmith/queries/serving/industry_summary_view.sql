-- uses: ebitda_facts
SELECT sub_vertical, industry_group, sum(median_value)::DOUBLE / count(*) AS avg_median_ev_ebitda,
       min(median_value) AS min_median_ev_ebitda, max(median_value) AS max_median_ev_ebitda,
       max_median_ev_ebitda - min_median_ev_ebitda AS valuation_spread,
       sum(deal_count)::BIGINT AS total_deal_count
FROM ebitda_facts
GROUP BY sub_vertical, industry_group
