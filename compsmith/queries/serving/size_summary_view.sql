-- uses: ebitda_facts
SELECT *,
       avg(avg_median_ev_ebitda) OVER (PARTITION BY sub_vertical, industry_group)
           AS industry_cross_bracket_avg,
       (avg_median_ev_ebitda - industry_cross_bracket_avg)
           / nullif(industry_cross_bracket_avg, 0) * 100
           AS valuation_premium_pct
FROM (
    SELECT sub_vertical, industry_group, ev_bracket, bracket_order,
           sum(median_value)::DOUBLE / count(*) AS avg_median_ev_ebitda
    FROM ebitda_facts
    WHERE ev_bracket IS NOT NULL
    GROUP BY ALL
)
