-- uses: gold_industry_valuation, gold_valuation_trend
-- uses: gold_industry_ranking, gold_ev_bracket_analysis
SELECT mart, sub_vertical, ev_bracket, year, median_ev_ebitda, median_ev_revenue, p25_ev_ebitda,
       p75_ev_ebitda, deal_count, yoy_change, rank, percentile, valuation_premium
FROM (
    SELECT 'gold_industry_valuation' AS mart, * FROM gold_industry_valuation
    UNION ALL BY NAME
    SELECT 'gold_valuation_trend' AS mart, * FROM gold_valuation_trend
    UNION ALL BY NAME
    SELECT 'gold_industry_ranking' AS mart, industry AS sub_vertical, * FROM gold_industry_ranking
    UNION ALL BY NAME
    SELECT 'gold_ev_bracket_analysis' AS mart, * FROM gold_ev_bracket_analysis
)
