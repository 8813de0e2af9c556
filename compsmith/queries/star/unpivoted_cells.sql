-- One row per cell and mart that carries it, with the reasons why it does not fit fact staging.
WITH cells AS (
    SELECT *,
           first_value(deal_count) OVER (
               PARTITION BY sub_vertical, ev_bracket, source_year ORDER BY metric_type
           ) AS deals,
           CASE WHEN ev_bracket IS NOT NULL
                    THEN ['gold_industry_valuation', 'gold_ev_bracket_analysis']
                WHEN metric_type = 'ev_ebitda'
                    THEN ['gold_valuation_trend', 'gold_industry_ranking']
                ELSE ['gold_valuation_trend'] END AS marts
    FROM valuation_cells
), carried AS (
    SELECT sub_vertical, ev_bracket, source_year AS year, metric_type AS metric_code,
           if(mart = 'gold_industry_valuation' AND metric_type = 'ev_ebitda', p25, NULL) AS p25,
           median_multiple AS median_value,
           if(mart = 'gold_industry_valuation' AND metric_type = 'ev_ebitda', p75, NULL) AS p75,
           deals AS deal_count, mart AS source_gold_table
    FROM (SELECT *, unnest(marts) AS mart FROM cells)
)
SELECT *,
       concat_ws(
           ',',
           if(length(sub_vertical) > 100, 'sub_vertical:max_length', NULL),
           if(length(ev_bracket) > 50, 'ev_bracket:max_length', NULL),
           if(p25 >= 999999.99995, 'p25:fits_type', NULL),
           if(median_value >= 999999.99995, 'median_value:fits_type', NULL),
           if(p75 >= 999999.99995, 'p75:fits_type', NULL)
       ) AS reject_reason
FROM carried
