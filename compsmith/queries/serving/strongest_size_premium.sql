-- uses: size_summary_view
SELECT if(valuation_premium_pct IS NULL, NULL, rank() OVER by_premium) AS rank, *
FROM size_summary_view
WINDOW by_premium AS (ORDER BY round(valuation_premium_pct, 9) DESC NULLS LAST)
