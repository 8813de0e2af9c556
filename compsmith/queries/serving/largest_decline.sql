-- uses: trend_summary_view
SELECT if(yoy_change_pct IS NULL, NULL, rank() OVER by_change) AS rank, *
FROM trend_summary_view
WINDOW by_change AS (ORDER BY round(yoy_change_pct, 9) NULLS LAST)
