-- uses: industry_summary_view
SELECT rank() OVER (ORDER BY round(avg_median_ev_ebitda, 9) DESC) AS rank, *
FROM industry_summary_view
