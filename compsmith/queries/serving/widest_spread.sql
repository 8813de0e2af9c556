-- uses: industry_summary_view
SELECT rank() OVER (ORDER BY valuation_spread DESC) AS rank, * FROM industry_summary_view
