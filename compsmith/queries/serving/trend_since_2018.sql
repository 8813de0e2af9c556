-- uses: trend_summary_view
SELECT * FROM trend_summary_view WHERE year >= 2018
