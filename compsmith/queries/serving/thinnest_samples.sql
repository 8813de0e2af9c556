-- uses: reliability_summary_view
SELECT rank() OVER (ORDER BY deal_count) AS rank, * FROM reliability_summary_view
