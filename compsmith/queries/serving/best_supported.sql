-- uses: reliability_summary_view
SELECT rank() OVER (ORDER BY deal_count DESC) AS rank, * FROM reliability_summary_view
