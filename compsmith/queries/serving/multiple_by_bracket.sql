-- uses: size_summary_view
SELECT ev_bracket, bracket_order, avg(avg_median_ev_ebitda) AS overall_avg
FROM size_summary_view
GROUP BY ALL
