-- uses: quality_flag_cells
SELECT ingestion_date, sub_vertical, ev_bracket, metric_type, source_year, median_multiple,
       CASE metric_type
           WHEN 'ev_ebitda' THEN least(greatest(median_multiple, 0.5), 60)
           WHEN 'ev_revenue' THEN least(greatest(median_multiple, 0.05), 25)
       END AS bound,
       median_multiple / bound AS ratio_to_bound
FROM quality_flag_cells
WHERE NOT is_range_valid AND median_multiple IS NOT NULL
